"""Gateway operators on small hand-made logs, including odd rows."""

import datetime as dt
import hashlib
import json

from vellum.functions.payloads import has_message_array, is_json
from vellum.operators import gateway
from vellum.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)
OK_RESPONSE = json.dumps({"choices": [{"message": {"role": "assistant", "content": "hi"}}],
                          "usage": {"prompt_tokens": 10, "completion_tokens": 5, "total_tokens": 15}})


def log_rows(spark, rows):
    """Rows of (request_id, client_request_id, seconds, status, entity, requester, attempt, request, response)."""
    full = [(r[0], r[1], T0 + dt.timedelta(seconds=r[2]), T0 + dt.timedelta(seconds=r[2] + 1), r[3], 100, r[4],
             r[5], r[6], r[7], r[8]) for r in rows]
    return spark.createDataFrame(full, SCHEMAS["gateway_requests"])


def req(text="hello"):
    return json.dumps({"messages": [{"role": "user", "content": text}]})


def test_fallback_examples(spark):
    rows = [
        ("a1", "A", 0, 429, "e1", "u", 1, req(), None), ("a2", "A", 1, 200, "e2", "u", 2, req(), OK_RESPONSE),
        ("b1", "B", 0, 400, "e1", "u", 1, req(), None), ("b2", "B", 1, 200, "e2", "u", 2, req(), OK_RESPONSE),
        ("c1", "C", 0, 500, "e1", "u", 1, req(), None), ("c2", "C", 1, 500, "e2", "u", 2, req(), None),
        ("c3", "C", 2, 503, "e3", "u", 3, req(), None), ("c4", "C", 3, 200, "e4", "u", 4, req(), OK_RESPONSE),
        ("c4", "C", 3, 200, "e4", "u", 4, req(), OK_RESPONSE),  # a re-delivered copy
        ("d1", None, 0, 200, "e1", "u", 1, req(), OK_RESPONSE),  # no client id: left out
    ]
    out = {r["client_request_id"]: r for r in gateway.resolve_fallback(log_rows(spark, rows)).collect()}
    assert set(out) == {"A", "B", "C"}
    assert (out["A"]["final_status"], out["A"]["final_request_id"], out["A"]["succeeded"]) == (200, "a2", True)
    assert (out["B"]["final_status"], out["B"]["final_request_id"]) == (400, "b1")
    assert (out["C"]["final_status"], out["C"]["final_request_id"], out["C"]["attempts"]) == (503, "c3", 4)


def test_pii_guard(spark):
    rows = [("p1", None, 0, 200, "e", "u", 1, req("mail me at ann.lee@example.org"), OK_RESPONSE),
            ("p2", None, 1, 200, "e", "u", 1, req("call (555) 123-4567"), "call 555-1234"),
            ("p3", None, 2, 200, "e", "u", 1, req("nothing here"), None)]
    out = {r["request_id"]: r for r in gateway.pii_guard(log_rows(spark, rows)).collect()}
    assert out["p1"]["reason"] == "input"
    assert out["p2"]["reason"] == "both"
    assert out["p3"]["blocked"] is False and out["p3"]["reason"] is None


def test_payload_checks(spark):
    df = spark.createDataFrame([('{"messages": []}',), ('{"messages": {}}',), ('{"messages": [1',), (None,),
                                ("null",)], "r string")
    got = [(r[0], r[1]) for r in df.select(is_json("r"), has_message_array("r")).collect()]
    assert got == [(True, True), (True, False), (False, False), (False, False), (True, False)]


def test_rate_limit_positions(spark):
    rows = [(f"r{i}", None, i, 200, "e1", " Ann@X.com ", 1, req(), None) for i in range(12)]
    rows.append(("late", None, 61, 200, "e1", "ann@x.com", 1, req(), None))
    out = gateway.rate_limit_flags(log_rows(spark, rows), by="requester", calls=10).collect()
    flags = {r["request_id"]: (r["position"], r["over_limit"]) for r in out}
    assert flags["r10"] == (11, True) and flags["r9"] == (10, False)
    assert flags["late"] == (1, False)
    assert {r["key"] for r in out} == {"ann@x.com"}


def test_traffic_split_matches_python_md5(spark):
    rows = [(f"r{i}", None, i, 200, "e", f"user{i}@x.com", 1, req(), None) for i in range(50)]
    rows.append(("rn", None, 99, 200, "e", None, 1, req(), None))
    out = gateway.traffic_split(log_rows(spark, rows), [("a", 30.0), ("b", 70.0)], salt="s1").collect()
    assert len(out) == 50
    for r in out:
        b = int(hashlib.md5(("s1" + r["requester_key"]).encode()).hexdigest()[:8], 16) % 100
        assert r["bucket"] == b and r["arm"] == ("a" if b < 30 else "b")


def test_assign_parameters(spark):
    long_q = " ".join(["word"] * 51)
    rows = [("x1", None, 0, 200, "e", "u", 1, json.dumps({"messages": [{"role": "user", "content": long_q}]}), None),
            ("x2", None, 1, 200, "e", "u", 1, json.dumps({"messages": [{"role": "user", "content": "hi"}],
                                                           "temperature": 0, "max_tokens": 5}), None),
            ("x3", None, 2, 200, "e", "u", 1, json.dumps({"messages": [{"role": "user", "content": "API?"}]}), None)]
    out = {r["request_id"]: r for r in gateway.assign_parameters(log_rows(spark, rows), ["api"]).collect()}
    assert (out["x1"]["temperature"], out["x1"]["max_tokens"], out["x1"]["rule"]) == (0.2, 2000, "detailed")
    assert (out["x2"]["temperature"], out["x2"]["max_tokens"], out["x2"]["rule"]) == (0.0, 5, "override")
    assert out["x3"]["rule"] == "detailed"


def test_filter_requests_by_status_and_lookback(spark, small):
    import datetime as dt

    from vellum.plans import gateway as plans
    from vellum.sources.tables import read_table

    rows = read_table(spark, small, "gateway_requests").collect()
    as_of = max(r["request_time"] for r in rows)
    want = sorted(r["request_id"] for r in rows
                  if r["status_code"] == 429 and as_of - dt.timedelta(days=3) <= r["request_time"] <= as_of)
    got = sorted(r["request_id"] for r in plans.filter_requests(spark, small, status=429, lookback="3 DAYS").collect())
    assert got == want and want
    assert plans.filter_requests(spark, small).count() == len(rows)


def test_ingests_repeat_no_rows_when_rerun(spark, small, tmp_path):
    from vellum.plans import gateway as gplans
    from vellum.plans import traces as tplans

    out = str(tmp_path / "gateway")
    first = gplans.ingest_gateway_log(spark, small, out).count()
    again = gplans.ingest_gateway_log(spark, small, out)
    assert again.count() == first == again.select("request_id").distinct().count()
    out = str(tmp_path / "traces")
    first = tplans.ingest_traces(spark, small, out).count()
    again = tplans.ingest_traces(spark, small, out)
    assert again.count() == first == again.select("trace_id").distinct().count()
    spans = tplans.curated_spans(spark, out)
    assert spans.count() == spans.select("span_id").distinct().count()


def test_requester_key_strips_unicode_white_space(spark):
    # Made-up requesters with tabs, a no-break space and mixed case.
    rows = [(" Ann@Example.com\t",), ("\u00a0ann@example.com\u2003",), ("svc-Batch ",), (None,), ("a b",)]
    df = spark.createDataFrame(rows, "requester string")
    got = [r[0] for r in df.select(gateway.requester_key()).collect()]
    assert got == ["ann@example.com", "ann@example.com", "svc-batch", None, "a b"]
