"""Trace operators on small hand-made traces and spans, including broken links and ties."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vellum.operators import traces as tr
from vellum.plans import traces as plans
from vellum.sources.tables import SCHEMAS, read_table

T0 = dt.datetime(2026, 4, 1, 8, 0, 0)


def trace_rows(spark, rows):
    """Rows of (trace_id, app, duration_ms, state, in_tokens, out_tokens, response)."""
    full = [(r[0], "exp", r[1], T0, r[2], r[3], '{"messages": []}', r[6], {"app_version": "v1"}, r[4], r[5], T0)
            for r in rows]
    return spark.createDataFrame(full, SCHEMAS["agent_traces"])


def span_rows(spark, rows):
    """Rows of (span_id, trace_id, parent, name, type, start, end, in_tokens, out_tokens)."""
    full = [(r[0], r[1], r[2], r[3], r[4], "OK", r[5], r[6], None, r[7], r[8], None) for r in rows]
    return spark.createDataFrame(full, SCHEMAS["trace_spans"])


def test_latency_percentile_rules(spark):
    rows = [(f"t{i}", "app", i, "OK", 1, 1, "x") for i in range(1, 21)] + [("t1", "app", 1, "OK", 1, 1, "x")]
    rows.append(("tx", "app", None, "IN_PROGRESS", None, None, None))
    out = tr.latency_summary(trace_rows(spark, rows)).first()
    assert out["requests"] == 20 and out["p95_index_ms"] == 20.0
    assert out["p95_interp_ms"] == pytest.approx(19.05)
    assert out["max_ms"] == 20 and out["mean_tokens"] == 2.0


def test_rollup_example(spark):
    spans = span_rows(spark, [
        ("r", "T", None, "agent", "AGENT", 0, 8450, None, None),
        ("c", "T", "r", "chain", "CHAIN", 10, 8400, None, None),
        ("m1", "T", "c", "llm", "CHAT_MODEL", 20, 100, 67, 45),
        ("m2", "T", "c", "llm", "CHAT_MODEL", 200, 300, 245, 180),
        ("m2", "T", "c", "llm", "CHAT_MODEL", 200, 300, 245, 180),
        ("k", "T", "c", "search_docs", "TOOL", 400, 500, None, None),
    ])
    r = tr.trace_rollup(spans).first()
    assert (r["duration_ms"], r["input_tokens"], r["output_tokens"], r["span_count"], r["model_calls"],
            r["tool_calls"]) == (8450, 312, 225, 5, 2, 1)


def test_span_tree_and_slowest(spark):
    spans = span_rows(spark, [
        ("r", "T", None, "agent", "AGENT", 0, 100, None, None),
        ("a", "T", "r", "a", "TOOL", 10, 40, None, None),
        ("b", "T", "r", "b", "TOOL", 5, 35, None, None),
        ("orphan", "T", "missing", "x", "TOOL", 0, 1000, None, None),
        ("z", "T", "a", "leaf", "PARSER", 12, 20, None, None),
    ])
    tree = {r["span_id"]: r for r in tr.span_tree(spans).collect()}
    assert "orphan" not in tree
    assert tree["z"]["path"] == ["agent", "a", "leaf"] and tree["z"]["depth"] == 2
    assert (tree["b"]["sibling_order"], tree["a"]["sibling_order"]) == (1, 2)
    assert tree["a"]["share"] == pytest.approx(0.3)
    slow = tr.slowest_span(spans).first()
    assert slow["span_id"] == "orphan"  # a leaf of its trace even though its parent is missing
    slow_ok = tr.slowest_span(spans.where("span_id != 'orphan'")).first()
    assert slow_ok["span_id"] == "b"  # tie with 'a' at 30 ms: the earlier start wins


def test_alert_boundaries(spark):
    t = trace_rows(spark, [("a", "app", 10000, "OK", 1000, 1000, "x"), ("b", "app", 10001, "ERROR", 1001, 1000, None),
                           ("c", "app", 5, "OK", None, 5000, "x")])
    got = sorted((r["trace_id"], r["alert"], r["value"]) for r in tr.trace_alerts(t).collect())
    assert got == [("b", "error", None), ("b", "latency", 10001), ("b", "tokens", 2001)]


def test_scores(spark):
    t = trace_rows(spark, [("a", "app", 3000, "OK", 1, 1, "w " * 20), ("b", "app", 4500, "OK", 1, 1, "w " * 19),
                           ("c", "app", 9000, "OK", 1, 1, "w " * 151), ("d", "app", None, "OK", 1, 1, None)])
    lat = {r["trace_id"]: r["score"] for r in tr.score_latency(t).collect()}
    assert lat == {"a": 1.0, "b": 0.5, "c": 0.0, "d": None}
    length = {r["trace_id"]: (r["words"], r["score"]) for r in tr.score_length(t).collect()}
    assert length == {"a": (20, 1), "b": (19, 0), "c": (151, 0)}


def test_search_filters_match_python(spark):
    from pyspark.sql import functions as F

    t0 = dt.datetime(2026, 3, 1, 12, 0)
    # Made-up traces: a copy of t1, a missing tag, a null response and mixed-case text.
    rows = [
        ("t1", "app", t0, "OK", '{"q": "Refund please"}', "Sure", {"user": "ann"}),
        ("t1", "app", t0, "OK", '{"q": "Refund please"}', "Sure", {"user": "ann"}),
        ("t2", "app", t0 + dt.timedelta(hours=1), "ERROR", '{"q": "login"}', None, {"user": "bob"}),
        ("t3", "other", t0 + dt.timedelta(hours=2), "OK", '{"q": "x"}', "REFUND done", {}),
        ("t4", "app", t0 + dt.timedelta(hours=3), "OK", '{"q": "y"}', "no", {"user": "ann"}),
    ]
    df = spark.createDataFrame(rows, "trace_id string, app_name string, request_time timestamp, state string, "
                                     "request string, response string, tags map<string,string>") \
        .withColumn("execution_duration_ms", F.lit(5).cast("bigint"))

    def ids(**kw):
        return [r["trace_id"] for r in tr.search_traces(df, **kw).collect()]

    assert ids() == ["t4", "t3", "t2", "t1"]
    assert ids(text="refund") == ["t3", "t1"]
    assert ids(tag=("user", "ann"), state="OK") == ["t4", "t1"]
    assert ids(since=t0 + dt.timedelta(hours=1), until=t0 + dt.timedelta(hours=3)) == ["t3", "t2"]
    assert ids(app_name="app", limit=2) == ["t4", "t2"]


def test_rollups_read_only_their_columns(spark, small):
    from vellum.operators import traces as ops
    from vellum.sources.tables import read_table

    spans = read_table(spark, small, "trace_spans")
    for job in (ops.trace_rollup, ops.tool_usage, ops.score_span_coverage):
        plan = job(spans)._jdf.queryExecution().executedPlan().toString()
        assert "ReadSchema" in plan and "hits" not in plan


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_late_exports_change_stored_traces(spark, data_dir, folder, tmp_path):
    """Loading the exports in three parts, with parents, spans and traces apart, equals one load."""
    whole = {t: read_table(spark, f"{data_dir}/{folder}", t) for t in ("agent_traces", "trace_spans")}
    part = lambda key, salt: F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(3))
    out = str(tmp_path / "curated")
    for i in (0, 1, 2, 2):
        root = str(tmp_path / f"part{i}")
        for table, key in (("agent_traces", "trace_id"), ("trace_spans", "span_id")):
            # Each part repeats some rows of the one before it.
            whole[table].where((part(key, 1) == i) | ((part(key, 1) == i - 1) & (part(key, 2) == 0))).write.mode("ignore").parquet(f"{root}/{table}.parquet")
        plans.ingest_traces(spark, root, out)
    rows = lambda df: sorted(repr(r.asDict()) for r in df.collect())
    once = str(tmp_path / "once")
    assert rows(plans.ingest_traces(spark, f"{data_dir}/{folder}", once)) == rows(plans.curated_traces(spark, out))
    for spans in (plans.curated_spans, plans.quarantined_spans):
        assert rows(spans(spark, once)) == rows(spans(spark, out))


def test_failures_are_followed_to_their_cause(spark):
    """Made-up traces: a chain of 40 failed spans, a later failed sibling, a span that hides a failure, and no failed root."""
    rows = [(f"s{i:02}", "deep", f"s{i - 1:02}" if i else None, "ERROR", i) for i in range(40)]
    rows += [("r", "twins", None, "ERROR", 0), ("a", "twins", "r", "ERROR", 5), ("b", "twins", "r", "ERROR", 5), ("c", "twins", "a", "ERROR", 9), ("d", "twins", "r", "OK", 9)]
    rows += [("r2", "hidden", None, "ERROR", 0), ("ok", "hidden", "r2", "OK", 1), ("under", "hidden", "ok", "ERROR", 2), ("r3", "fine", None, "OK", 0), ("x", "fine", "r3", "ERROR", 1)]
    rows += [("loop1", "hidden", "loop2", "ERROR", 0), ("loop2", "hidden", "loop1", "ERROR", 0)]
    spans = spark.createDataFrame([(s, t, p, s, "TOOL", status, at, at, None, None, None, None) for s, t, p, status, at in rows], SCHEMAS["trace_spans"])
    traces = trace_rows(spark, [(t, "app", 1, "ERROR", None, None, None) for t in ("deep", "twins", "hidden", "fine", "empty")])
    out = {r.trace_id: (r.span_id, r.depth) for r in tr.failure_causes(traces, spans).collect()}
    assert out == {"deep": ("s39", 39), "twins": ("b", 1), "hidden": ("r2", 0), "fine": (None, None), "empty": (None, None)}
