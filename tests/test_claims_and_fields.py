"""Claims of answers with their evidence, and fields of JSON replies without a schema, against plain Python versions."""

import json
import re
from collections import defaultdict

import pytest

from vellum.operators import claims, inference
from vellum.plans import inference as plans
from vellum.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_claim_has_evidence_or_none(spark, data_dir, folder, tmp_path):
    root = f"{data_dir}/{folder}"
    calls = spark.sparkContext.accumulator(0)

    def judge(prompt):
        """Supports claims of an odd length by the first word of the last document; fails on some."""
        calls.add(1)
        asked = json.loads(prompt)
        if len(asked["claim"]) % 7 == 0:
            raise ValueError("made-up failure")
        return json.dumps({"passage": asked["documents"][-1].split()[0] if len(asked["claim"]) % 2 else None})

    latest = {}
    for r in read_table(spark, root, "kb_revisions").orderBy("version").collect():
        latest[r.doc_uri] = None if r.is_deleted else r.content
    found = defaultdict(set)
    for r in read_table(spark, root, "trace_spans").where("span_type = 'RETRIEVER'").collect():
        found[r.trace_id] |= {h.doc_uri for h in r.hits or [] if h and latest.get(h.doc_uri) is not None}
    want = set()
    for r in read_table(spark, root, "agent_traces").where("response is not null").collect():
        docs = sorted(found[r.trace_id])
        parts = [p.strip() for p in re.split(r"(?<=[.!?])(?=\s)|\n", r.response)]
        for i, claim in enumerate(p for p in parts if p):
            quoted = [d for d in docs if claim in latest[d]]
            word = latest[docs[-1]].split()[0] if docs else None
            if quoted:
                row = True, quoted[0], claim, False
            elif docs and len(claim) % 7 == 0:
                row = None, None, None, True
            elif docs and len(claim) % 2:
                row = True, next(d for d in docs if word in latest[d]), word, False
            else:
                row = False, None, None, False
            want.add((r.trace_id, i, claim, *row))
    out = str(tmp_path / "claims")
    rows = plans.check_answer_claims(spark, root, judge, out).collect()
    assert {(*r[:6], r.error is not None) for r in rows} == want and len(rows) == len(want)
    called = calls.value
    assert plans.check_answer_claims(spark, root, judge, out).count() == len(want) and calls.value == called > 0
    assert {r.claims for r in spark.read.parquet(f"{out}/report").collect()}


def test_claims_end_at_sentences_and_lines(spark):
    text = " One. Two?  Three!no\n\n v1.2 is out...\r\nlast "
    row = spark.createDataFrame([(text,), ("",)], "text string").select(claims.split_claims("text").alias("c")).collect()
    assert [r.c for r in row] == [["One.", "Two?", "Three!no", "v1.2 is out...", "last"], []]


def test_reply_fields_of_any_shape(spark):
    replies = ['{"b": [1, {"z": 1, "a": null}], "A": "x", "a": 2.5, "t": false, "n": null, "": {}}', "{}", "[1]", "no", '{"a": 1, "a": 2}', '{"a": 1} then', '{"a": 1}}', '{"a": 1}, "b": 2', None]
    df = spark.createDataFrame([(i, r, None if r else "made-up failure") for i, r in enumerate(replies)], "id int, reply string, error string")
    rows = {(r.id, r.field): tuple(r)[3:] for r in inference.reply_fields(df).collect()}
    assert {k[1]: v for k, v in rows.items() if k[0] == 0} == {
        "b": ("array", '[1,{"a":null,"z":1}]', None, None, None), "A": ("string", "x", None, None, None), "a": ("number", None, 2.5, None, None),
        "t": ("boolean", None, None, False, None), "n": ("null", None, None, None, None), "": ("object", "{}", None, None, None)}
    assert {k: v[-1] for k, v in rows.items() if k[0]} == {
        (1, None): "no fields", **{(i, None): "no JSON object" for i in range(2, 8)}, (8, None): "made-up failure"}


def test_product_fields_are_typed_and_stored(spark, small, tmp_path):
    out = str(tmp_path / "replies")
    fields = plans.extract_product_fields(spark, small, out=out).where("field = 'size'").collect()
    assert {(r.p_partkey, r.number) for r in fields} == {(r.p_partkey, r.p_size) for r in read_table(spark, small, "part").collect()}

    def fail(prompt):
        raise AssertionError("stored replies need no model")

    assert plans.extract_product_fields(spark, small, fail, out).where("error is not null").count() == 0
