"""Knowledge base, chat, streamed responses and load tests against brute-force Python versions."""

import datetime as dt
import hashlib
import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vellum.models import HashingEmbedder
from vellum.operators import chat, knowledge, load_tests, responses, vector_index
from vellum.sources.tables import SCHEMAS, read_table


def py_pack(content, sep="\n", size=1000):
    pieces = [p.strip() for p in content.split(sep)]
    pieces = [p for p in pieces if p]
    chunks = []
    for p in pieces:
        if chunks and len(chunks[-1]) + len(sep) + len(p) <= size:
            chunks[-1] = chunks[-1] + sep + p
        else:
            chunks.append(p)
    return chunks


def test_chunking_matches_python(spark):
    rng = random.Random(7)
    docs = []
    for i in range(40):
        lines = [" " * rng.randint(0, 2) + "x" * rng.randint(0, 300) + " \t" * rng.randint(0, 1)
                 for _ in range(rng.randint(0, 30))]
        docs.append((f"d{i}", "\n".join(lines)))
    docs.append(("big", "y" * 2500 + "\n" + "z"))
    docs.append(("none", None))
    df = spark.createDataFrame(docs, "doc_uri string, content string")
    got = {}
    for r in knowledge.chunk_documents(df, "\n", 1000).collect():
        got.setdefault(r["doc_uri"], []).append((r["chunk_index"], r["chunk"]))
    for uri, content in docs:
        want = py_pack(content) if content else []
        assert [c for _, c in sorted(got.get(uri, []))] == want, uri


def test_history_matches_snapshots(spark, data_dir):
    kb = read_table(spark, data_dir + "/sf0.01", "kb_revisions")
    hist = {r["version"]: r for r in knowledge.snapshot_history(kb).collect()}
    versions = sorted(hist)
    prev = None
    for v in versions:
        snap = knowledge.snapshot(kb, v)
        assert hist[v]["documents"] == snap.count()
        if prev is not None:
            changes = knowledge.snapshot_changes(knowledge.snapshot(kb, prev), snap)
            counts = {r[0]: r[1] for r in changes.groupBy("change_type").count().collect()}
            assert (hist[v]["inserted"], hist[v]["deleted"], hist[v]["updated"]) == (
                counts.get("insert", 0), counts.get("delete", 0), counts.get("update", 0))
        prev = v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_synced_index_equals_a_new_one(spark, data_dir, folder, tmp_path):
    kb = read_table(spark, f"{data_dir}/{folder}", "kb_revisions")
    versions = sorted(r[0] for r in kb.select("version").distinct().collect())
    calls = spark.sparkContext.accumulator(0)

    class CountingEmbedder(HashingEmbedder):
        def __call__(self, text):
            calls.add(1)
            return super().__call__(text)

    path = str(tmp_path / "index")
    vectors = lambda index: {r.doc_uri: (r.text_sha256, tuple(r.embedding)) for r in index.collect()}
    kept = []
    for v in (versions[0], versions[-1], versions[-1], versions[1]):
        snapshot = knowledge.snapshot(kb, v)
        texts = {r.doc_uri: r.content for r in snapshot.collect() if r.content is not None}
        before, called = kept[-1] if kept else {}, calls.value
        actions = {r.doc_uri: r.action for r in vector_index.sync_index(snapshot, path, CountingEmbedder).collect()}
        fresh = {uri: (hashlib.sha256(t.encode()).hexdigest(), tuple(np.float32(HashingEmbedder()(t)).tolist())) for uri, t in texts.items()}
        kept.append(vectors(vector_index.read_index(spark, path)))
        assert kept[-1] == fresh
        assert actions == {u: "upsert" for u in fresh if fresh[u] != before.get(u)} | {u: "delete" for u in before if u not in fresh}
        assert calls.value - called == sum(a == "upsert" for a in actions.values())
    assert vectors(vector_index.read_index(spark, path, step=0)) == kept[0]


def test_transcript_rendering(spark):
    t = dt.datetime(2026, 5, 1)
    # Made-up conversation for the test, with a tool call, its result and a re-sent copy.
    rows = [
        (1, 0, "m0", "user", "What is 2+2?", None, None, t),
        (1, 1, "m1", "assistant", None, [("c1", "calculator", '{"q": "2+2"}')], None, t),
        (1, 2, "m2", "tool", '{"result": 4}', None, "c1", t),
        (1, 3, "m3", "assistant", "It is 4.", None, None, t),
        (1, 3, "m3", "assistant", "It is 4.", None, None, t + dt.timedelta(minutes=1)),
    ]
    msgs = chat.first_seen_messages(spark.createDataFrame(rows, SCHEMAS["chat_messages"]))
    text = chat.render_transcript(msgs).first()["transcript"]
    assert text == ('user: What is 2+2?\n\nassistant\n[tool_call] {"call_id":"c1","name":"calculator",'
                    '"arguments":"{\\"q\\": \\"2+2\\"}"}\n\n[tool_result c1] {"result": 4}\n\nassistant: It is 4.\n\n')
    items = [(r["message_id"], r["item_index"], r["item_type"]) for r in
             chat.messages_to_items(msgs).orderBy("turn", "item_index").collect()]
    assert items == [("m1", 0, "function_call"), ("m2", 0, "function_call_output"), ("m3", 0, "message")]
    qh = chat.question_and_history(msgs).first()
    assert qh["question"] == "It is 4." and len(qh["history"]) == 3


def test_assemble(spark):
    t = dt.datetime(2026, 5, 1)
    rows = [("a", 1, "response.output_text.delta", "lo", t, t), ("a", 0, "response.output_text.delta", "hel", t, t),
            ("a", 0, "response.output_text.delta", "hel", t, t), ("a", 2, "response.output_item.done", None, t, t),
            ("b", 0, "response.function_call_arguments.delta", '{"q"', t, t),
            ("b", 2, "response.function_call_arguments.delta", ": 1}", t, t),
            ("b", 3, "response.output_item.done", None, t, t)]
    out = {r["item_id"]: r for r in responses.assemble_responses(
        spark.createDataFrame(rows, SCHEMAS["response_deltas"])).collect()}
    assert (out["a"]["text"], out["a"]["pieces"], out["a"]["complete"], out["a"]["kind"]) == ("hello", 2, True, "text")
    assert (out["b"]["complete"], out["b"]["kind"], out["b"]["text"]) == (False, "function_call", '{"q": 1}')


def test_saturation_example(spark):
    prof = spark.createDataFrame([("e", 1, 100.0), ("e", 2, 180.0), ("e", 4, 190.0), ("e", 8, 400.0),
                                  ("f", 1, 100.0), ("f", 2, 200.0)], "endpoint_name string, concurrency int, tokens_per_s double")
    got = {r[0]: r[1] for r in load_tests.saturation_point(prof).collect()}
    assert got == {"e": 4, "f": None}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_chunk_kb_documents_matches_python(spark, data_dir, folder):
    from vellum.plans import content

    root = f"{data_dir}/{folder}"
    rows = {(r["doc_uri"], r["version"]): r for r in read_table(spark, root, "kb_revisions").collect()}
    newest = max(v for _, v in rows)
    latest = {}
    for (uri, v), r in rows.items():
        if v <= newest and (uri not in latest or v > latest[uri]["version"]):
            latest[uri] = r
    want = {}
    for uri, r in latest.items():
        if not r["is_deleted"] and r["content"]:
            for i, c in enumerate(py_pack(r["content"])):
                want[(uri, i)] = c
    got = {(r["doc_uri"], r["chunk_index"]): r["chunk"] for r in content.chunk_kb_documents(spark, root).collect()}
    assert got == want and want
