"""Passage search, retriever benchmark, field inventory, image descriptions and reasoning against plain Python."""

import json
import os

import numpy as np
import pytest
from vellum.operators.gateway import split_reasoning
from vellum.operators.json_fields import field_inventory
from vellum.plans import content, inference, learning
from vellum.sources.tables import read_table


@pytest.mark.parametrize("where", [None, "label = 3"])
def test_passages_match_numpy(spark, small, where):
    rows = read_table(spark, small, "text_vectors").collect()
    passages = [r for r in rows if r["kind"] == "passage" and (where is None or r["label"] == 3)]
    found = {}
    for r in content.retrieve_passages(spark, small, where=where).collect():
        found.setdefault(r["question_id"], []).append(r)
    questions = [r for r in rows if r["kind"] == "question"]
    assert set(found) == {q["vec_id"] for q in questions}
    unit = lambda v: np.array(v, float) / (np.linalg.norm(np.array(v, float)) or 1)
    texts = {p["vec_id"]: p["text"] for p in passages}
    for q in questions:
        scored = sorted((-round(float(unit(q["embedding"]) @ unit(p["embedding"])), 12), p["vec_id"]) for p in passages)[:5]
        got = sorted(found[q["vec_id"]], key=lambda r: r["rank"])
        assert [r["passage_id"] for r in got] == [i for _, i in scored]
        assert [r["text"] for r in got] == [texts[i] for _, i in scored]


def test_retriever_benchmark_reports_means(spark, small, tmp_path):
    rows = content.benchmark_retriever(spark, small, report_dir=str(tmp_path)).collect()
    report = spark.read.parquet(str(tmp_path / "metrics")).first()
    assert rows and report["mean_recall"] == pytest.approx(np.mean([r["recall"] for r in rows]))
    assert report["mean_reciprocal_rank"] == pytest.approx(np.mean([1 / r["first_rank"] if r["first_rank"] else 0 for r in rows]))


def test_field_inventory_by_hand(spark):
    texts = ['{"a": [{"b": 1}, {"b": null}, {"b": 2.5}], "A": {}}', '{"A": [], "a": true}', '{"a": 1, "a": 2}', "", "NaN", '"x"', None]
    got = {tuple(r) for r in field_inventory(spark.createDataFrame([(t,) for t in texts], "response string"), "response").collect()}
    assert got == {("$", "object", 2), ("$", "string", 1), ("$", "invalid", 3), ("$.a", "array", 1), ("$.a", "boolean", 1),
                   ("$.a[]", "object", 1), ("$.a[].b", "number", 1), ("$.a[].b", "null", 1), ("$.A", "object", 1), ("$.A", "array", 1)}


def test_reasoning_blocks(spark):
    def answer(content):
        return json.dumps({"choices": [{"message": {"role": "assistant", "content": content}}]})

    think = lambda *parts: {"type": "reasoning", "summary": [{"type": "summary_text", "text": p} for p in parts]}
    text = lambda t: {"type": "text", "text": t}
    log = [("1", 200, answer([think("a", "b"), text("x"), think("c"), text("y")])), ("2", 200, answer("plain")),
           ("3", 200, answer([think("a")])), ("4", 200, answer([{"type": "reasoning"}, text("z")])), ("5", 200, '{"choices'), ("6", 500, None)]
    got = {r["request_id"]: (r["reasoning"], r["answer"]) for r in split_reasoning(
        spark.createDataFrame(log, "request_id string, status_code int, response string")).collect()}
    assert got == {"1": ("a\nb\nc", "xy"), "2": (None, "plain"), "3": ("a", None), "4": (None, "z")}


def _seeing(request):
    # A made-up model that fails on some addresses.
    url = json.loads(request)["messages"][0]["content"][1]["image_url"]["url"]
    if "7" in url:
        raise ValueError("cannot see")
    return "saw " + url


def test_image_descriptions(spark, tmp_path):
    pages = [(1, 'http://x/"a\\b".png', None), (2, None, None), (3, "http://x/7.png", None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {r["page_id"]: r for r in inference.describe_images(spark, str(tmp_path), model=_seeing).collect()}
    assert got[1]["request"] == json.dumps({"messages": [{"role": "user", "content": [
        {"type": "text", "text": "Describe this image."}, {"type": "image_url", "image_url": {"url": pages[0][1]}}]}]}, separators=(",", ":"))
    assert got[1]["description"] == "saw " + pages[0][1] and got[1]["error"] is None
    assert got[2]["request"] is None and got[2]["description"] is None and got[2]["error"]
    assert got[3]["description"] is None and "cannot see" in got[3]["error"]


@pytest.mark.parametrize("job", [learning.embedding_forest_classifier, learning.embedding_mlp_classifier])
def test_vector_classifiers_beat_the_majority(spark, data_dir, tmp_path, job):
    root = os.path.join(data_dir, "sf0.01")
    rows = [r for r in job(spark, root, report_dir=str(tmp_path)).collect() if r["label"] is not None]
    assert np.mean([r["label"] == r["prediction"] for r in rows]) > max(np.bincount([r["label"] for r in rows])) / len(rows)
    metrics = {r["metric"]: r["value"] for r in spark.read.parquet(str(tmp_path / "metrics")).where("class is null").collect()}
    assert metrics["cross_entropy"] > 0


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_toxicity_tree_reaches_the_majority(spark, data_dir, size):
    rows = [r for r in learning.toxicity_tree_classifier(spark, os.path.join(data_dir, size)).collect() if r["toxic"] is not None]
    assert np.mean([r["toxic"] == r["prediction"] for r in rows]) >= np.mean([r["toxic"] == 0 for r in rows])
