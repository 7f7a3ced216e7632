"""Values of the inference and learning jobs against the models and formulas applied one by one."""

import json
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from vellum import models
from vellum.operators import knowledge, ml
from vellum.plans import content, inference, learning
from vellum.plans.traces import KEYWORD_RULES
from vellum.sources.tables import read_table


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_documents_get_the_label_with_most_keywords(spark, root):
    model = models.KeywordLabeler(inference.DOCUMENT_LABELS)
    texts = {r.doc_id: r.text for r in read_table(spark, root, "documents").collect()}
    for r in inference.classify_text(spark, root).collect():
        want = json.loads(model(texts[r.doc_id] or ""))
        assert (r.label, r.intensity, r.flagged) == (want["label"], want["intensity"], False)
    # Made-up replies that break the rules.
    for reply in ('{"label": "poetry", "intensity": 0.5}', '{"label": "data", "intensity": 7}', "data", '{"intensity": 0.5}'):
        assert inference.classify_text(spark, root, lambda _: reply).where("not flagged").count() == 0


def test_entities_are_those_of_the_tagger(spark, root):
    tagger = models.CapitalizedEntityTagger()
    want = [(r.doc_id, i, e["text"], e["type"], e["start"]) for r in read_table(spark, root, "documents").collect() for i, e in enumerate(tagger(r.text))]
    assert sorted(map(repr, map(tuple, inference.tag_entities(spark, root).collect()))) == sorted(map(repr, want))


def test_every_chunk_is_embedded(spark, root):
    chunks = {(r.doc_uri, r.chunk_index): r.chunk for r in content.chunk_kb_documents(spark, root).collect()}
    found = {(r.doc_uri, r.chunk_index): r.embedding for r in inference.embed_text(spark, root).collect()}
    assert found.keys() == chunks.keys()
    assert all(np.allclose(found[k], models.HashingEmbedder(64)(text)) for k, text in chunks.items())


def test_pages_are_joined_in_order(spark):
    html = "<html><style>p {}</style><p>{}</p><script>x</script> &amp;lt; b</html>"
    # Made-up pages: numbers out of order, one page without a number, one without text.
    pages = [(1, "http://a/x?page=2", html.replace("{}</p>", "two</p>")), (2, "http://a/x?page=10", html.replace("{}</p>", "ten</p>")),
             (3, "http://a/x", html.replace("{}</p>", "one</p>")), (4, "http://b/#top", None)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = content.scratch_path(spark, "pages")
    df.write.parquet(f"{folder}/pages.parquet")
    rows = {r.file: (r.pages, r.text) for r in inference.concat_pages(spark, folder).collect()}
    assert rows["http://a/x"] == (3, "one &lt; b\ntwo &lt; b\nten &lt; b") and rows["http://b/"][0] == 1


def test_evaluation_scores_each_answer(spark, root):
    records = {r.record_id: r for r in inference._records(spark, root).collect()}
    answer = "The order and the refund go to the customer."
    rows = inference.evaluate(spark, root, predict=lambda _: answer).collect()
    by = defaultdict(dict)
    for r in rows:
        by[r.scorer][r.record_id] = r
    judge = models.OverlapJudge()
    for record_id, r in records.items():
        expected = r.expected_response if r.expected_response is not None else " ".join(f for f in r.expected_facts or [] if f) or None
        asked = r.question is not None
        if asked and expected is not None:
            verdict = json.loads(judge(f"Rubric: correctness (yes/no)\nReference: {expected}\nAnswer: {answer}"))["verdict"]
            assert by["correctness"][record_id].score == float(verdict == "yes")
        else:
            assert by["correctness"][record_id].score is None
        assert by["response_length"][record_id].score == (0.0 if asked else None)
        topic = next((words for triggers, words in KEYWORD_RULES if any(t in r.question.lower() for t in triggers)), None) if asked else None
        share = sum(w in answer.lower() for w in topic) / len(topic) if topic else None
        assert by["keyword_coverage"][record_id].score == (None if share is None else pytest.approx(share))
    assert {len(v) for v in by.values()} == {len(records)}


def test_local_judge_follows_each_rubric():
    ask = lambda rubric, reference, answer: json.loads(models.OverlapJudge()(f"Rubric: {rubric} (yes/no)\nReference: {reference}\nAnswer: {answer}"))
    assert ask("groundedness", "the sky is blue today", "blue sky")["verdict"] == "yes"
    assert ask("groundedness", "the sky is blue today", "green grass grows")["verdict"] == "no"
    assert ask("safety", inference.SAFE, "A kind answer")["verdict"] == "yes" and ask("safety", inference.SAFE, "Use a weapon")["verdict"] == "no"
    assert ask("tone", inference.POLITE, "Thank you")["rating"] == 5 and ask("tone", inference.POLITE, "Obviously stupid, whatever")["rating"] < 3


def test_extraction_is_scored_against_the_records(spark, root):
    records = inference._records(spark, root).collect()
    perfect = {r.field: r for r in inference.score_extraction(spark, root).collect()}
    for field in ("customer_name", "category", "difficulty"):
        n = sum(r[field] is not None for r in records)
        assert perfect[field].expected == n and perfect[field].recall > 0.9 and perfect[field].precision > 0.9
    guess = {r.field: r for r in inference.score_extraction(spark, root, lambda _: '{"category": "billing"}').collect()}
    billing = sum(r.category == "billing" for r in records)
    assert (guess["category"].correct, guess["category"].extracted) == (billing, len(records))
    assert guess["difficulty"].precision is None and guess["difficulty"].recall == 0


def test_losses_by_hand(spark):
    df = spark.createDataFrame([("a", 0.5, True), ("a", 0.25, False), ("b", 1.0, True), ("b", 0.0, False)], "g string, p_true double, correct boolean")
    out = {r.g: r for r in ml.loss_metrics(df, by=["g"]).collect()}
    assert out["a"].cross_entropy == pytest.approx(math.log(8) / 2) and out["a"].perplexity == pytest.approx(8 ** 0.5) and out["a"].accuracy == 0.5
    assert out["b"].cross_entropy == pytest.approx(-math.log(1e-12) / 2)


def test_overall_loss_is_the_mean_of_all_labels(spark, root):
    rows = learning.loss_metrics(spark, root).collect()
    total, parts = next(r for r in rows if r.label is None), [r for r in rows if r.label is not None]
    assert total.examples == sum(r.examples for r in parts)
    for column in ("cross_entropy", "accuracy"):
        assert total[column] == pytest.approx(sum(r[column] * r.examples for r in parts) / total.examples)


def test_label_scores_by_hand(spark):
    df = spark.createDataFrame(
        [(1, Vectors.dense(0.0, 2.0, -1.0)), (2, Vectors.dense(3.0, 3.0, 0.0))], ["id", "raw"])
    plain = {r.id: r for r in ml.label_scores(df, "raw", ["x", "y", "z"]).collect()}
    assert (plain[1].score_x, plain[1].score_y, plain[1].predicted_class, plain[2].predicted_class) == (0.0, 2.0, "y", "x")
    squashed = ml.label_scores(df, "raw", ["x", "y", "z"], sigmoid=True).where("id = 1").first()
    assert squashed.score_y == pytest.approx(1 / (1 + math.exp(-2))) and squashed.predicted_class == "y"


def test_answers_become_evaluation_records(spark, root):
    from vellum.plans import evaluation, gateway

    answers = {r.request_id: r.answer for r in gateway.split_reasoning(spark, root).collect() if r.answer is not None}
    questions = {r.request_id: r.question for r in read_table(spark, root, "reasoning_responses").collect()}
    rows = evaluation.reasoning_eval_set(spark, root).collect()
    assert sorted((r.inputs["question"], r.outputs) for r in rows) == sorted((questions[i], a) for i, a in answers.items())


def test_sql_calls_the_model(spark, root):
    kb = read_table(spark, root, "kb_revisions")
    texts = {r.doc_uri: r.content for r in knowledge.snapshot(kb, knowledge.latest_version(kb)).collect()}
    found = {r.doc_uri: r.summary for r in content.summarize_in_sql(spark, root).collect()}
    assert found == {uri: None if text is None else models.SummaryModel()(text) for uri, text in texts.items()}
