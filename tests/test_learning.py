"""Splits, classifiers and metrics."""

import hashlib

import pytest
from pyspark.sql import functions as F

from vellum.operators import ml
from vellum.plans import learning
from vellum.sources.tables import read_table


def test_split_is_repeatable_and_matches_md5(spark, small):
    a = learning.train_test_split(spark, small).collect()
    b = {r["doc_id"]: r["split"] for r in learning.train_test_split(spark, small).collect()}
    for r in a:
        bucket = int(hashlib.md5(str(r["doc_id"]).encode()).hexdigest()[:8], 16) % 10000
        assert r["split"] == ("train" if bucket < 7000 else "test") == b[r["doc_id"]]


def test_quality_classifier_beats_majority(spark, data_dir):
    root = data_dir + "/sf0.01"
    pred = learning.document_quality_classifier(spark, root)
    assert pred.where((F.col("prediction") == 1) != (F.col("probability") >= 0.5)).count() == 0
    data = learning.labelled_documents(spark, root)
    base = ml.majority_accuracy(data.where("split = 'train'"), data.where("split = 'test'"), "quality")
    acc = ml.classification_metrics(pred, "quality").where("metric = 'accuracy'").first()["value"]
    assert acc >= base


def test_toxicity_tree_finds_toxic_documents(spark, data_dir, tmp_path):
    root = data_dir + "/sf0.01"
    pred = learning.toxicity_tree_classifier(spark, root, report_dir=str(tmp_path))
    toxic = {(r["metric"], r["class"]): r["value"] for r in spark.read.parquet(str(tmp_path / "metrics")).collect()}
    labels = read_table(spark, root, "labels")
    split = learning.train_test_split(spark, root).join(labels, "doc_id")
    assert toxic["accuracy", None] > ml.majority_accuracy(split.where("split = 'train'"), split.where("split = 'test'"), "toxic")
    assert toxic["recall", "1"] > 0.5 and pred.where("(prediction = 1) <> (probability > 0.5)").count() == 0


def test_markers_are_terms_of_one_class(spark):
    # Made-up texts: "bad" marks class 1, and so does a beginning whose words never repeat.
    rows = [(f"word{i % 7} same " + (f"bad Prefix{i}" if i % 3 == 0 else "good"), float(i % 3 == 0)) for i in range(90)] + [(None, 0.0), ("", None)]
    df = spark.createDataFrame(rows, "text string, label double")
    markers = ml.marker_terms(df.where("label is not null"), "text", "label")
    assert sorted(markers) == ["bad", "pref*"]
    assert [r.markers for r in ml.count_markers(df.limit(2), "text", markers).collect()] == [2.0, 0.0]


def test_saved_model_scores_like_fitted(spark, small):
    model, _ = learning.fit_quality_model(spark, small)
    from vellum.operators.ml import text_features
    from vellum.sources.tables import read_table
    docs = text_features(read_table(spark, small, "documents").select("doc_id", "text"))
    direct = {r["doc_id"]: r["probability"] for r in
              model.transform(docs).select("doc_id", ml.class_one_probability().alias("probability")).collect()}
    saved = learning.score_saved_model(spark, small).collect()
    assert saved and all(direct[r["doc_id"]] == r["probability"] for r in saved)


def test_metrics_by_hand(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0)], "label int, prediction int")
    m = {(r["metric"], r["class"]): r["value"] for r in ml.classification_metrics(df).collect()}
    assert m[("accuracy", None)] == 0.75
    assert m[("precision", "0")] == pytest.approx(2 / 3) and m[("recall", "1")] == 0.5
    assert m[("weighted_f1", None)] == pytest.approx(0.5 * 0.8 + 0.5 * (2 / 3))


def test_tuning_marks_one_best(spark, small):
    rows = learning.tune_tree_classifier(spark, small, grid=[(2, 10), (5, 20)]).collect()
    assert sum(r["best"] for r in rows) == 1


def test_classifiers_on_odd_tables(spark, data_dir, tmp_path):
    root = data_dir + "/odd"
    test_docs = {r["doc_id"] for r in learning.train_test_split(spark, root).where("split = 'test'").collect()}
    q = learning.document_quality_classifier(spark, root, model_dir=str(tmp_path / "quality"))
    rows = q.collect()
    assert {r["doc_id"] for r in rows} == test_docs
    assert all((r["prediction"] == 1) == (r["probability"] >= 0.5) for r in rows)
    metrics = {(r["metric"], r["class"]) for r in spark.read.parquet(str(tmp_path / "quality/metrics")).collect()}
    assert ("accuracy", None) in metrics and ("weighted_f1", None) in metrics
    t = learning.toxicity_tree_classifier(spark, root, report_dir=str(tmp_path / "toxic")).collect()
    assert {r["doc_id"] for r in t} == test_docs
    assert all((r["prediction"] == 1) == (r["probability"] > 0.5) for r in t)
    v = learning.embedding_forest_classifier(spark, root, report_dir=str(tmp_path / "forest")).collect()
    labels = {r["label"] for r in read_embeddings(spark, root) if r["label"] is not None}
    assert v and all(r["prediction"] in labels and 0 <= r["probability"] <= 1 for r in v)


def read_embeddings(spark, root):
    from vellum.sources.tables import read_table

    return read_table(spark, root, "text_vectors").collect()
