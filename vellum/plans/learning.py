"""Machine-learning jobs over labelled documents and embeddings.

Each job returns one row per scored example; its metrics (accuracy, precision, recall,
F1, cross-entropy) come from :func:`vellum.operators.ml.classification_metrics` and
:func:`vellum.operators.ml.loss_metrics` over that table.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators import ml
from vellum.session import cut_lineage, scratch_path
from vellum.sources.tables import read_table


def _known(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows a classifier can learn from or be measured on: those whose label is present."""
    return df.where(F.col(label).isNotNull())


def report_metrics(predictions: DataFrame, label: str, report_dir: str) -> DataFrame:
    """Write accuracy and per-class and weighted precision, recall and F1 to ``report_dir/metrics``.

    Cross-entropy is added where ``predictions`` has the true class's probability in ``p_true``.

    The predictions are first written to the shared checkpoint folder, so the metrics and
    the caller read the same scored rows instead of scoring the test set twice.
    """
    scored = cut_lineage(predictions)
    metrics = ml.classification_metrics(scored, label)
    if "p_true" in scored.columns:
        losses = ml.loss_metrics(_known(scored, label).withColumn("correct", F.col("prediction") == F.col(label)))
        metrics = metrics.unionByName(losses.select(
            F.lit("cross_entropy").alias("metric"), F.lit(None).cast("string").alias("class"), F.col("cross_entropy").alias("value")))
    metrics.write.mode("errorifexists").parquet(f"{report_dir}/metrics")
    return scored.drop("p_true")


def labelled_documents(spark: SparkSession, root: str, ratio: float = 0.7) -> DataFrame:
    """Text features, labels and train/test split of the labelled documents, computed once and stored."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels")
    joined = docs.join(labels, "doc_id", "inner")
    return cut_lineage(ml.text_features(ml.train_test_split(joined, "doc_id", ratio)).drop("text"))


def train_test_split(spark: SparkSession, root: str, ratio: float = 0.7, salt: str = "") -> DataFrame:
    """Train or test side of every labelled document."""
    docs = read_table(spark, root, "documents").select("doc_id")
    joined = docs.join(read_table(spark, root, "labels").select("doc_id"), "doc_id", "inner")
    return ml.train_test_split(joined, "doc_id", ratio, salt).select("doc_id", "split")


TRAIN_TEST_SPLIT_SQL = """
SELECT d.doc_id, CASE WHEN CAST(('0x' || substr(md5(CAST(d.doc_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 10000 < 7000
                      THEN 'train' ELSE 'test' END AS split
FROM documents d JOIN labels l ON d.doc_id = l.doc_id
"""


def fit_quality_model(spark: SparkSession, root: str) -> tuple[PipelineModel, DataFrame]:
    """Fit the scaled logistic quality classifier on the training split; return it and the data."""
    data = labelled_documents(spark, root).withColumn("label", F.col("quality").cast("double"))
    model = ml.logistic_pipeline(label="label").fit(_known(data.where(F.col("split") == "train")))
    return model, data


def _binary(scored: DataFrame, inclusive: bool) -> DataFrame:
    p = ml.class_one_probability()
    pred = (p >= 0.5) if inclusive else (p > 0.5)
    return scored.withColumns({"probability": p, "prediction": pred.cast("int")})


def document_quality_classifier(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Quality predictions for the test split.

    The fitted pipeline is saved under ``model_dir`` and its test metrics under
    ``model_dir/metrics``. Test documents whose label is missing are scored but not measured.
    """
    model_dir = model_dir or scratch_path(spark, "quality_model")
    model, data = fit_quality_model(spark, root)
    model.write().save(model_dir)
    scored = _binary(model.transform(data.where(F.col("split") == "test")), inclusive=True)
    scored = scored.select("doc_id", F.col("quality").cast("int"), "prediction", "probability")
    return report_metrics(scored, "quality", model_dir)


#: What the toxicity tree tries: how much a toxic document counts, and the smallest share of the training rows in a leaf.
#: With nearly half of them in every leaf, it always gives the same answer.
TREE_CHOICES = [(1.0, 0.49)] + [(weight, leaf) for weight in (1.0, 2.0, 4.0) for leaf in (0.005, 0.02)]


def toxicity_tree_classifier(spark: SparkSession, root: str, depth: int = 5, bins: int = 32,
                             report_dir: str | None = None) -> DataFrame:
    """Toxicity predictions of a decision tree for the test split; metrics under ``report_dir/metrics``.

    Besides the properties of a text, the tree sees how many terms it has that mark toxic documents.
    These are found in one half of the training rows and counted in the other, which the tree learns
    from, so that it doesn't trust terms that stood out by chance. Toxic documents are rare; of the
    choices that are more accurate than always answering "clean" on a part left out, the one with the
    best F1 for toxic documents is taken.
    """
    labels = read_table(spark, root, "labels").select("doc_id", "toxic", F.col("toxic").cast("double").alias("label"))
    data = ml.train_test_split(read_table(spark, root, "documents").select("doc_id", "text").join(labels, "doc_id"), "doc_id")
    train = _known(data.where("split = 'train'"))
    halves = ml.split_bucket(F.col("doc_id"), "markers") < 5000
    markers = ml.marker_terms(train.where(halves), "text", "label")
    features = cut_lineage(ml.count_markers(ml.text_features(data), "text", markers).withColumn("half", halves).drop("text"))
    learn = ml.train_test_split(_known(features.where("split = 'train' and not half")), "doc_id", 0.7, "valid")
    columns = [*ml.TEXT_FEATURES, "markers", "marker_share"]

    def fitted(rows: DataFrame, weight: float, leaf: float) -> PipelineModel:
        weighted = rows.withColumn("weight", F.when(F.col("label") == 1, weight).otherwise(1.0))
        return ml.tree_pipeline(columns, depth=depth, bins=bins, leaf=leaf, weight="weight").fit(weighted)

    def quality(weight: float, leaf: float) -> tuple[float, float]:
        scored = fitted(learn.where("split = 'train'"), weight, leaf).transform(learn.where("split = 'test'"))
        hit, false, missed, n = scored.agg(*(F.count_if(F.expr(c)) for c in (
            "label = 1 and prediction = 1", "label = 0 and prediction = 1", "label = 1 and prediction = 0", "true"))).first()
        return (2 * hit / (2 * hit + false + missed) if hit > false else -float(false > 0)), -weight

    model = fitted(learn, *max(TREE_CHOICES, key=lambda choice: quality(*choice)))
    scored = _binary(model.transform(features.where("split = 'test'")), inclusive=False)
    scored = scored.select("doc_id", F.col("toxic").cast("int"), "prediction", "probability")
    return report_metrics(scored, "toxic", report_dir or scratch_path(spark, "toxicity_tree"))


def _vectors(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings with their split; a vector that is missing has no features and takes no part."""
    vecs = read_table(spark, root, "text_vectors").where(F.col("embedding").isNotNull())
    return ml.train_test_split(ml.vector_frame(vecs), "vec_id")


def _fit_vectors(data: DataFrame, kind: str):
    """Fit the label indexer and classifier on the labelled training vectors."""
    train = _known(data.where(F.col("split") == "train"))
    n_features = len(train.select("features").first()[0])
    n_classes = train.select("label").distinct().count()
    return ml.vector_classifier_pipeline(kind, n_features, n_classes).fit(train)


def _score_vectors(model, data: DataFrame) -> DataFrame:
    """Score the test vectors with the fitted classifier alone, so unlabelled rows are scored too."""
    return model.stages[-1].transform(data.where(F.col("split") == "test"))


def _true_probability(labels: list[str]):
    """The scored probability of each row's own label: 0 for labels that training never saw, null without one."""
    at = F.array_position(F.array(*[F.lit(int(v)) for v in labels]), F.col("label")).cast("int")
    return F.when(at > 0, F.get(vector_to_array(F.col("probability")), at - 1)).when(at == 0, 0.0)


def _vector_classifier(spark: SparkSession, root: str, kind: str, report_dir: str | None) -> DataFrame:
    data = _vectors(spark, root)
    model = _fit_vectors(data, kind)
    labels = ml.indexed_labels(model)
    scored = ml.decode_prediction(_score_vectors(model, data).withColumn("p_true", _true_probability(labels)), labels)
    scored = scored.select("vec_id", F.col("label").cast("int"),
                           F.col("prediction_label").cast("int").alias("prediction"),
                           F.col("prediction_probability").alias("probability"), "p_true")
    return report_metrics(scored, "label", report_dir or scratch_path(spark, f"embedding_{kind}"))


def embedding_forest_classifier(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """Random-forest label predictions for held-out embeddings; metrics under ``report_dir/metrics``."""
    return _vector_classifier(spark, root, "forest", report_dir)


def embedding_mlp_classifier(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """Perceptron-network label predictions for held-out embeddings; metrics under ``report_dir/metrics``."""
    return _vector_classifier(spark, root, "mlp", report_dir)


#: Decision-tree settings tried by the tuning job.
TREE_GRID = [(d, b) for d in (2, 5, 8) for b in (10, 20, 30)]


def tune_tree_classifier(spark: SparkSession, root: str, grid=TREE_GRID) -> DataFrame:
    """Validation accuracy of every tree setting on a second split of the training set; best marked."""
    data = labelled_documents(spark, root).where(F.col("split") == "train").drop("split") \
        .withColumn("label", F.col("quality").cast("double"))
    data = _known(ml.train_test_split(data, "doc_id", 0.7, "valid"))
    fit, valid = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    n_valid = valid.count()
    rows = []
    for depth, bins in grid:
        model = ml.tree_pipeline(label="label", depth=depth, bins=bins).fit(fit)
        acc = model.transform(valid).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
        rows.append((depth, bins, n_valid, float(acc if acc is not None else 0.0)))
    best = sorted(rows, key=lambda r: (-r[3], r[0], r[1]))[0]
    out = [(d, b, n, a, (d, b) == (best[0], best[1])) for d, b, n, a in rows]
    return spark.createDataFrame(out, "max_depth int, max_bins int, validation_rows bigint, accuracy double, best boolean")


def score_saved_model(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Fit the quality pipeline, save it, load it back and score every unlabelled document with the copy."""
    model, _ = fit_quality_model(spark, root)
    path = model_dir or scratch_path(spark, "quality_model")
    model.write().save(path)
    loaded = PipelineModel.load(path)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    unlabelled = ml.text_features(docs.join(read_table(spark, root, "labels").select("doc_id"), "doc_id", "left_anti"))
    scored = _binary(loaded.transform(unlabelled), inclusive=True)
    return scored.select("doc_id", "prediction", "probability")


def loss_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Cross-entropy, perplexity and accuracy of the forest's held-out probabilities, overall and per label."""
    data = _vectors(spark, root)
    model = _fit_vectors(data, "forest")
    labels = ml.indexed_labels(model)
    scored = _known(_score_vectors(model, data))
    examples = ml.decode_prediction(scored, labels).select(
        "label", _true_probability(labels).alias("p_true"), (F.col("prediction_label") == F.col("label")).alias("correct"))
    overall = ml.loss_metrics(examples).withColumn("label", F.lit(None).cast("int"))
    per = ml.loss_metrics(examples, by=["label"])
    cols = ["label", "examples", "cross_entropy", "perplexity", "accuracy"]
    return overall.select(*cols).unionByName(per.select(*cols))


def label_scores(spark: SparkSession, root: str) -> DataFrame:
    """A score column per label from the forest's raw outputs, and the winning label name."""
    data = _vectors(spark, root)
    model = _fit_vectors(data, "forest")
    names = [f"label_{v}" for v in ml.indexed_labels(model)]
    scored = _score_vectors(model, data)
    out = ml.label_scores(scored, "rawPrediction", names)
    return out.select("vec_id", *[f"score_{n}" for n in names], "predicted_class")
