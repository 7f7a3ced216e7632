"""Machine learning on Spark ML: repeatable splits, text features, classifiers, metrics and tuning.

Splits are hash buckets of the key, so a row's side never depends on partitioning or on a
random seed. Text features are built-in column expressions (no Python per row). Metrics
come from one ``groupBy(label, prediction).count()`` confusion table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier, LogisticRegression, MultilayerPerceptronClassifier, RandomForestClassifier,
)
from pyspark.ml.feature import MinMaxScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.hashing import md5_prefix_int
from vellum.functions.text import word_count


def split_bucket(key: Column, salt: str = "", buckets: int = 10000) -> Column:
    """MD5 bucket of ``salt + key`` (key in decimal text), in [0, buckets)."""
    return F.pmod(md5_prefix_int(F.concat(F.lit(salt), key.cast("string"))), F.lit(buckets))


def train_test_split(df: DataFrame, key: str, ratio: float = 0.7, salt: str = "") -> DataFrame:
    """Add ``split``: 'train' when the key's bucket is below ratio * 10000, else 'test'."""
    return df.withColumn("split", F.when(split_bucket(F.col(key), salt) < F.lit(ratio * 10000), "train")
                         .otherwise("test"))


#: Numeric properties of a text used as classifier features.
TEXT_FEATURES = ("chars", "words", "mean_word_len", "upper_share", "digit_share", "punct_share", "lines",
                 "distinct_word_share", "non_ascii_share")


def text_features(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns of :data:`TEXT_FEATURES`, computed with built-in expressions."""
    t = F.coalesce(F.col(text), F.lit(""))
    chars = F.length(t).cast("double")
    words = word_count(t).cast("double")
    safe = F.greatest(chars, F.lit(1.0))

    def share(pattern: str) -> Column:
        return F.length(F.regexp_replace(t, pattern, "")).cast("double") / safe

    tokens = F.split(F.lower(t), r"\s+")
    return df.withColumns({
        "chars": chars,
        "words": words,
        "mean_word_len": chars / F.greatest(words, F.lit(1.0)),
        "upper_share": share(r"[^\p{Lu}]"),
        "digit_share": share(r"[^\p{N}]"),
        "punct_share": share(r"[^\p{P}]"),
        "lines": (F.size(F.split(t, "\n")) - 1).cast("double"),
        "distinct_word_share": F.size(F.array_distinct(tokens)).cast("double") / F.greatest(
            F.size(tokens).cast("double"), F.lit(1.0)),
        "non_ascii_share": share(r"[\x00-\x7F]"),
    })


#: Letters of a word's beginning that count as a term of their own, so that languages with long words have terms that repeat.
BEGINNING = 4


def distinct_terms(text: Column) -> Column:
    """The distinct lower-case words of a text and, with a star, the beginnings of its longer words."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"(?U)\W+"))
    starts = F.transform(F.filter(words, lambda w: F.length(w) > BEGINNING), lambda w: F.concat(F.substring(w, 1, BEGINNING), F.lit("*")))
    return F.array_remove(F.concat(words, F.array_distinct(starts)), "")


def marker_terms(train: DataFrame, text: str, label: str, least_z: float = 4.0, most: int = 1000) -> list[str]:
    """Terms that more texts of class 1 hold than of class 0, by a two-proportion z-test; the clearest ``most`` of them."""
    n1, n = train.agg(F.sum(label), F.count(label)).first()
    if not n1 or n1 == n:
        return []
    terms = train.select(F.explode(distinct_terms(F.col(text))).alias("term"), F.col(label).alias("y"))
    held = terms.groupBy("term").agg(F.sum("y").alias("a"), F.count("*").alias("all")).where("a > 2")
    share = F.col("all") / n
    z = (F.col("a") / n1 - (F.col("all") - F.col("a")) / (n - n1)) / F.sqrt(share * (1 - share) * (1 / n1 + 1 / (n - n1)) + 1e-12)
    return [r[0] for r in held.withColumn("z", z).where(F.col("z") >= least_z).orderBy(F.desc("z"), "term").limit(most).collect()]


def count_markers(df: DataFrame, text: str, markers: Sequence[str]) -> DataFrame:
    """Add ``markers``, the number of marker terms in a text, and ``marker_share``, relative to the terms of the text."""
    terms = distinct_terms(F.col(text))
    found = F.size(F.array_intersect(terms, F.array(*map(F.lit, markers)).cast("array<string>"))).cast("double")
    return df.withColumns({"markers": found, "marker_share": found / F.sqrt(F.size(terms) + F.lit(1.0))})


def class_one_probability(col: str = "probability") -> Column:
    """Probability of class 1 from a probability vector."""
    return vector_to_array(F.col(col))[1]


# --------------------------------------------------------------------------- pipelines

def logistic_pipeline(features: Sequence[str] = TEXT_FEATURES, label: str = "label", max_iter: int = 10,
                      reg: float = 0.3) -> Pipeline:
    """Assemble, min-max scale (training bounds only) and fit a logistic regression."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="raw_features", handleInvalid="keep"),
        MinMaxScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol=label, maxIter=max_iter, regParam=reg),
    ])


def tree_pipeline(features: Sequence[str] = TEXT_FEATURES, label: str = "label", depth: int = 5,
                  bins: int = 32, seed: int = 42, leaf: float = 0.0, weight: str | None = None) -> Pipeline:
    """Assemble and fit a decision tree whose leaves hold at least the share ``leaf`` of the training rows.

    ``weight`` names a column that says how much each row counts.
    """
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep"),
        DecisionTreeClassifier(featuresCol="features", labelCol=label, maxDepth=depth, maxBins=bins, seed=seed,
                               minWeightFractionPerNode=leaf, **({"weightCol": weight} if weight else {})),
    ])


def vector_classifier_pipeline(kind: str, n_features: int, n_classes: int, trees: int = 20, seed: int = 42,
                               hidden: Sequence[int] = (10, 10)) -> Pipeline:
    """Index the label and fit a random forest (``kind='forest'``) or a perceptron network (``'mlp'``)."""
    indexer = StringIndexer(inputCol="label_text", outputCol="label_index", stringOrderType="alphabetAsc")
    if kind == "forest":
        model = RandomForestClassifier(featuresCol="features", labelCol="label_index", numTrees=trees, seed=seed)
    else:
        model = MultilayerPerceptronClassifier(featuresCol="features", labelCol="label_index", seed=seed,
                                               layers=[n_features, *hidden, n_classes], maxIter=200)
    return Pipeline(stages=[indexer, model])


def vector_frame(vectors: DataFrame) -> DataFrame:
    """Embeddings as an ML vector column ``features`` and the label as text for indexing."""
    return vectors.select("vec_id", "label", array_to_vector(F.col("embedding")).alias("features"),
                          F.col("label").cast("string").alias("label_text"))


def indexed_labels(model: PipelineModel) -> list[str]:
    """Label values in index order, from the fitted indexer of a vector classifier pipeline."""
    return list(model.stages[0].labels)


def decode_prediction(scored: DataFrame, labels: list[str]) -> DataFrame:
    """Map the predicted index back to the label value; probability of the predicted class."""
    table = F.array(*[F.lit(int(v)) for v in labels])
    probs = vector_to_array(F.col("probability"))
    return scored.withColumns({
        "prediction_label": F.element_at(table, F.col("prediction").cast("int") + 1),
        "prediction_probability": F.array_max(probs),
    })


# --------------------------------------------------------------------------- metrics

def classification_metrics(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy, and precision, recall and F1 per class and weighted by support, as long rows.

    Rows: (metric, class, value) with class null for accuracy and the weighted figures.
    Rows whose label is missing cannot be right or wrong and are left out.
    """
    confusion = predictions.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("y"), F.col(prediction).alias("p")).agg(
        F.count(F.lit(1)).alias("n"))
    conf = confusion
    per_true = conf.groupBy("y").agg(F.sum("n").alias("support"), F.sum(F.when(F.col("y") == F.col("p"),
                                                                               F.col("n"))).alias("tp"))
    per_pred = conf.groupBy(F.col("p").alias("y")).agg(F.sum("n").alias("predicted"))
    cls = per_true.join(per_pred, "y", "full").select(
        "y", F.coalesce("support", F.lit(0)).alias("support"), F.coalesce("tp", F.lit(0)).alias("tp"),
        F.coalesce("predicted", F.lit(0)).alias("predicted"))
    cls = cls.withColumns({
        "precision": F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted")), F.lit(0.0)),
        "recall": F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0)),
    }).withColumn("f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                                F.col("precision") + F.col("recall")), F.lit(0.0)))
    per_class = cls.select(F.explode(F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col("y").cast("string").alias("class"), F.col(m).alias("value"))
          for m in ("precision", "recall", "f1")])).alias("r")).select("r.*")
    weighted = cls.agg(
        (F.sum(F.col("tp")) / F.sum("support")).alias("accuracy"),
        *[(F.sum(F.col(m) * F.col("support")) / F.sum("support")).alias(f"weighted_{m}")
          for m in ("precision", "recall", "f1")])
    overall = weighted.select(F.explode(F.array(
        *[F.struct(F.lit(m).alias("metric"), F.lit(None).cast("string").alias("class"), F.col(m).alias("value"))
          for m in ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1")])).alias("r")).select("r.*")
    return overall.unionByName(per_class)


def majority_accuracy(train: DataFrame, test: DataFrame, label: str) -> float:
    """Accuracy on ``test`` of always predicting the most frequent training label."""
    top = train.groupBy(label).count().orderBy(F.col("count").desc(), F.col(label)).first()[0]
    return test.agg(F.avg(F.when(F.col(label) == top, 1.0).otherwise(0.0))).first()[0]


def loss_metrics(df: DataFrame, prob: str = "p_true", correct: str = "correct", by: Sequence[str] = ()) -> DataFrame:
    """Cross-entropy (mean -ln p of the true class or token), perplexity exp(CE) and accuracy."""
    p = F.greatest(F.col(prob), F.lit(1e-12))
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias("examples"), F.avg(-F.log(p)).alias("cross_entropy"),
                              F.avg(F.col(correct).cast("double")).alias("accuracy"))
    return agg.withColumn("perplexity", F.exp("cross_entropy"))


def label_scores(df: DataFrame, raw: str, names: Sequence[str], sigmoid: bool = False) -> DataFrame:
    """One named score column per class from a raw output vector, and the winning class name."""
    arr = vector_to_array(F.col(raw))
    if sigmoid:
        arr = F.transform(arr, lambda x: 1 / (1 + F.exp(-x)))
    scored = df.withColumn("_s", arr)
    cols = {f"score_{n}": F.col("_s")[i] for i, n in enumerate(names)}
    best = F.array_position(F.col("_s"), F.array_max("_s"))
    name_table = F.array(*[F.lit(n) for n in names])
    return scored.withColumns(cols).withColumn("predicted_class", F.element_at(name_table, best.cast("int"))) \
        .drop("_s")
