"""A stored embedding index that follows a changing table of documents.

The index is a folder of steps. Each step holds only what changed: the vectors of new and changed
documents, and the ids of dropped ones. What is stored is recognized by a digest of its text, so a
step embeds changed texts only, and running one again after a stop adds just what is missing. Earlier
steps are never rewritten, so the index can be read as it stood after any of them. One job at a time
may write to an index.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from vellum.sources.sinks import read_if_written

Embedder = Callable[[str], list[float]]


def embed(text: Column, factory: Callable[[], Embedder]) -> Column:
    """The vector of each text, from a model that is built once per task; null for null."""
    @pandas_udf("array<float>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = factory()
        for texts in batches:
            yield pd.Series([None if t is None else model(t) for t in texts], dtype=object)

    return run(text)


def read_index(spark: SparkSession, path: str, step: int | None = None) -> DataFrame | None:
    """``doc_uri, text_sha256, embedding`` of every indexed document after ``step`` (default: the last); None without an index."""
    changes = read_if_written(spark, path)
    if changes is None:
        return None
    if step is not None:
        changes = changes.where(F.col("step") <= step)
    latest = changes.groupBy("doc_uri").agg(F.max_by(F.struct("action", "text_sha256", "embedding"), "step").alias("now"))
    return latest.where("now.action = 'upsert'").select("doc_uri", "now.text_sha256", "now.embedding")


def sync_index(docs: DataFrame, path: str, factory: Callable[[], Embedder]) -> DataFrame:
    """Bring the index at ``path`` up to ``docs(doc_uri, content)``; returns ``doc_uri, action`` of each change.

    Documents with null content are not indexed. Without an index, a new one is built.
    """
    spark = docs.sparkSession
    index, step = read_index(spark, path), 0
    wanted = docs.where("content is not null").select("doc_uri", "content", F.sha2("content", 256).alias("text_sha256"))
    if index is None:
        changes = wanted.withColumn("action", F.lit("upsert"))
    else:
        step = spark.read.parquet(path).agg(F.max("step")).first()[0]
        step = 0 if step is None else step + 1
        both = wanted.join(index.select("doc_uri", F.col("text_sha256").alias("stored")), "doc_uri", "full")
        action = F.when(F.col("content").isNull(), "delete").when(~F.col("text_sha256").eqNullSafe(F.col("stored")), "upsert")
        changes = both.withColumn("action", action).where("action is not null")
    # A step without changes leaves its number to the next one.
    target = f"{path}/step={step}"
    changes.select("doc_uri", "action", "text_sha256", embed(F.col("content"), factory).alias("embedding")).write.mode("append").parquet(target)
    return spark.read.parquet(target).select("doc_uri", "action")
