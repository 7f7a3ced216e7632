"""From raw documents to a training corpus in token files.

Each stage works on all documents that the one before it kept, and its result is written to the
shared checkpoint folder and read again by the next. A stage takes ``(spark, docs, root)``, where
``root`` is the folder of the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vellum.llm import jobs
from vellum.llm.decontamination import drop_contaminated
from vellum.llm.mixing import mix_sources
from vellum.llm.near_copies import drop_near_copies
from vellum.llm.quality import keep_documents
from vellum.llm.tables import stored
from vellum.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_documents(docs)


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(docs, read_table(spark, root, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or thinned out to the target weights of their sources."""
    return mix_sources(docs)


def token_files(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token files of the mix, with each document's position and digest."""
    return jobs.digest_token_files(spark, docs)


STAGES = [
    ("quality rules", quality),
    ("near copies", near_copies),
    ("decontamination", decontamination),
    ("source mixing", mixing),
    ("token files", token_files),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages on the ``documents`` table of the folder ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
