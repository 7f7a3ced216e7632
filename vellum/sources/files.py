"""File scans: CSV, JSON lines, whole text files, binary files, and in-memory records."""

from __future__ import annotations

import re
import uuid
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


#: How text is written to CSV so that it can be read back unchanged: quotes are doubled, backslashes
#: mean nothing, and white space and line breaks belong to the value.
CSV_TEXT = {"quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def scan_csv(spark: SparkSession, path: str, header: bool = True, schema: str | None = None) -> DataFrame:
    """Read a CSV file, folder or glob. Without a schema every column is a string, to be cast later.

    Quoted fields may hold quotes (doubled), commas and line breaks. ``""`` is an empty text, and
    nothing between two commas is null.
    """
    # The reader can tell the two apart only if an empty text is not what it takes for null.
    empty = uuid.uuid4().hex
    reader = spark.read.options(header=header, multiLine=True, emptyValue=empty, **CSV_TEXT)
    table = (reader.schema(schema) if schema is not None else reader).csv(path)
    return table.select(*(F.when(F.col(f.name) == empty, "").otherwise(F.col(f.name)).alias(f.name) if f.dataType == StringType() else f.name
                          for f in table.schema))


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header that :func:`scan_csv` reads back unchanged."""
    df.write.options(header=True, **CSV_TEXT).csv(path)


def scan_jsonl(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read one document per JSON line with a declared schema."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Read one document per text file: ``doc_uri`` (the file path) and ``content``."""
    return (
        spark.read.text(path, wholetext=True)
        .select(F.col("_metadata.file_path").alias("doc_uri"), F.col("value").alias("content"))
    )


def scan_binary(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Read files as ``(path, length, content)`` for models that take raw bytes; empty files too.

    Spark's reader skips empty files, so they are added from the list of files that it keeps anyway.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path).select("path", "length", "content")
    listed = [(re.sub("^file:/+", "file:/", unquote(name)),) for name in files.inputFiles()]
    empty = spark.createDataFrame(listed, "path string").join(files.select("path"), "path", "left_anti")
    return files.unionByName(empty.select("path", F.lit(0).cast("long").alias("length"), F.lit(b"").alias("content")))


def from_records(spark: SparkSession, rows: Any, schema: str | None = None) -> DataFrame:
    """A table from a list of dicts or tuples, or a pandas frame (small inputs only)."""
    return spark.createDataFrame(rows, schema=schema)
