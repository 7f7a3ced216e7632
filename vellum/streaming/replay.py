"""Backfill a stream from a stored table: lay the rows out as files in arrival order.

A file stream source takes files oldest first. The table is cut into slices of about equal size by
its arrival column. Each slice is written by several tasks at once, as equally many files, after all
files of the slice before it; the stream reads the files of one slice per micro-batch. Every
micro-batch is then one contiguous range of arrivals, so a watermark computed from earlier batches
never drops an on-time row.

The table is first written once, in parallel, partitioned by slice; each slice's files are then
written from its own partition only. The number of slices grows with the table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType


def replay_in_order(df: DataFrame, arrival: str, path: str, min_slices: int = 8, slice_rows: int = 10_000_000,
                    file_rows: int = 500_000) -> int:
    """Write ``df`` under ``path`` as successive slices ordered by ``arrival``; returns the number of files in a slice.

    A slice has about ``slice_rows`` rows, or fewer so that there are ``min_slices``. Rows with equal
    arrivals stay in one slice. The slices are staged under ``path + "_slices"``, a folder this
    function creates.
    """
    t = F.unix_micros(F.col(arrival).cast("timestamp"))
    n = df.count()
    slices = max(min_slices, math.ceil(n / slice_rows))
    ends = df.agg(F.percentile_approx(t, [i / slices for i in range(1, slices)], 100 * slices)).first()[0] if slices > 1 else []
    ends = sorted(set(ends or []))
    number = F.size(F.filter(F.array(*map(F.lit, ends)).cast("array<long>"), lambda end: end < t)) if ends else F.lit(0)
    staged = path.rstrip("/") + "_slices"
    df.withColumn("_slice", number).write.mode("errorifexists").partitionBy("_slice").parquet(staged)
    schema = StructType([*df.schema.fields, StructField("_slice", IntegerType())])
    by_slice = df.sparkSession.read.schema(schema).parquet(staged)
    files = math.ceil(n / slices / file_rows) or 1
    for i in range(len(ends) + 1):
        part = by_slice.where(F.col("_slice") == i).drop("_slice")
        (part.repartition(files) if files > 1 else part.coalesce(1)).write.mode("append").parquet(path)
    return files


def close_replay(spark: SparkSession, path: str, schema: StructType, **values: object) -> None:
    """Add a last file whose one row has only the given ``values``.

    With a time far enough after all others, it tells a stream that no more rows will come, so that
    the stream closes what it still holds open.
    """
    row = spark.range(1).select(*(F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in schema))
    row.coalesce(1).write.mode("append").parquet(path)


def read_replayed(spark: SparkSession, path: str, schema, files_per_batch: int = 1) -> DataFrame:
    """The replayed files as a stream, ``files_per_batch`` files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
