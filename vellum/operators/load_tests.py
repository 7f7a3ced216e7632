"""Endpoint load tests: latency and throughput profile per concurrency, and saturation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def throughput_profile(samples: DataFrame) -> DataFrame:
    """Per endpoint and concurrency: samples, median latency, tokens/s, first-token time, ms per token.

    Medians are exact: the mean of the two middle latencies, found by running counts over the distinct
    ones, so no task holds all latencies of a group at once.
    """
    group = ["endpoint_name", "concurrency", "target_output_tokens"]
    ok = samples.where((F.col("status_code") == 200) & F.col("latency_s").isNotNull())
    counts = ok.groupBy(*group, "latency_s").agg(
        F.count("*").alias("n"), *(f(c).alias(f"{name}_{c}") for c in ("prompt_tokens", "completion_tokens") for f, name in ((F.sum, "sum"), (F.count, "count"))))
    ordered = Window.partitionBy(*group).orderBy("latency_s")
    placed = counts.withColumns({"upto": F.sum("n").over(ordered), "all": F.sum("n").over(Window.partitionBy(*group))})

    def median_at(target: int) -> Column:
        at = F.col("target_output_tokens") == target
        low = F.min(F.when(at & (2 * F.col("upto") >= F.col("all")), F.col("latency_s")))
        return (low + F.min(F.when(at & (2 * F.col("upto") > F.col("all")), F.col("latency_s")))) / 2

    def mean_at_256(column: str) -> Column:
        at = F.col("target_output_tokens") == 256
        return F.try_divide(F.sum(F.when(at, F.col(f"sum_{column}"))), F.sum(F.when(at, F.col(f"count_{column}"))))

    per = placed.groupBy("endpoint_name", "concurrency").agg(
        F.sum("n").alias("samples"), median_at(256).alias("median_latency_s"), (mean_at_256("prompt_tokens") + mean_at_256("completion_tokens")).alias("tokens"),
        median_at(1).alias("first_token_s"), median_at(128).alias("half_length_s"))
    return per.select(
        "endpoint_name", "concurrency", "samples", "median_latency_s",
        F.try_divide(F.col("tokens") * F.col("concurrency"), F.col("median_latency_s")).alias("tokens_per_s"), "first_token_s",
        ((F.col("median_latency_s") - F.col("half_length_s")) / (256 - 128) * 1000).alias("ms_per_token"))


def saturation_point(profile: DataFrame, gain: float = 0.1) -> DataFrame:
    """Per endpoint, the first concurrency whose throughput gain over the previous level is below ``gain``.

    Levels without a throughput are skipped: each level is compared with the nearest lower
    level that has one. Every endpoint of the profile gets a row, null when none saturates.
    """
    tps = F.col("tokens_per_s")
    before = Window.partitionBy("endpoint_name").orderBy("concurrency").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last(tps, ignorenulls=True).over(before)
    g = profile.withColumn("_g", F.try_divide(tps, prev) - 1)
    first = g.groupBy("endpoint_name").agg(F.min(F.when(F.col("_g") < gain, F.col("concurrency"))).alias("c"))
    return first.select("endpoint_name", F.col("c").cast("int").alias("saturation_concurrency"))
