"""Streamed model output: assemble delta events into finished items.

An item's events are one response, so its pieces are gathered with a sorted
``collect_list`` per item; the table's size grows with the number of items, not their length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.functions.rows import once_per

DONE = "response.output_item.done"
FUNCTION_DELTA = "response.function_call_arguments.delta"


def assemble(events: DataFrame) -> DataFrame:
    """Per item: kind, number of delta pieces, completeness and the text joined in seq order.

    ``events`` must hold one row per (item_id, seq).
    """
    delta = F.col("event_type") != DONE
    per = events.groupBy("item_id").agg(
        F.sort_array(F.collect_list(F.when(delta, F.struct("seq", "delta")))).alias("_p"),
        F.count_if(delta).alias("pieces"),
        F.bool_or(F.col("event_type") == DONE).alias("_done"),
        F.bool_or(F.col("event_type") == FUNCTION_DELTA).alias("_fn"),
        F.min(F.when(delta, F.col("seq"))).alias("_lo"),
        F.max(F.when(delta, F.col("seq"))).alias("_hi"),
    )
    no_gap = (F.col("pieces") == 0) | ((F.col("_lo") == 0) & (F.col("_hi") == F.col("pieces") - 1))
    return per.select(
        "item_id",
        F.when(F.col("_fn"), F.lit("function_call")).otherwise(F.lit("text")).alias("kind"),
        F.col("pieces").cast("int").alias("pieces"),
        (F.col("_done") & no_gap).alias("complete"),
        F.array_join(F.transform(F.filter("_p", lambda p: p["delta"].isNotNull()), lambda p: p["delta"]), "")
        .alias("text"),
    )


def assemble_responses(events: DataFrame) -> DataFrame:
    """Assemble every item of a table of delta events (copies of (item_id, seq) count once)."""
    return assemble(once_per(events, ["item_id", "seq"]))
