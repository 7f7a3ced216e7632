"""Streaming jobs: each replays a stored table through its monitor in arrival order and
returns what the monitor has written. A fresh folder under the shared checkpoint folder
holds the replayed input, the sink and the checkpoint of each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.plans.traces import KEYWORD_RULES
from vellum.session import ensure_utc, scratch_path
from vellum.sources.tables import read_table
from vellum.streaming import monitors
from vellum.streaming.replay import close_replay, read_replayed, replay_in_order, run_to_completion


def _replayed(spark: SparkSession, root: str, table: str, arrival: str, base: str, slices: int = 8) -> DataFrame:
    ensure_utc(spark)
    df = read_table(spark, root, table)
    files = replay_in_order(df, arrival, f"{base}/input", slices)
    return read_replayed(spark, f"{base}/input", df.schema, files)


def stream_requests_per_minute(spark: SparkSession, root: str, delay: str = "10 minutes") -> DataFrame:
    """Per-minute distinct request counts kept by a stream over the gateway log in logged_at order."""
    base = scratch_path(spark, "stream_rpm")
    stream = _replayed(spark, root, "gateway_requests", "logged_at", base)
    run_to_completion(monitors.start_requests_per_minute(stream, f"{base}/out", f"{base}/checkpoint", delay))
    return monitors.requests_per_minute_so_far(spark, f"{base}/out", f"{base}/checkpoint")


def stream_trace_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Trace alerts raised by a stream over the traces in exported_at order, once per trace and alert."""
    base = scratch_path(spark, "stream_alerts")
    stream = _replayed(spark, root, "agent_traces", "exported_at", base)
    run_to_completion(monitors.start_trace_alerts(stream, f"{base}/alerts", f"{base}/checkpoint"))
    return monitors.read_alerts(spark, f"{base}/alerts")


def stream_assemble_responses(spark: SparkSession, root: str, delay: str = "10 minutes", patience: str = "1 hour") -> DataFrame:
    """Streamed items assembled by a stream over delta events in received_at order.

    After the last event, a row a year later makes the stream close the items that never finished.
    """
    base = scratch_path(spark, "stream_items")
    events = read_table(spark, root, "response_deltas")
    stream = _replayed(spark, root, "response_deltas", "received_at", base)
    end = events.agg(F.max("received_at") + F.expr("INTERVAL 365 DAYS")).first()[0]
    close_replay(spark, f"{base}/input", events.schema, ts=end, received_at=end)
    run_to_completion(monitors.start_assemble(stream, f"{base}/out", f"{base}/checkpoint", delay, patience))
    return spark.read.parquet(f"{base}/out")


def stream_score_traces(spark: SparkSession, root: str) -> DataFrame:
    """Online assessments written by a stream that samples and scores traces as they are exported."""
    base = scratch_path(spark, "stream_scores")
    stream = _replayed(spark, root, "agent_traces", "exported_at", base)
    run_to_completion(monitors.start_score_traces(stream, f"{base}/out", f"{base}/checkpoint", KEYWORD_RULES))
    return spark.read.parquet(f"{base}/out").drop("day")
