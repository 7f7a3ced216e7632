"""Streaming monitors: requests per minute, trace alerts, response assembly and online scoring.

Each monitor writes to a sink with a checkpoint and is started with a trigger of the
caller's choice (``availableNow=True`` for a backfill, ``processingTime`` for a live feed).
After a stop, restarting with the same checkpoint resumes from the last committed batch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vellum.operators.evaluation import sample_pairs
from vellum.functions.rows import once_per
from vellum.sources.sinks import read_if_written
from vellum.streaming.items import ITEM_SCHEMA, ItemAssembler
from vellum.operators.traces import keyword_score, latency_score, trace_alerts, trace_question
from vellum.functions.text import word_count


def _interval(delay: str) -> F.Column:
    return F.expr(f"INTERVAL {delay}")


# --------------------------------------------------------------------------- requests per minute

def requests_per_minute_stream(log: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Distinct requests per UTC minute of request_time, counting rows logged within ``delay``.

    Rows logged more than ``delay`` after their request_time are late and dropped. The
    watermark on request_time bounds the de-duplication and aggregation state; a minute is
    emitted (append mode) once the watermark passes its end.
    """
    on_time = log.where(F.col("logged_at") <= F.col("request_time") + _interval(delay))
    return (on_time.withWatermark("request_time", delay)
            .dropDuplicates(["request_id", "request_time"])
            .groupBy(F.window("request_time", "1 minute"))
            .agg(F.count(F.lit(1)).alias("requests")))


def start_requests_per_minute(log: DataFrame, out: str, checkpoint: str, delay: str = "10 minutes",
                              **trigger) -> StreamingQuery:
    """Write closed minutes to Parquet at ``out``, checkpointed at ``checkpoint``."""
    agg = requests_per_minute_stream(log, delay).select(F.col("window.start").alias("minute"), "requests")
    return (agg.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(**(trigger or {"availableNow": True})).start())


def requests_per_minute_so_far(spark, out: str, checkpoint: str) -> DataFrame:
    """Closed minutes from the sink plus the minutes still open in the stream's state.

    The open minutes are read from the checkpoint with the state store reader (the window
    aggregation is the stream's first stateful operator), so the result covers all input
    processed so far without recomputing it.
    """
    closed = spark.read.parquet(out).select("minute", "requests")
    state = spark.read.format("statestore").option("operatorId", 0).load(checkpoint)
    open_minutes = state.select(F.col("key.window.start").alias("minute"), F.col("value.count").alias("requests"))
    return closed.unionByName(open_minutes.join(closed.select("minute"), "minute", "left_anti"))


# --------------------------------------------------------------------------- trace alerts

def alert_writer(sink: str):
    """``foreachBatch`` function appending new alerts to ``sink/batch=<id>``.

    Alerts already present in earlier batches are skipped with an anti-join on
    (trace_id, alert), so a trace exported again days later raises nothing new. A batch whose
    folder already holds committed output is not written again, so replaying a batch after a
    failure writes it once and nothing stored is rewritten.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = f"{sink}/batch={batch_id}"
        try:
            spark.read.parquet(target)
            return
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
        alerts = trace_alerts(batch.dropDuplicates(["trace_id"])).dropDuplicates(["trace_id", "alert"])
        try:
            seen = spark.read.parquet(sink).where(F.col("batch") < batch_id).select("trace_id", "alert")
            alerts = alerts.join(seen, ["trace_id", "alert"], "left_anti")
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "Unable to infer schema" not in str(err):
                raise
        alerts.write.mode("append").parquet(target)

    return write


def start_trace_alerts(traces: DataFrame, sink: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Raise alerts for traces as they are exported; each (trace, alert) once."""
    return (traces.writeStream.foreachBatch(alert_writer(sink)).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_alerts(spark, sink: str) -> DataFrame:
    """Alerts written by :func:`start_trace_alerts`."""
    return spark.read.parquet(sink).select("trace_id", "alert", "value")


# --------------------------------------------------------------------------- response assembly

def assemble_stream(events: DataFrame, delay: str = "10 minutes", patience: str = "1 hour", slack: str = "1 minute") -> DataFrame:
    """Assemble items from delta events in any order, leaving out events received over ``delay`` late.

    An item comes out once: as soon as its done event and every piece before it are there, or
    unfinished after no event of it has come for ``patience``. ``slack`` is how far the order in
    which events are read may differ from the order in which they were received. A row without an
    item only moves the time on.
    """
    on_time = events.where(F.col("received_at") <= F.col("ts") + _interval(delay))
    wait = int(on_time.sparkSession.range(1).select(F.unix_millis(F.timestamp_seconds(F.lit(0)) + _interval(patience))).first()[0])
    return (on_time.withWatermark("received_at", slack).select("item_id", "seq", "event_type", "delta", "received_at")
            .groupBy("item_id").transformWithState(ItemAssembler(wait), ITEM_SCHEMA, "Append", "EventTime"))


def start_assemble(events: DataFrame, out: str, checkpoint: str, delay: str = "10 minutes", patience: str = "1 hour", **trigger) -> StreamingQuery:
    """Write assembled items to Parquet at ``out`` as they finish."""
    spark, setting = events.sparkSession, "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    # A query keeps the settings that it started with; this store has the timers that the assembly needs.
    spark.conf.set(setting, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return (assemble_stream(events, delay, patience).writeStream.format("parquet").option("path", out)
                .option("checkpointLocation", checkpoint).outputMode("append").trigger(**(trigger or {"availableNow": True})).start())
    finally:
        spark.conf.set(setting, before)


# --------------------------------------------------------------------------- online scoring

#: Scorers run on traces as they arrive, and the share of traces each one samples.
ONLINE_RATES = {"latency_score": 1.0, "response_length": 0.2, "keyword_coverage": 0.1}


def online_scores(traces: DataFrame, rules: Sequence, rates: Mapping[str, float] = ONLINE_RATES) -> DataFrame:
    """Sample distinct ``traces`` per scorer and score them with the code scorers, as a long assessment table."""
    scored = sample_pairs(traces, list(rates), rates, default_rate=0.0)
    topic, share = keyword_score(trace_question(), F.col("response"), rules)
    words = word_count("response")
    score = (F.when(F.col("scorer") == "latency_score", latency_score(F.col("execution_duration_ms")))
             .when(F.col("scorer") == "response_length",
                   F.when(F.col("response").isNotNull(), F.when(words.between(20, 150), 1.0).otherwise(0.0)))
             .when(F.col("scorer") == "keyword_coverage", share))
    return scored.select(
        F.sha2(F.concat_ws(":", "scorer", "trace_id"), 256).alias("assessment_id"), "trace_id", "scorer",
        score.cast("double").alias("score"), F.lit("CODE").alias("source_type"),
        F.col("exported_at").alias("created_at"), F.to_date("request_time").alias("day"))


def score_writer(out: str, rules: Sequence, rates: Mapping[str, float] = ONLINE_RATES):
    """``foreachBatch`` function that appends the scores not stored yet under ``out``, by day of the request.

    A trace keeps its request time when it is exported again, however much later, so only the days
    in the batch are searched for its scores. Running a batch again after a stop adds what is missing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        scores = online_scores(once_per(batch, ["trace_id"]), rules, rates)
        stored = read_if_written(batch.sparkSession, out)
        if stored is not None:
            days = [r[0] for r in batch.select(F.to_date("request_time")).distinct().collect()]
            scores = scores.join(stored.where(F.col("day").isin(days)).select("assessment_id"), "assessment_id", "left_anti")
        scores.write.mode("append").partitionBy("day").parquet(out)

    return write


def start_score_traces(traces: DataFrame, out: str, checkpoint: str, rules: Sequence, **trigger) -> StreamingQuery:
    """Write online assessments to Parquet at ``out``; each trace is scored once by each of its scorers."""
    return (traces.writeStream.foreachBatch(score_writer(out, rules)).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
