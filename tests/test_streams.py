"""Streaming jobs give the batch answer over the whole table, also across stops and pauses."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vellum.operators import responses, traces
from vellum.plans import streams
from vellum.sources.tables import SCHEMAS, read_table
from vellum.streaming import monitors
from vellum.streaming.replay import close_replay, read_replayed, run_to_completion


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_requests_per_minute_stream(spark, folder):
    log = read_table(spark, folder, "gateway_requests")
    on_time = log.where(F.col("logged_at") <= F.col("request_time") + F.expr("INTERVAL 10 MINUTES"))
    batch = on_time.groupBy(F.date_trunc("minute", "request_time").alias("minute")).agg(
        F.count_distinct("request_id").alias("requests"))
    assert same(streams.stream_requests_per_minute(spark, folder), batch)


def test_trace_alert_stream(spark, folder):
    batch = traces.trace_alerts(traces.distinct_traces(read_table(spark, folder, "agent_traces")))
    assert same(streams.stream_trace_alerts(spark, folder), batch)


def test_assemble_stream(spark, folder):
    ev = read_table(spark, folder, "response_deltas")
    batch = responses.assemble_responses(ev.where(F.col("received_at") <= F.col("ts") + F.expr("INTERVAL 10 MINUTES")))
    assert same(streams.stream_assemble_responses(spark, folder), batch)


def test_replay_keeps_rows_in_arrival_order(spark, small, tmp_path):
    import glob
    import os

    import pyarrow.parquet as pq

    from vellum.streaming import replay

    log = read_table(spark, small, "gateway_requests")
    path = str(tmp_path / "input")
    replay.replay_in_order(log, "logged_at", path, min_slices=3, slice_rows=50)
    assert same(spark.read.schema(log.schema).parquet(path), log)
    files = sorted(glob.glob(os.path.join(path, "*.parquet")), key=os.path.getmtime)
    columns = [pq.read_table(f, columns=["logged_at"]).column(0).to_pylist() for f in files]
    ranges = [(min(c), max(c)) for c in columns if c]
    assert len(ranges) >= 7
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


NOON = dt.datetime(2026, 5, 1, 12)
TEXT, DONE = "response.output_text.delta", "response.output_item.done"


def minutes(n):
    return NOON + dt.timedelta(minutes=n)


def test_items_come_out_once_and_whole(spark, tmp_path):
    """Made-up events: item a pauses for 20 minutes, b never ends, c gets a copy and a late piece after its end."""
    batches = [
        [("a", 0, TEXT, "slow ", 0, 0), ("b", 1, TEXT, "end", 0, 0), ("c", 1, DONE, None, 1, 1)],
        [("b", 0, TEXT, "no ", 0, 5), ("c", 0, TEXT, "quick", 1, 6)],
        [("c", 0, TEXT, "quick", 1, 6), ("d", 0, TEXT, "late", 0, 11), ("e", 0, DONE, None, 12, 12)],
        [("a", 1, TEXT, None, 20, 20), ("a", 3, DONE, None, 20, 20), ("a", 2, TEXT, "answer", 20, 21)],
    ]
    path, out, checkpoint = (str(tmp_path / name) for name in ("input", "out", "checkpoint"))
    schema = spark.createDataFrame([], SCHEMAS["response_deltas"]).schema
    stream = lambda: read_replayed(spark, path, schema)
    seen = []
    for batch in batches:
        rows = [(*r[:4], minutes(r[4]), minutes(r[5])) for r in batch]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
        # Every batch is a restart from the checkpoint.
        run_to_completion(monitors.start_assemble(stream(), out, checkpoint))
        seen.append(sorted(r.item_id for r in spark.read.schema("item_id string").parquet(out).collect()))
    assert seen == [[], ["c"], ["c", "e"], ["a", "c", "e"]]
    close_replay(spark, path, schema, ts=minutes(10_000), received_at=minutes(10_000))
    run_to_completion(monitors.start_assemble(stream(), out, checkpoint))
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == [
        ("a", "text", 3, True, "slow answer"), ("b", "text", 2, False, "no end"), ("c", "text", 1, True, "quick"), ("e", "text", 0, True, "")]


def test_traces_exported_again_are_not_scored_again(spark, small, tmp_path):
    path, out, checkpoint = (str(tmp_path / name) for name in ("input", "out", "checkpoint"))
    exported = traces.distinct_traces(read_table(spark, small, "agent_traces"))
    counts = []
    for days in (0, 2, 2):
        later = F.col("exported_at") + F.make_dt_interval(F.lit(days))
        exported.withColumn("exported_at", later).coalesce(1).write.mode("append").parquet(path)
        run_to_completion(monitors.start_score_traces(read_replayed(spark, path, exported.schema), out, checkpoint, streams.KEYWORD_RULES))
        counts.append(spark.read.parquet(out).count())
    scores = spark.read.parquet(out)
    assert counts[0] == counts[1] == counts[2] == scores.select("assessment_id").distinct().count() > 0
    slow = {r.trace_id: r.execution_duration_ms for r in exported.collect()}
    for r in scores.where("scorer = 'latency_score'").collect():
        seconds = None if slow[r.trace_id] is None else slow[r.trace_id] / 1000
        assert r.score == (None if seconds is None else pytest.approx(min(1, max(0, 1 - (seconds - 3) / 3))))
    assert scores.where("scorer = 'latency_score'").count() == len(slow)


def test_slices_are_written_by_several_tasks(spark, tmp_path):
    from vellum.streaming import replay

    log = spark.range(5000).select(F.timestamp_seconds("id").alias("at"), "id")
    path = str(tmp_path / "input")
    assert replay.replay_in_order(log, "at", path, min_slices=5, file_rows=300) == 4
    batches = []
    query = (read_replayed(spark, path, log.schema, 4).writeStream.option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True)
             .foreachBatch(lambda batch, _: batches.append(batch.agg(F.min("id"), F.max("id"), F.count("*")).first())).start())
    run_to_completion(query)
    assert len(batches) == 5 and sum(b[2] for b in batches) == 5000
    assert all(a[1] < b[0] for a, b in zip(batches, batches[1:]))
