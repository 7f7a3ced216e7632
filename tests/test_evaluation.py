"""Evaluation datasets and reports on small tables."""

import datetime

from vellum.operators import evaluation as ev
from vellum.plans import evaluation as plans

FLAT = ("record_id string, dataset_name string, question string, customer_name string, expected_response string, "
        "category string, created_time timestamp, last_update_time timestamp")


def test_new_records_win_over_stored_ones_with_the_same_inputs(spark):
    old, late = datetime.datetime(2024, 1, 1), datetime.datetime(2024, 3, 1)
    stored = spark.createDataFrame([("s1", "d", "How?", None, "old", "a", old, late), ("s2", "d", "How?", "Ann", "hers", None, old, old)], FLAT)
    new = spark.createDataFrame([("n1", "t", "How?", None, "new", None, old, old), ("n2", "t", "Why?", None, "so", None, old, old)], FLAT)
    once = ev.merge_by_inputs(stored, new)
    rows = {r.record_id: (r.expected_response, r.category) for r in once.collect()}
    assert rows == {"s1": ("new", "a"), "s2": ("hers", None), "n2": ("so", None)}
    assert sorted(map(str, ev.merge_by_inputs(once, new).collect())) == sorted(map(str, once.collect()))


def test_regressions_are_counted_per_scorer(spark, small, tmp_path):
    found = plans.find_regressions(spark, small, report_dir=str(tmp_path / "report")).collect()
    counts = {r.scorer: r.regressions for r in spark.read.parquet(str(tmp_path / "report" / "counts")).collect()}
    assert counts == {s: sum(r.scorer == s for r in found) for s in {r.scorer for r in found}}
