"""Streaming jobs over deliveries landed by the test equal the batch answers, across restarts."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from questflow.plans import notebook
from questflow.streaming import jobs


def _land(table, landing, days, start):
    os.makedirs(landing, exist_ok=True)
    for i, day in enumerate(days, start=start):
        tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        out = os.path.join(tmp, "day")
        table.where(F.col("snapshot_date") == F.lit(day)).coalesce(1).write.parquet(out)
        part = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        shutil.move(os.path.join(out, part), os.path.join(landing, f"{i:05d}.parquet"))


def _two_runs(spark, table, run):
    days = sorted(r[0] for r in table.select("snapshot_date").distinct().collect())
    landing = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "landing")
    half = len(days) // 2
    _land(table, landing, days[:half], 0)
    run(landing)
    run(landing)  # a restart with nothing new changes nothing
    _land(table, landing, days[half:], half)
    run(landing)


def _scratch(name):
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), name)


@pytest.fixture(scope="module")
def odd_tables(odd_dir):
    return odd_dir


def test_activity_counts_stream_equals_batch(spark, odd_tables):
    table = spark.read.parquet(f"{odd_tables}/feature_rows.parquet")
    updates, ck = _scratch("u"), _scratch("ck")
    _two_runs(spark, table, lambda landing: jobs.run_activity_counts(spark, landing, table.schema, updates, ck, max_files=4))
    got = jobs.read_activity_counts(spark, updates).select("day_of_week", "hour", "num_samples")
    want = notebook.samples_by_dow_hour(spark, odd_tables)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_confident_audience_stream_equals_batch(spark, odd_tables):
    table = spark.read.parquet(f"{odd_tables}/prediction_lines.parquet")
    updates, ck = _scratch("u"), _scratch("ck")
    _two_runs(spark, table, lambda landing: jobs.run_confident_audience(spark, landing, table.schema, updates, ck, max_files=5))
    got = jobs.read_confident_audience(spark, updates)
    want = notebook.confident_audience(spark, odd_tables)
    assert sorted(r.user_id or -1 for r in got.collect()) == sorted(r.user_id or -1 for r in want.collect())


def test_daily_active_users_stream_equals_batch(spark, odd_tables):
    table = spark.read.parquet(f"{odd_tables}/feature_rows.parquet")
    updates, ck = _scratch("u"), _scratch("ck")
    _two_runs(spark, table, lambda landing: jobs.run_daily_active_users(spark, landing, table.schema, updates, ck, max_files=2))
    got = jobs.read_daily_active_users(spark, updates)
    valid = table.where(F.col("cur_event_date").isNotNull() & F.col("user_id").isNotNull())
    want = valid.groupBy(F.to_date("cur_event_date").alias("event_day")).agg(
        F.countDistinct("user_id").alias("n_users"), F.count("*").alias("n_rows")
    )
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_user_features_stream_equals_batch_and_quarantines(spark, odd_tables):
    from questflow.plans.feature_job import training_features
    from questflow.sources.user_records import rejected_lines

    table = spark.read.parquet(f"{odd_tables}/user_lines.parquet")
    out, quarantine, ck = _scratch("o"), _scratch("q"), _scratch("ck")
    _two_runs(spark, table, lambda landing: jobs.run_user_features(spark, landing, table.schema, out, quarantine, ck, max_files=3))
    got = spark.read.parquet(out).select(*jobs.USER_FEATURE_COLUMNS)
    want = training_features({"users": table}).select(*jobs.USER_FEATURE_COLUMNS)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    assert spark.read.parquet(quarantine).count() == rejected_lines(table).count()


def test_late_rows_are_counted_over_all_batches(spark):
    kept = spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        rows = [(i, f"2025-09-{d:02d}") for i, d in enumerate([20, 21, 1, 2, 22, 23, 24, 25, 26])]
        table = spark.createDataFrame(rows, "user_id long, at string")
        table = table.select("user_id", F.col("at").cast("timestamp_ntz").alias("cur_event_date"), F.col("user_id").alias("snapshot_date"))
        landing = os.path.join(_scratch("in"), "landing")
        _land(table, landing, range(len(rows)), 0)
        late = jobs.run_daily_active_users(spark, landing, table.schema, _scratch("u"), _scratch("ck"))
    finally:
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", kept)
    assert late == 2
