"""Readers and writers: prediction files round trip, cohort files, named inputs, day loads."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from conftest import assert_same_rows
from pyspark.sql import functions as F

from questflow.plans.deliveries import load_days
from questflow.plans.inputs import predictions
from questflow.sources.feature_matrix import read_feature_matrix
from questflow.sources.predictions import read_prediction_files, write_prediction_files
from questflow.sources.text_inputs import read_inputs
from questflow.operators.splits import complement, features_only


def _tmp(name):
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), name)


def test_prediction_files_round_trip_and_day_replacement(spark, sf001):
    parsed = predictions(spark, sf001).where(F.col("predicted_class").isNotNull())
    root = _tmp("predictions")
    write_prediction_files(parsed, root)
    back = read_prediction_files(spark, root)
    cols = ["snapshot_date", "user_id", "predicted_class", "prediction_probability"]
    assert_same_rows([tuple(r) for r in parsed.select(*cols).collect()], [tuple(r) for r in back.select(*cols).collect()])
    day = dt.date(2025, 9, 1)
    before_other = back.where(F.col("snapshot_date") != day).count()
    write_prediction_files(parsed.where(F.col("snapshot_date") == day).limit(5), root)
    again = read_prediction_files(spark, root)
    assert again.where(F.col("snapshot_date") == day).count() == 5
    assert again.where(F.col("snapshot_date") != day).count() == before_other
    assert read_prediction_files(spark, root, "2025-09-01").count() == 5


def test_read_inputs_names_missing_input(spark, sf001):
    got = read_inputs(spark, {"users": f"{sf001}/user_lines.parquet"})
    assert got["users"].count() > 0
    with pytest.raises(KeyError, match="users"):
        read_inputs(spark, {"users": ""})


def test_daily_load_is_idempotent_per_day(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/feature_rows.parquet")
    root = _tmp("matrix")
    load_days(rows, root)
    first = read_feature_matrix(spark, root)
    n = first.count()
    assert n == rows.select("event_id").distinct().count()
    load_days(rows, root, ["2025-09-03"])
    load_days(rows, root, ["2025-09-03"])
    assert read_feature_matrix(spark, root).count() == n
    assert read_feature_matrix(spark, root, "2025-09-03").count() == rows.where("snapshot_date = DATE'2025-09-03'").select("event_id").distinct().count()


def test_complement_and_features_only(spark):
    df = spark.createDataFrame([(1, 0.5, "a"), (2, 0.1, "b"), (3, 0.2, "a")], "id long, x double, label string")
    chosen = df.where("id = 2")
    assert sorted(r.id for r in complement(df, chosen, "id").collect()) == [1, 3]
    assert features_only(df, "label", ("id",)).columns == ["x"]
