"""Retraining, settings, held-out metrics, importance and class drift."""

from __future__ import annotations

import os
import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F
from questflow.plans import  retraining


def _scratch(name):
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), name)


@pytest.fixture(scope="module")
def matrix(spark, sf001):
    return spark.read.parquet(f"{sf001}/feature_rows.parquet")


def test_weeks_without_a_past_or_labels(spark, matrix):
    assert retraining.retrain_weekly(matrix.limit(0), _scratch("m"), _scratch("s")).collect() == []
    last = matrix.where("snapshot_date < '2025-09-15'").withColumn("label", F.when(F.col("snapshot_date") < "2025-09-08", F.col("label")))
    (row,) = retraining.retrain_weekly(last, _scratch("m"), _scratch("s"), num_trees=2, max_depth=3).collect()
    assert row.week_start == date(2025, 9, 8) and row.test_rows == 0 and row.accuracy is None and row.first_accuracy is None
