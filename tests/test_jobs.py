"""Feature job sink and approximate counts against their exact versions."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from questflow.plans.feature_job import run_feature_job, training_features


def test_feature_job_writes_twenty_files_and_replaces_target(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/user_lines.parquet")
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "matrix")
    run_feature_job({"users": lines}, out)
    files = [f for f in os.listdir(out) if f.endswith(".parquet")]
    assert len(files) == 20
    first = spark.read.parquet(out).count()
    run_feature_job({"users": lines}, out)
    assert spark.read.parquet(out).count() == first == training_features({"users": lines}).count()
    back = spark.read.parquet(out)
    assert back.where(F.col("job") != "Wizard").count() == 0
    assert back.where(F.col("status").isNull() & F.col("isHappy").isNotNull()).count() == 0


def test_feature_job_names_a_missing_input(spark):
    with pytest.raises(KeyError, match="users"):
        training_features({"other": spark.range(1)})
