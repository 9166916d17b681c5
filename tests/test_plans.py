"""Physical plans: JVM-only expressions, pruned scans and partition pruning."""

from __future__ import annotations

import os
import tempfile

import pytest
from questflow.plans.deliveries import load_days
from questflow.sources.feature_matrix import read_feature_matrix

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_prunes_partitions(spark, sf001):
    root = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "matrix")
    load_days(spark.read.parquet(f"{sf001}/feature_rows.parquet"), root, ["2025-09-02", "2025-09-03"])
    plan = _plan(read_feature_matrix(spark, root, "2025-09-03"))
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan and "2025-09-03" in plan
