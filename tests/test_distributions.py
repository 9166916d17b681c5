"""Exact quantiles, running sums and distances between distributions against plain Python."""

from __future__ import annotations

import math
import random
from bisect import bisect_right
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from questflow.plans import monitoring

HUGE = 1.7e308


def plain_drift(rows, features):
    unique = {r["event_id"]: r for r in rows}.values()
    weeks = {}
    for r in unique:
        weeks.setdefault(r["snapshot_date"] - timedelta(days=r["snapshot_date"].weekday()), []).append(r)
    out, first = [], min(weeks, default=None)
    for f in features:
        present = {w: sorted(float(r[f]) for r in rs if r[f] is not None and r[f] == r[f]) for w, rs in weeks.items()}
        share = lambda w, v: bisect_right(present[w], v) / len(present[w])
        missing = lambda w: 1 - len(present[w]) / len(weeks[w])
        for w in weeks:
            if w != first:
                ks = max((abs(share(w, v) - share(first, v)) for v in {*present[w], *present[first]}), default=None) if present[w] and present[first] else None
                out.append((f, w, len(weeks[w]), missing(w), missing(first), ks))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_drift_equals_a_plain_comparison(spark, data_root, folder):
    found = monitoring.feature_drift_by_week(spark, f"{data_root}/{folder}").collect()
    rows = spark.read.parquet(f"{data_root}/{folder}/feature_rows.parquet").select("event_id", "snapshot_date", *monitoring.WATCHED_FEATURES).collect()
    assert_same_rows(found, plain_drift(rows, monitoring.WATCHED_FEATURES))


def test_drift_ignores_scale_and_handles_missing_weeks(spark):
    draw = random.Random(4)
    day = date(2025, 9, 1)
    rows = [(i, day + timedelta(days=i % 21), draw.choice([None, math.nan, 1.0, 1.0, draw.gauss(0, 1) + i % 21 / 9]), None if i % 21 < 7 else 1.0) for i in range(3000)]
    frame = spark.createDataFrame(rows + rows[:50], "event_id long, snapshot_date date, a double, b double")
    found = {(r.feature, r.week_start): r.ks for r in monitoring.feature_drift(frame.withColumn("c", F.exp("a")), ["a", "b", "c"]).collect()}
    for week in (day + timedelta(days=7), day + timedelta(days=14)):
        assert 0 < found["a", week] < 1 and found["a", week] == pytest.approx(found["c", week]) and found["b", week] is None
    assert monitoring.feature_drift(frame.limit(0), ["a"]).collect() == []
