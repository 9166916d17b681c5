"""Calibration and experiment readout on small made-up rows and on whole tables."""

from __future__ import annotations

import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from questflow.plans import outcomes as jobs
from questflow.plans.user_history import prediction_outcome_job

PAIR = "label double, prediction double, probability double"


def pooled(counts: list[tuple[float, int, int]]) -> list[float]:
    """Isotonic regression of (probability, pairs, right) by merging neighbours that fall."""
    blocks: list[list[int]] = []
    for _, n, right in sorted(counts):
        blocks.append([n, right, 1])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return [right / n for n, right, size in blocks for _ in range(size)]


def test_calibration_is_the_nearest_rising_sequence(spark):
    rng = random.Random(1)
    rows = []
    for _ in range(600):
        p = rng.choice([0.3, 0.4, 0.5, 0.55, 0.6, 0.7, 0.8, 0.9, 1.02])
        rows.append((0.0, 0.0 if rng.random() < p - 0.1 + rng.uniform(-0.2, 0.2) else 1.0, p))
    found = sorted(tuple(r) for r in jobs.calibration(spark.createDataFrame([*rows, (1.0, None, None)], PAIR)).collect())
    assert sum(r[1] for r in found) == len(rows)
    assert [r[3] for r in found] == pytest.approx([r[2] / r[1] for r in found])
    assert [r[4] for r in found] == pytest.approx(pooled([r[:3] for r in found]))


def test_calibration_without_pairs_is_empty(spark):
    empty = jobs.calibration(spark.createDataFrame([(1.0, None, None)], PAIR))
    assert empty.columns == ["probability", "n_pairs", "n_right", "observed", "calibrated"] and empty.count() == 0


def test_arms_are_compared_by_users_of_one_arm_only(spark):
    start = date(2025, 9, 10)
    arms = spark.createDataFrame([("a", start), ("b", start), ("c", start)], "arm string, starts_on date")
    lines = [("a", u) for u in "12355"] + [("b", u) for u in "3467"]
    cohorts = spark.createDataFrame(lines, "arm string, line string")

    def day(n: int) -> datetime:
        return datetime(2025, 9, n)

    rows = [
        (1, 1, day(1), "Happy"), (2, 1, day(2), "Sad"), (3, 1, day(10), "Happy"),  # changes by +1; midnight is after
        (4, 2, day(3), "Sad"), (5, 2, day(12), "Sad"), (6, 2, day(12), "happy"),  # 0: other spellings aren't happy
        (7, 3, day(3), "Sad"), (8, 3, day(12), "Happy"),  # in both arms
        (9, 4, day(3), "Happy"), (10, 4, day(12), "Sad"),  # -1
        (11, 5, day(3), "Happy"), (12, 5, day(12), None),  # no status afterwards
        (13, 6, day(3), "Sad"), (14, 6, day(12), "Happy"),  # +1
        (15, 7, day(3), "Sad"),  # no record afterwards
    ]
    records = spark.createDataFrame(rows, "line_id long, user_id long, updated_at timestamp_ntz, status string")
    found = sorted(tuple(r) for r in jobs.compare_arms(arms, jobs.happiness_changes(arms, cohorts, records)).collect())
    error = (0.5 / 2 + 2 / 2) ** 0.5
    assert found == [
        ("a", "b", 2, 2, 0.5, 0.0, -0.5, pytest.approx(error), pytest.approx(-0.5 / error)),
        ("a", "c", 2, 0, 0.5, None, None, None, None),
        ("b", "c", 2, 0, 0.0, None, None, None, None),
    ]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_on_whole_tables(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rows = jobs.prediction_calibration_job(spark, tables).orderBy("probability").collect()
    assert sum(r["n_pairs"] for r in rows) == prediction_outcome_job(spark, tables).agg(F.sum("n_paired")).first()[0]
    assert sum(r["n_pairs"] * r["calibrated"] for r in rows) == pytest.approx(sum(r["n_right"] for r in rows))
    values = [r["calibrated"] for r in rows]
    assert values == sorted(values) and 0 <= values[0] and values[-1] <= 1
    arms = spark.read.parquet(f"{tables}/experiment_arms.parquet").count()
    assert jobs.experiment_outcome_job(spark, tables).count() == arms * (arms - 1) // 2
