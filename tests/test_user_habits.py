"""Periods, habits and places of users on small made-up rows and on whole tables."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from questflow.plans import user_habits as jobs
from questflow.plans.user_history import point_in_time_training_job

EVENT = "event_id long, user_id long, snapshot_date date, label string"


def at(day: int) -> datetime:
    return datetime(2025, 9, day)


def test_periods_end_where_job_or_status_changes(spark):
    rows = [
        (1, 7, at(1), "Wizard", "Happy"),
        (2, 7, at(2), "Wizard", "Happy"),
        (3, 7, at(3), "Wizard", None),
        (4, 7, at(4), "Wizard", None),
        (5, 7, at(5), "Knight", "Sad"),
        (6, 7, at(5), "Wizard", "Happy"),  # same time, larger line: this one counts
        (7, 8, at(9), None, None),
    ]
    records = spark.createDataFrame(rows, "line_id long, user_id long, updated_at timestamp_ntz, job string, status string")
    found = sorted(tuple(r) for r in jobs.user_periods(records).collect())
    assert found == [
        (7, at(1), at(3), "Wizard", "Happy", 2),
        (7, at(3), at(5), "Wizard", None, 2),
        (7, at(5), None, "Wizard", "Happy", 1),
        (8, at(9), None, None, None, 1),
    ]


def plain_habits(events: set[tuple]) -> dict[int, tuple]:
    """The same features by comparing every event with all others."""
    out = {}
    for event, user, day, _ in events:
        theirs = [(d, label) for _, u, d, label in events if user is not None and u == user and d < day]
        week = [(d, label) for d, label in theirs if (day - d).days <= 7]
        labels = Counter(label for _, label in week if label in ("X", "Y", "Z"))
        shares = [labels[c] / labels.total() if labels else None for c in "XYZ"]
        out[event] = (len(week), len({d for d, _ in week}), *shares, min(((day - d).days for d, _ in theirs), default=None))
    return out


def test_habits_equal_a_comparison_of_all_events(spark):
    rng = random.Random(3)
    first = date(2025, 9, 1)
    events = {(i, rng.choice([1, 1, 1, 2, 3, None]), first + timedelta(rng.randrange(25)), rng.choice(["X", "Y", "Z", "x", None])) for i in range(150)}
    frame = spark.createDataFrame([*events, *list(events)[:20]], EVENT)
    found = {r["event_id"]: tuple(r[c] for c in jobs.HABITS) for r in jobs.with_recent_habits(frame).collect()}
    expected = plain_habits(events)
    assert found.keys() == expected.keys()
    for event, values in expected.items():
        assert found[event] == pytest.approx(values, nan_ok=False) if None not in values else found[event] == values


def test_places_are_lower_medians_of_known_positions(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([1, 1, 2]), rng.choice("XY"), float(rng.randrange(-5, 5)), rng.uniform(-60, 60)) for i in range(200)]
    odd = [(900, 1, "X", 0.0, 0.0), (901, 1, "X", None, None), (902, 1, "X", float("nan"), 1.0), (903, None, "X", 1.0, 1.0), (904, 1, None, 1.0, 1.0), (905, 3, "Z", 0.0, 8.0)]
    frame = spark.createDataFrame(rows + odd + rows[:30], "event_id long, user_id long, label string, cur_lon double, cur_lat double")
    groups = defaultdict(list)
    for _, user, label, lon, lat in [*rows, odd[-1]]:
        if lon or lat:
            groups[user, label].append((lon, lat))

    def km(a, b):
        (x1, y1), (x2, y2) = (map(math.radians, p) for p in (a, b))
        return 6371 * math.acos(min(1.0, math.sin(y1) * math.sin(y2) + math.cos(y1) * math.cos(y2) * math.cos(x1 - x2)))

    found = {(r["user_id"], r["label"]): r for r in jobs.usual_places(frame).collect()}
    assert found.keys() == groups.keys()
    for key, points in groups.items():
        lon, lat = (sorted(p[k] for p in points)[(len(points) - 1) // 2] for k in (0, 1))
        assert tuple(found[key])[2:5] == (len(points), lon, lat)
        assert found[key]["mean_km"] == pytest.approx(sum(km(p, (lon, lat)) for p in points) / len(points), abs=1e-3)
    assert found[3, "Z"]["mean_km"] == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_on_whole_tables(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    periods = jobs.user_history_job(spark, tables)
    assert periods.where("valid_to is null").count() == periods.select("user_id").distinct().count() > 0
    events = point_in_time_training_job(spark, tables).where("line_id is not null")
    holds = (periods["valid_from"] <= events["cur_event_date"]) & (periods["valid_to"].isNull() | (events["cur_event_date"] < periods["valid_to"]))
    joined = events.join(periods, (events["user_id"] == periods["user_id"]) & holds)
    assert joined.count() == joined.where(events["job"].eqNullSafe(periods["job"])).count() == events.count()
    rows = spark.read.parquet(f"{tables}/feature_rows.parquet")
    assert jobs.history_feature_job(spark, tables).count() == rows.select("event_id").distinct().count()
    known = rows.dropDuplicates(["event_id"]).where("user_id is not null and label is not null and not isnan(cur_lon) and not isnan(cur_lat) and (cur_lon != 0 or cur_lat != 0)")
    assert jobs.user_places_job(spark, tables).agg(F.sum("n_events")).first()[0] == known.where("cur_lon is not null and cur_lat is not null").count()
