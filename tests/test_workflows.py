"""Registered workflows checked against plain-Python recomputation or held-out accuracy."""

from __future__ import annotations

import collections

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from questflow.plans import exploration, feature_job, notebook
from test_user_records import plain_parse

FIELD = {name: i for i, name in enumerate(["user_id", "name", "job", "status"])}


@pytest.fixture(scope="module")
def parsed_lines(data_root):
    rows = pq.read_table(f"{data_root}/sf0.01/user_lines.parquet").to_pylist()
    return [(r["snapshot_date"], plain_parse(r["line"])) for r in rows]


def test_user_dump_aggregates_match_plain_python(spark, sf001, parsed_lines):
    users = {(p[0] if p else None) for _, p in parsed_lines}
    wizards = {p[0] for _, p in parsed_lines if p and p[2] == "Wizard"}
    seg = notebook.segment_users(spark, sf001).first()
    assert (seg.n_users, seg.n_wizards) == (len(users), len(wizards))

    levels = collections.Counter()
    for _, p in parsed_lines:
        levels[("job", p[2] if p else None)] += 1
        levels[("status", p[3] if p else None)] += 1
    got = {(r.column_name, r.level): r.n_rows for r in notebook.level_counts(spark, sf001).collect()}
    assert got == dict(levels)

    per_day = collections.defaultdict(lambda: [0, set(), 0, 0, 0])
    for day, p in parsed_lines:
        if p and p[2] == "Wizard":
            d = per_day[day]
            d[0] += 1
            d[1].add(p[0])
            d[2 if p[3] == "Happy" else 3 if p[3] is not None else 4] += 1
    got = {r.snapshot_date: r for r in feature_job.happy_rate_by_day(spark, sf001).collect()}
    assert set(got) == set(per_day)
    for day, (n, us, h, u, k) in per_day.items():
        r = got[day]
        assert (r.n_rows, r.n_users, r.n_happy, r.n_unhappy, r.n_unknown) == (n, len(us), h, u, k)


def test_distinct_users_counts_null_once(spark, sf001, parsed_lines):
    got = {r.source: r.n_users for r in notebook.distinct_users(spark, sf001).collect()}
    assert got["user_lines"] == len({(p[0] if p else None) for _, p in parsed_lines})
    fr = pq.read_table(f"{sf001}/feature_rows.parquet", columns=["user_id"]).column(0).to_pylist()
    assert got["feature_rows"] == len(set(fr))


def test_exploration_learners_beat_the_bar_on_held_out_rows(spark, sf001):
    train, test = exploration._sides(spark, sf001)
    forest = exploration.baseline_predictions(train, test)
    acc = forest.agg(F.avg((F.col("species") == F.col("predicted_species")).cast("double"))).first()[0]
    assert acc >= 0.9
    boosted = exploration.boosted_predictions(train, test)
    assert boosted.where(F.col("predicted_code") != F.bround("raw_prediction", 0)).count() == 0
    hit = boosted.agg(F.avg((F.col("predicted_code") == F.col("species_code")).cast("double"))).first()[0]
    assert hit >= 0.9
    assert test.where(F.col("x2").isNull()).count() == 0
