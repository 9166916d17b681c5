"""Distributed ranks, splits and folds: exact, repeatable and independent of partitioning."""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from questflow.functions.hashing import uniform_hash
from questflow.operators.ranking import rank_within_groups
from questflow.operators.splits import add_noise_feature, split_bernoulli, split_by_key, split_stratified, user_folds


def _skewed_rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot group holds most of the rows; NULL is a group too.
        g = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", None])
        rows.append((i, g, rnd.randint(0, 50)))
    return rows


@pytest.mark.parametrize("parts", [1, 5, 16])
def test_rank_within_groups_matches_pandas(spark, parts):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "id long, g string, v long").repartition(parts)
    got = rank_within_groups(df, ["g"], [F.col("v"), F.col("id")], rank_col="r", size_col="n")
    got = {r.id: (r.r, r.n) for r in got.collect()}
    pdf = pd.DataFrame(rows, columns=["id", "g", "v"])
    pdf["g"] = pdf["g"].fillna("<null>")
    pdf = pdf.sort_values(["g", "v", "id"])
    pdf["r"] = pdf.groupby("g").cumcount()
    pdf["n"] = pdf.groupby("g")["id"].transform("size")
    want = {int(i): (int(r), int(n)) for i, r, n in zip(pdf.id, pdf.r, pdf.n)}
    assert got == want


def test_split_by_key_keeps_each_key_on_one_side(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/feature_rows.parquet").select("event_id", "user_id")
    tagged = split_by_key(rows, "user_id")
    assert tagged.count() == rows.count()
    sides = tagged.groupBy("user_id").agg(F.countDistinct("side").alias("k"))
    assert sides.where("k > 1").count() == 0
    again = split_by_key(rows.repartition(13), "user_id")
    assert sorted(tagged.collect()) == sorted(again.collect())


def test_hash_values_and_null_key(spark):
    df = spark.createDataFrame([(1,), (None,), (-1,)], "k long")
    vals = [r.u for r in df.select(uniform_hash("666", "k").alias("u")).collect()]
    assert all(0 <= v < 1 for v in vals)
    assert vals[1] == vals[2]  # a NULL key hashes like -1
    import hashlib

    want = int(hashlib.md5(b"666:1").hexdigest()[:8], 16) / 2**32
    assert math.isclose(vals[0], want)


def test_stratified_split_counts_are_exact(spark, sf001):
    m = spark.read.parquet(f"{sf001}/measurements.parquet")
    sided = split_stratified(m, "species", "row_id")
    per = {r.species: (r.n, r.t) for r in sided.groupBy("species").agg(F.count("*").alias("n"), F.count_if(F.col("side") == "train").alias("t")).collect()}
    for n, t in per.values():
        assert t == math.ceil(0.75 * n)
    assert sided.count() == m.count()


def test_stratified_split_with_a_null_class_and_a_hot_class(spark):
    rows = _skewed_rows(4000, seed=11)
    df = spark.createDataFrame(rows, "id long, g string, v long").repartition(7)
    sided = split_stratified(df, "g", "id")
    got = {r.id: r.side for r in sided.collect()}
    assert len(got) == len(rows)
    import hashlib

    by_class = {}
    for i, g, _ in rows:
        h = int(hashlib.md5(f"666:{i}".encode()).hexdigest()[:8], 16)
        by_class.setdefault(g, []).append((h, i))
    for g, members in by_class.items():
        members.sort()
        cut = math.ceil(0.75 * len(members))
        for pos, (_, i) in enumerate(members):
            assert got[i] == ("train" if pos < cut else "test"), (g, i)


def test_bernoulli_split_is_within_tolerance_and_repeatable(spark, sf001):
    m = spark.read.parquet(f"{sf001}/measurements.parquet")
    a = split_bernoulli(m, "row_id")
    for r in a.groupBy("species").agg(F.count("*").alias("n"), F.count_if(F.col("side") == "train").alias("t")).collect():
        assert abs(r.t - 0.75 * r.n) <= 4 * math.sqrt(0.1875 * r.n) + 1
    assert sorted(a.select("row_id", "side").collect()) == sorted(split_bernoulli(m.repartition(5), "row_id").select("row_id", "side").collect())


def test_user_folds_cover_all_rows(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/feature_rows.parquet")
    folds = user_folds(rows)
    assert folds.agg(F.sum("n_rows")).first()[0] == rows.count()
    assert folds.where("fold < 0 OR fold > 9").count() == 0
    assert folds.where("user_id IS NULL").count() == 1


def test_noise_column_position_and_range(spark, sf001):
    m = spark.read.parquet(f"{sf001}/measurements.parquet")
    noisy = add_noise_feature(m, "row_id")
    assert noisy.columns[:2] == ["row_id", "rnd"]
    lo, hi = noisy.agg(F.min("rnd"), F.max("rnd")).first()
    assert 0 <= lo and hi < 1
