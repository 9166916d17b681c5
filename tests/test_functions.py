"""Small column helpers and frame helpers on rows the tests build, odd rows included."""

from __future__ import annotations

import math

import pytest
from questflow.operators.joins import checked_small, union_all


def test_union_all_keeps_duplicates_and_rejects_nothing_to_union(spark):
    a = spark.createDataFrame([(1, "x")], "k long, v string")
    b = spark.createDataFrame([("x", 1)], "v string, k long")
    assert union_all([a, b, a]).count() == 3
    with pytest.raises(ValueError):
        union_all([])


def test_checked_small_keeps_rows(spark):
    df = spark.range(10)
    assert checked_small(df).count() == 10
    assert checked_small(df, limit=3).count() == 10
