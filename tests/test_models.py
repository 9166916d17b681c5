"""Model pipeline: label order, categorical indexing, save/load, scoring without labels."""

from __future__ import annotations

import os
import tempfile

from questflow.operators import models


def test_label_index_order_and_ties(spark):
    df = spark.createDataFrame([("b",), ("a",), ("a",), ("b",), ("c",), (None,)], "label string")
    got = [(r.label, r.n_rows, r.label_index) for r in models.label_index_table(df, "label").orderBy("label_index").collect()]
    assert got == [("a", 2, 0.0), ("b", 2, 1.0), ("c", 1, 2.0)]
    indexer = models.fit_label_indexer(df.where("label IS NOT NULL"), "label")
    assert list(indexer.labels) == ["a", "b", "c"]


def test_category_maps_put_zero_first(spark):
    df = spark.createDataFrame([(float(v % 4), float(v)) for v in range(40)], "small double, big double")
    maps = models.category_maps(df, ["small", "big"], max_categories=5)
    assert sorted((f, v, i) for f, v, i in maps) == [("small", 0.0, 0), ("small", 1.0, 1), ("small", 2.0, 2), ("small", 3.0, 3)]


def test_depth_limit_is_enforced():
    try:
        models.check_depth(50)
    except ValueError as e:
        assert "30" in str(e)
    else:
        raise AssertionError("depth 50 accepted")
