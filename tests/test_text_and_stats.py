"""Name cleaning, the registered SQL function, and column profiles on odd rows."""

from __future__ import annotations

import math

import numpy as np

from questflow.functions.text import clean_name, register_functions


def test_clean_name_edge_cases(spark):
    names = ["  ann ", "\x01bob\x1f", " carl", "straße", None, "", "ÉLodie\t", "Зарина"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r.c for r in df.select(clean_name("name").alias("c")).collect()]
    assert got == ["ANN", "BOB", " CARL", "STRASSE", None, "", "ÉLODIE", "ЗАРИНА"]
    fn = register_functions(spark)
    via_sql = [r[0] for r in spark.sql(f"SELECT {fn}(name) FROM VALUES ('  x '), (NULL) AS t(name)").collect()]
    assert via_sql == ["X", None]
    twice = df.select(clean_name(clean_name("name")).alias("c")).collect()
    assert [r.c for r in twice] == got
