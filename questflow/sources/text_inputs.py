"""Named raw text inputs: one DataFrame of lines per input name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a Parquet table with a ``line`` column, or of text files (one line per row)."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return (
        spark.read.text(path)
        .withColumnRenamed("value", "line")
        .withColumn("line_id", F.monotonically_increasing_id())
        .withColumn("snapshot_date", F.lit(None).cast("date"))
    )


def read_inputs(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """Each named input's lines; an input without a path is an error naming it."""
    missing = [name for name, path in paths.items() if not path]
    if missing:
        raise KeyError(f"no path given for input(s) {missing}")
    return {name: read_lines(spark, path) for name, path in paths.items()}
