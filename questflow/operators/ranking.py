"""Exact positions of rows within groups, without sending a group to one task.

``Window.partitionBy(group).orderBy(...)`` puts every row of a group in one task; a group
that holds a third of a large table would not fit.  Here the rows are sorted globally
(range partitioning spreads even one hot group over many tasks), each row keeps its
partition and a number that rises within it, and per (group, partition) block sizes give
each block's offset.  The block table has at most (partitions + groups) rows; it is
broadcast only if its counted size allows it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questflow.operators.joins import checked_small
from questflow.session import fresh_path


def rank_within_groups(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str | Column],
    rank_col: str = "rank",
    size_col: str | None = None,
) -> DataFrame:
    """Add ``rank_col``: the 0-based position of each row in its group's order.

    ``order_cols`` should make the order total (end with a unique key) when ties matter.
    With ``size_col`` the group's row count is added too.  The sorted rows and their ids
    are written once as Parquet under the shared checkpoint folder, so both uses of the
    ids read one materialised copy and task retries never recompute the sort.
    """
    ordered = df.orderBy(*[F.col(c) for c in group_cols], *order_cols)
    tagged = ordered.withColumns({"_pid": F.spark_partition_id(), "_local": F.monotonically_increasing_id()})
    spark = df.sparkSession
    stored = fresh_path(spark, "ranked")
    tagged.write.parquet(stored)
    tagged = spark.read.parquet(stored)

    blocks = tagged.groupBy(*group_cols, "_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if size_col:
        blocks = blocks.withColumn(size_col, F.sum("_n").over(Window.partitionBy(*group_cols)))
    blocks = blocks.select(
        *[F.col(c).alias(f"_g_{c}") for c in group_cols],
        F.col("_pid").alias("_g_pid"),
        "_offset",
        "_first",
        *([size_col] if size_col else []),
    )
    cond = reduce(
        lambda a, b: a & b,
        [tagged[c].eqNullSafe(blocks[f"_g_{c}"]) for c in group_cols] + [tagged["_pid"] == blocks["_g_pid"]],
    )
    joined = tagged.join(checked_small(blocks), cond, "inner")
    ranked = joined.withColumn(rank_col, F.col("_offset") + F.col("_local") - F.col("_first"))
    drop = ["_pid", "_local", "_offset", "_first", "_g_pid"] + [f"_g_{c}" for c in group_cols]
    return ranked.drop(*drop)
