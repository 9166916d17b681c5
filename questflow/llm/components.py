"""Connected components of a link table by alternating large-star and small-star steps.

Both steps hook nodes onto the smallest neighbour: the large star moves a node's larger
neighbours, the small star its smaller ones.  Each is an aggregation with map-side minima and
an equality join, so a node with very many links is combined early and its join partition can
be split; no group is gathered anywhere.  Links compress so well that their files say little about
their size, so the joins are merge joins and never broadcast them.  The steps repeat until the links
no longer change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questflow.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("node", "to").union(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    smallest = both.groupBy("node").agg(F.min("to").alias("low")).select("node", F.least("node", "low").alias("low"))
    larger = both.where(F.col("to") > F.col("node"))
    return larger.join(smallest.hint("merge"), "node").select(F.col("to").alias("node"), F.col("low").alias("to")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("node").agg(F.min("to").alias("low"))
    moved = links.join(smallest.hint("merge"), "node").where(F.col("to") != F.col("low"))
    return moved.select(F.col("to").alias("node"), F.col("low").alias("to")).union(smallest.select("node", F.col("low").alias("to"))).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node in a link; the component is its smallest node.

    Links may repeat, point either way or join a node to itself; links with a null end are
    ignored.  An empty link table gives an empty result.
    """
    pairs = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
    current, seen = stored(pairs.distinct(), "links"), None
    while True:
        mark = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            return current.select("node", F.col("to").alias("component")).union(current.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())
        current, seen = stored(_small_star(_large_star(current)), "links"), mark
