"""Merkle trees over a table's rows, kept as append logs in postorder.

The rows of one tree are its leaves, in order.  Every two consecutive nodes become the SHA-256
of their hexadecimal digests; a last node without a partner is hashed alone.  Leaves are dealt
into aligned blocks, so that each block is a whole subtree, and one task appends a block's nodes
in the order in which they are completed.  The blocks' roots are the leaves of the next tier,
until a tree has one block.  In such a log the place of a node follows from the sizes of the
subtrees before it (``log_position``), so proofs read siblings by their position and no node
stores a pointer.

* A table without rows has no trees; a tree of one leaf has that leaf as its root.
* A null tree name is a tree of its own, and equal rows are leaves of their own.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from questflow.llm.storage import stored
from questflow.operators.joins import checked_small
from questflow.operators.ranking import rank_within_groups

# A block holds 2 ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 12
_BLOCK = 1 << BLOCK_LEVELS


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row: each field is ``-`` if null, else its UTF-8 byte count, ``:`` and its value."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts]), 256)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def append_log(leaves: list[str], height: int) -> list[str]:
    """All nodes of a tree of ``height`` levels above its leaves, in the order they are completed."""
    log, waiting = [], []
    for node in leaves:
        level = 0
        log.append(node)
        while waiting and waiting[-1][0] == level:
            node, level = _hash(waiting.pop()[1] + node), level + 1
            log.append(node)
        waiting.append((level, node))
    level, node = waiting.pop()
    while level < height:
        partner = waiting.pop()[1] if waiting and waiting[-1][0] == level else ""
        node, level = _hash(partner + node), level + 1
        log.append(node)
    return log


def log_position(level: int, index: int, leaves: int) -> int:
    """Where the log of a tree with that many leaves holds the ``index``-th node of a level.

    A full subtree ends with its last leaf ``e``: before that leaf come ``e`` leaves and all
    subtrees completed by them.  The others are completed last, one a level from the bottom up.
    """
    last = ((index + 1) << level) - 1
    if last < leaves:
        return 2 * last - last.bit_count() + level
    full_levels = (leaves & -leaves).bit_length() - 1
    return 2 * leaves - leaves.bit_count() + level - full_levels - 1


def _height(leaves: int, size: int) -> int:
    """Levels above the leaves of a block, in a tier of ``size`` leaves."""
    return BLOCK_LEVELS if size > _BLOCK else (leaves - 1).bit_length()


def _write_block(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("index")
    size = int(block["size"].iloc[0])
    log = append_log(block["digest"].tolist(), _height(len(block), size))
    tree, number = block["tree"].iloc[0], int(block["index"].iloc[0]) >> BLOCK_LEVELS
    return pd.DataFrame({"tree": [tree], "block": number, "size": size, "leaves": len(block), "log": [log]})


def build_logs(leaves: DataFrame) -> list[DataFrame]:
    """The logs of all trees, one table per tier from the leaves up.

    ``leaves`` has ``tree`` (string), ``index`` (gapless from 0 in its tree), ``size`` (the
    tree's leaves) and ``digest``.  A tier's table has a row per block: ``tree``, ``block``, ``size``
    (leaves of the tree in this tier), ``leaves`` (of this block) and its ``log``.
    """
    tiers, level = [], leaves.select("tree", "index", "size", "digest")
    while True:
        blocks = level.groupBy("tree", F.shiftright("index", BLOCK_LEVELS)).applyInPandas(
            _write_block, "tree string, block long, size long, leaves int, log array<string>"
        )
        tiers.append(stored(blocks, "merkle-log"))
        above = tiers[-1].where(F.col("size") > _BLOCK)
        if above.isEmpty():
            return tiers
        level = above.select(
            "tree", F.col("block").alias("index"), F.ceil(F.col("size") / _BLOCK).alias("size"), F.element_at("log", -1).alias("digest")
        )


def roots(tiers: list[DataFrame]) -> DataFrame:
    """``tree`` and ``root`` of every tree."""
    tops = [t.where(F.col("size") <= _BLOCK).select("tree", F.element_at("log", -1).alias("root")) for t in tiers]
    out = tops[0]
    for top in tops[1:]:
        out = out.union(top)
    return out


def _read_siblings(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
    if asked.empty or block.empty:
        return asked.assign(siblings=None).iloc[:0]
    row = block.iloc[0]
    leaves, log, above = int(row["leaves"]), row["log"], row["above"]
    levels = []
    for level in range(_height(leaves, int(row["size"]))):
        nodes = -(-leaves >> level)
        levels.append([log[log_position(level, i, leaves)] for i in range(nodes)])
    above = [] if above is None else list(above)
    siblings = []
    for index in (asked["index"] % _BLOCK).tolist():
        path = []
        for level, nodes in enumerate(levels):
            other = (index >> level) ^ 1
            path.append(nodes[other] if other < len(nodes) else None)
        siblings.append(path + above)
    return asked.assign(siblings=siblings)


def with_siblings(tiers: list[DataFrame], asked: DataFrame, tier: int = 0) -> DataFrame:
    """``asked`` (``tree``, ``index`` and any more columns) with each leaf's ``siblings``, bottom up.

    An entry is null where a node has no partner.  A leaf should be asked for once.
    """
    blocks = tiers[tier]
    if tier + 1 < len(tiers):
        inner = blocks.where(F.col("size") > _BLOCK).select("tree", F.col("block").alias("index"))
        upper = with_siblings(tiers, inner, tier + 1).select(F.col("tree").alias("_t"), F.col("index").alias("_b"), F.col("siblings").alias("above"))
        blocks = blocks.join(upper, F.col("tree").eqNullSafe(F.col("_t")) & (F.col("block") == F.col("_b")), "left").drop("_t", "_b")
    else:
        blocks = blocks.withColumn("above", F.lit(None).cast("array<string>"))
    schema = StructType([*asked.schema, StructField("siblings", ArrayType(StringType()))])
    grouped = asked.groupBy("tree", F.shiftright("index", BLOCK_LEVELS).alias("block"))
    return grouped.cogroup(blocks.groupBy("tree", "block")).applyInPandas(_read_siblings, schema)


def folded(digest: Column, index: Column, siblings: Column) -> Column:
    """The root that a leaf's digest and its siblings lead to."""

    def up(node: Column, other: Column) -> Column:
        other_text = F.coalesce(other, F.lit(""))
        joined = F.when(node["index"] % 2 == 1, F.concat(other_text, node["digest"])).otherwise(F.concat(node["digest"], other_text))
        return F.struct(F.sha2(joined, 256).alias("digest"), F.shiftright(node["index"], 1).alias("index"))

    return F.aggregate(siblings, F.struct(digest.alias("digest"), index.cast("long").alias("index")), up, lambda node: node["digest"])


def manifest(rows: DataFrame, order_by: str) -> DataFrame:
    """Every row with its inclusion proof in a manifest of all rows.

    ``rows`` has ``tree``, ``digest``, the column of ``order_by`` and any others to keep.  Each tree's
    leaves go by that column, equal ones by digest; the trees' roots, in the order of their
    names with null first, are the leaves of the manifest's own tree.  Added are ``index`` and
    ``siblings`` in the row's tree, its ``subroot``, that one's ``top_index`` and ``top_siblings``, and ``root``.
    """
    leaves = rank_within_groups(rows, ["tree"], [F.col(order_by), F.col("digest")], "index", "size")
    leaves = stored(leaves, "merkle-leaves")
    tiers = build_logs(leaves)
    subroots = roots(tiers).select(F.lit(None).cast("string").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest"))
    subroots = stored(rank_within_groups(subroots, ["tree"], [F.col("name")], "index", "size"), "merkle-subroots")
    top = build_logs(subroots)
    root = roots(top).first()
    proved = with_siblings(top, subroots.drop("size")).select(
        "name",
        F.col("digest").alias("subroot"),
        F.col("index").alias("top_index"),
        F.col("siblings").alias("top_siblings"),
        F.lit(root and root["root"]).cast("string").alias("root"),
    )
    found = with_siblings(tiers, leaves.drop("size"))
    return found.join(checked_small(proved), F.col("tree").eqNullSafe(F.col("name")), "left").drop("name")
