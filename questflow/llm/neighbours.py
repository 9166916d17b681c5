"""Near-duplicate embeddings from a neighbour graph refined by NN-descent.

Every vector keeps a short list of its nearest neighbours.  A first graph comes from sorting the
vectors by the signs of random projections and comparing those that lie together.  Then the
neighbours of one vector are compared with each other, as neighbours of neighbours tend to be
near too, and better ones replace the worst, until the lists hardly change.  An audit compares a
sample of vectors with all others; while too many links are missing, further projections are
added.  Links are the list entries that reach the threshold.

A list that is full of links may hide more, to its own component and to others.  So the vectors
with such lists are held against those of every other component that is near enough for a link,
and components that have one are joined.  Then the vectors of a component with full lists are compared
in blocks that only count links, so no list of pairs is built.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questflow.llm.components import connected_components
from questflow.llm.storage import stored

COSINE = 0.9
#: Neighbours below this are not kept: they lead to no links.
FLOOR = 0.7
LIST_SIZE = 12
PROJECTION_BITS, ORDERS = 24, 12
#: Vectors compared with each other at once.
BLOCK = 512
#: Balls around vectors whose distances are compared at once.
BALLS = 2_048
ROUNDS = 6
#: Rounds end when fewer than this share of the entries are new.
LEAST_CHANGE = 0.01
AUDITED, LEAST_RECALL, EXTENSIONS = 1_000, 0.98, 4
_LINKS = "node long, other long, cosine double"


def unit_rows(vectors: pd.Series, size: int) -> np.ndarray:
    """Vectors as rows of length one in double precision; shorter ones are filled up with zeros."""
    rows = np.zeros((len(vectors), size))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def distinct_vectors(vectors: DataFrame, id_col: str, column: str) -> DataFrame:
    """``node, low, copies, vector`` for each distinct vector that can link with others."""
    value = F.col(column)
    fit = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.where(F.coalesce(fit, F.lit(False)))
    return rows.groupBy(F.xxhash64(value).alias("node")).agg(F.min(id_col).alias("low"), F.count(F.lit(1)).alias("copies"), F.any_value(value).alias("vector"))


def _near(nodes: np.ndarray, units: np.ndarray, keep: int, floor: float) -> pd.DataFrame:
    """The ``keep`` nearest other rows of each row, if at least ``floor``."""
    cosine = units @ units.T
    np.fill_diagonal(cosine, -1)
    best = np.argpartition(-cosine, min(keep, len(nodes) - 1), axis=1)[:, :keep]
    value = np.take_along_axis(cosine, best, axis=1)
    row, place = np.nonzero(value >= floor)
    return pd.DataFrame({"node": nodes[row], "other": nodes[best[row, place]], "cosine": value[row, place]})


def projected_neighbours(nodes: DataFrame, size: int, orders: range) -> DataFrame:
    """A first neighbour graph: near rows in orders by the signs of random projections."""

    def codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = unit_rows(batch["vector"], size)
            for order in orders:
                planes = np.random.default_rng(order).standard_normal((size, PROJECTION_BITS))
                code = (units @ planes > 0) @ (1 << np.arange(PROJECTION_BITS, dtype=np.int64))
                yield batch.assign(order=order, code=code)[["order", "code", "node", "vector"]]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            for start in range(0, max(len(rows) - BLOCK // 2, 1), BLOCK // 2):
                part = rows.iloc[start : start + BLOCK]
                yield _near(part["node"].to_numpy(), unit_rows(part["vector"], size), LIST_SIZE, FLOOR)
            held = rows.iloc[-(BLOCK // 2) :]

    spread = nodes.select("node", "vector").mapInPandas(codes, "order int, code long, node long, vector array<float>")
    near = spread.repartitionByRange("order", "code", "node").sortWithinPartitions("order", "code", "node")
    return near.mapInPandas(compare, _LINKS)


def _best(links: DataFrame) -> DataFrame:
    """The nearest ``LIST_SIZE`` entries of every node."""
    ranked = links.where("node != other").groupBy("node", "other").agg(F.max("cosine").alias("cosine"))
    place = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("cosine"), "other"))
    return ranked.withColumn("place", place).where(F.col("place") <= LIST_SIZE).drop("place")


def descend(lists: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """One round of NN-descent: the members of each list, and its owner, are compared."""

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_near(np.asarray(ids), unit_rows(pd.Series(list(vectors)), size), LIST_SIZE, FLOOR) for ids, vectors in zip(batch["ids"], batch["vectors"])]
            yield pd.concat(found, ignore_index=True) if found else pd.DataFrame({"node": [], "other": [], "cosine": []})

    members = lists.select("node", "other").union(lists.select("node", F.col("node").alias("other")).distinct())
    with_vectors = members.join(nodes.select(F.col("node").alias("other"), "vector"), "other")
    gathered = with_vectors.groupBy("node").agg(F.collect_list(F.struct("other", "vector")).alias("list")).where(F.size("list") > 2)
    found = gathered.select(F.col("list.other").alias("ids"), F.col("list.vector").alias("vectors")).mapInPandas(join, _LINKS)
    back = lists.select(F.col("other").alias("node"), F.col("node").alias("other"), "cosine")
    return _best(lists.select("node", "other", "cosine").union(back).union(found))


def recall(lists: DataFrame, nodes: DataFrame, size: int, cosine: float) -> float:
    """Share of the true links of a bounded sample of vectors that the lists hold.

    A full list counts as complete when all of it are links, as its vector is
    then compared with all that it could still link with.
    """
    sample = nodes.orderBy(F.xxhash64("node")).limit(AUDITED).select("node", "vector").toPandas()
    if sample.empty:
        return 1.0
    asked, ids = unit_rows(sample["vector"], size), sample["node"].to_numpy()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["node"].to_numpy()
            row, column = np.nonzero(asked @ unit_rows(batch["vector"], size).T >= cosine)
            links = pd.DataFrame({"node": ids[row], "n": ids[row] != own[column]})
            yield links.groupby("node", as_index=False)["n"].sum().astype({"n": "int64"})

    true = nodes.select("node", "vector").mapInPandas(search, "node long, n long").groupBy("node").agg(F.least(F.sum("n"), F.lit(LIST_SIZE)).alias("n"))
    held = lists.where(F.col("cosine") >= cosine).groupBy("node").agg(F.count(F.lit(1)).alias("held"))
    found, wanted = true.join(held, "node", "left").agg(F.sum(F.least("n", F.coalesce("held", F.lit(0)))), F.sum("n")).first()
    return found / wanted if wanted else 1.0


def neighbour_lists(nodes: DataFrame, size: int, cosine: float = COSINE) -> DataFrame:
    """The refined neighbour lists ``node, other, cosine`` of all ``nodes``."""
    first = projected_neighbours(nodes, size, range(ORDERS))
    for extension in range(1, EXTENSIONS + 1):
        lists = stored(_best(first), "neighbours")
        for _ in range(ROUNDS):
            better = stored(descend(lists, nodes, size), "neighbours")
            new = better.join(lists, ["node", "other"], "left_anti").count()
            lists = better
            if new <= LEAST_CHANGE * lists.count():
                break
        if recall(lists, nodes, size, cosine) >= LEAST_RECALL:
            break
        first = lists.union(projected_neighbours(nodes, size, range(extension * ORDERS, (extension + 1) * ORDERS)))
    return lists


def links_between(members: DataFrame, size: int, cosine: float) -> DataFrame:
    """``node, other``: a link between any two groups of ``members`` (``group, node, vector``) that have one.

    Each group is cut into blocks, and each block lies in a ball around its mean direction.  Only
    blocks whose balls are near enough for a link are compared vector by vector.
    """
    sizes = members.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    placed = stored(members.join(sizes, "group").select("group", F.pmod(F.xxhash64("node"), "blocks").alias("block"), "node", "vector"), "full")

    def ball(rows: pd.DataFrame) -> pd.DataFrame:
        units = unit_rows(rows["vector"], size)
        centre = units.sum(axis=0)
        length = np.linalg.norm(centre)
        centre = centre / length if length > 1e-6 else units[0]
        radius = np.arccos(np.clip(units @ centre, -1, 1)).max()
        return pd.DataFrame({"group": rows["group"].iloc[:1], "block": rows["block"].iloc[:1], "centre": [centre], "radius": [radius]})

    balls = stored(placed.groupBy("group", "block").applyInPandas(ball, "group long, block long, centre array<double>, radius double"), "balls")
    parts = max(1, math.ceil(balls.count() / BALLS))
    dealt = balls.withColumn("part", F.pmod(F.xxhash64("group", "block"), F.lit(parts)))
    everyone = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>"))
    asked = dealt.withColumn("against", everyone).withColumn("asks", F.lit(True))
    others = dealt.withColumnRenamed("part", "against").withColumn("part", everyone).withColumn("asks", F.lit(False))

    def near(rows: pd.DataFrame) -> pd.DataFrame:
        own, other = rows[rows["asks"]], rows[~rows["asks"]]
        if own.empty or other.empty:
            return pd.DataFrame({"group_a": [], "block_a": [], "group_b": [], "block_b": []})
        apart = np.arccos(np.clip(np.stack(own["centre"]) @ np.stack(other["centre"]).T, -1, 1))
        reach = own["radius"].to_numpy()[:, None] + other["radius"].to_numpy() + math.acos(cosine) + 1e-6
        a, b = np.nonzero((apart <= reach) & (own["group"].to_numpy()[:, None] < other["group"].to_numpy()))
        sides = {"a": own.iloc[a], "b": other.iloc[b]}
        return pd.DataFrame({f"{name}_{side}": part[name].to_numpy() for side, part in sides.items() for name in ("group", "block")})

    keys = ["group_a", "block_a", "group_b", "block_b"]
    pairs = stored(asked.unionByName(others).groupBy("part", "against").applyInPandas(near, ", ".join(f"{key} long" for key in keys)), "near-balls")

    def first_link(rows: pd.DataFrame) -> pd.DataFrame:
        own, other = rows[rows["asks"]], rows[~rows["asks"]]
        cosines = unit_rows(own["vector"], size) @ unit_rows(other["vector"], size).T
        a, b = np.unravel_index(cosines.argmax(), cosines.shape)
        found = slice(0, int(cosines[a, b] >= cosine))
        return pd.DataFrame({"node": own["node"].iloc[[a]][found].to_numpy(), "other": other["node"].iloc[[b]][found].to_numpy()})

    sides = [
        pairs.join(placed.withColumnsRenamed({"group": f"group_{side}", "block": f"block_{side}"}), [f"group_{side}", f"block_{side}"]).select(*keys, "node", "vector", F.lit(side == "a").alias("asks"))
        for side in "ab"
    ]
    return sides[0].union(sides[1]).groupBy(*keys).applyInPandas(first_link, "node long, other long")


def _block_counts(members: DataFrame, size: int, cosine: float) -> DataFrame:
    """Links of each member (``group, node, copies, vector``) within its group, counted in blocks."""
    sizes = members.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = members.join(sizes, "group").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    everyone = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    asked = placed.withColumn("against", everyone).select("group", "block", "against", "node", "copies", "vector", F.lit(True).alias("asks"))
    others = placed.withColumn("from", everyone).select("group", F.col("from").alias("block"), F.col("block").alias("against"), "node", "copies", "vector", F.lit(False).alias("asks"))

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        own, other = rows[rows["asks"]], rows[~rows["asks"]]
        if own.empty or other.empty:
            return pd.DataFrame({"node": [], "n_links": []})
        near = unit_rows(own["vector"], size) @ unit_rows(other["vector"], size).T >= cosine
        near &= own["node"].to_numpy()[:, None] != other["node"].to_numpy()
        return pd.DataFrame({"node": own["node"], "n_links": near @ other["copies"].to_numpy()})

    return asked.union(others).groupBy("group", "block", "against").applyInPandas(count, "node long, n_links long")


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", column: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """``id, n_links, component_id, kept`` for every row of ``vectors``.

    ``n_links`` counts the other rows within ``cosine``, ``component_id`` is the smallest id
    reachable over such links, and ``kept`` marks the row it names.  Null, empty and zero vectors, and
    those with a null or non-finite component, link with nothing.  Equal vectors are compared
    once and counted each.
    """
    nodes = stored(distinct_vectors(vectors, id_col, column), "vectors")
    size = nodes.agg(F.max(F.size("vector"))).first()[0] or 1
    links = stored(neighbour_lists(nodes, size, cosine).where(F.col("cosine") >= cosine), "links")
    groups = stored(connected_components(links, "node", "other").withColumnRenamed("component", "group"), "groups")

    full = links.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LIST_SIZE).select("node")
    hidden = stored(links_between(groups.join(full, "node").join(nodes, "node").select("group", "node", "vector"), size, cosine), "hidden-links")
    if not hidden.isEmpty():
        joined = connected_components(links.select("node", "other").union(hidden), "node", "other")
        groups = stored(joined.withColumnRenamed("component", "group"), "groups")
    enlarged = groups.join(groups.join(full, "node", "left_semi").select("group").distinct(), "group", "left_semi")
    members = enlarged.join(nodes.select("node", "copies", "vector"), "node").select("group", "node", "copies", "vector")
    either = links.select("node", "other").union(links.select("other", "node")).distinct().join(enlarged, "node", "left_anti")
    listed = either.join(nodes.select(F.col("node").alias("other"), "copies"), "other").select("node", F.col("copies").alias("n_links"))
    counts = listed.union(_block_counts(members, size, cosine)).groupBy("node").agg(F.sum("n_links").alias("n_links"))

    named = nodes.select("node", "low", "copies").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    lowest = named.groupBy("group").agg(F.min("low").alias("component"))
    found = named.join(lowest, "group").join(counts, "node", "left").select("node", "component", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    rows = vectors.select(F.col(id_col).alias("id"), F.xxhash64(column).alias("node")).join(found, "node", "left")
    component = F.coalesce("component", "id")
    return rows.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))
