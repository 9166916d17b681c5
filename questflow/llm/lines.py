"""Fuzzy line deduplication over a corpus: one line of each group of near-equal lines stays.

A line is the set of its character shingles, one from each character that is no space.  MinHash
signatures of the sets are cut into bands; lines that share a band are candidates, and their
exact Jaccard similarity decides.  The links are joined into components, of which the first
occurrence in the corpus stays.

Pairs within a bucket would grow with the square of its size.  In a large bucket every line
meets the smallest one only; if its lines are in several groups after that, new signature
values split it again, several times independently, and so once more.  What is still in different
groups of a bucket after that is compared pair by pair, so all similar lines that share a band end up
together.  Only lines outside the largest group of a bucket meet all of it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questflow.llm.components import connected_components
from questflow.llm.storage import stored

SIMILARITY = 0.8
SHINGLE_CHARACTERS = 8
BANDS, BAND_ROWS = 8, 3
#: Large buckets are split so many times in a row, each time in so many independent ways, by so many values.
SPLIT_LEVELS, SPLITS, SPLIT_ROWS = 2, 4, 6
#: Lines of one band bucket that are compared pair by pair; larger buckets first meet their smallest line.
PAIRWISE_BUCKET = 16
#: Lines of a large bucket that meet its smaller groups in one part of the join.
PART_LINES = 1000
#: Characters whose shingles are made at a time.
_BLOCK_CHARACTERS = 1 << 16
#: Follows each line in the shingler's text: no character has this number.
_END = np.uint32(0xFFFFFFFF)
_SKETCH_WORDS = ["w0", "w1", "w2", "w3"]
_STEP, _MIX = 0x9E3779B97F4A7C15, np.uint64(0xFF51AFD7ED558CCD)


def line_table(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, text_hash, line_no, line`` for each line that has a letter or digit."""
    # The hash comes first: beside the explode it would be computed, and the text copied, for every line.
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), F.split(text, "\n").alias("lines"))
    rows = texts.select("id", "text_hash", F.posexplode("lines").alias("line_no", "line"))
    return rows.where(F.col("line").rlike(r"[\p{L}\p{N}]"))


def shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lines' shingles, and where each line's begin, with the end of the last.

    A shingle starts at every character but white space and has ``SHINGLE_CHARACTERS`` characters, fewer
    at the end of the line.  Every line needs a character that is no white space.
    """
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    gap = SHINGLE_CHARACTERS
    codes = np.full(int(lengths.sum()) + gap * len(lines), _END)
    place = np.arange(int(lengths.sum())) + np.repeat(gap * np.arange(len(lines)), lengths)
    codes[place] = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), "<u4")
    hashes = codes.astype(np.uint64) + np.uint64(1)
    width = 1
    while width < SHINGLE_CHARACTERS:
        hashes[:-width] = hashes[:-width] * np.uint64(pow(_STEP, width, 1 << 64)) + hashes[width:]
        width *= 2
    starts = (codes != _END) & (codes != 32) & ~((codes >= 9) & (codes <= 13))
    before = np.concatenate(([0], np.cumsum(starts)))
    hashes = hashes[starts]
    return (hashes ^ (hashes >> np.uint64(32))) * _MIX, before[np.concatenate(([0], np.cumsum(lengths + gap)))]


def signatures(lines: list[str], seed: int, values: int) -> np.ndarray:
    """One row per line: its least shingle hash in each of ``values`` random orders."""
    hashes, at = shingle_hashes(lines)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    draw = np.random.default_rng(seed)
    out = np.empty((len(lines), values), np.uint32)
    for k, (factor, shift) in enumerate(zip(draw.integers(0, 1 << 32, values, np.uint32) | np.uint32(1), draw.integers(0, 1 << 32, values, np.uint32))):
        out[:, k] = np.minimum.reduceat(short * factor + shift, at[:-1])
    return out


def _blocks(texts: list[str]) -> Iterator[slice]:
    """Slices of ``texts`` of about ``_BLOCK_CHARACTERS`` characters each."""
    start = size = 0
    for at, text in enumerate(texts):
        size += len(text)
        if size >= _BLOCK_CHARACTERS:
            yield slice(start, at + 1)
            start, size = at + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def with_keys(lines: DataFrame, seed: int, keys: int, rows: int) -> DataFrame:
    """``line_hash, keys`` of each row: hashes of ``rows`` signature values each."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["line"].to_pylist()
            for block in _blocks(texts):
                values = signatures(texts[block], seed, keys * rows).astype(np.uint64).reshape(-1, rows)
                joined = np.tile(np.arange(keys, dtype=np.uint64), len(values) // keys)
                for k in range(rows):
                    joined = (joined ^ values[:, k]) * _MIX
                    joined ^= joined >> np.uint64(29)
                offsets = pa.array(np.arange(0, len(joined) + 1, keys), pa.int32())
                column = pa.ListArray.from_arrays(offsets, pa.array(joined.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch["line_hash"][block.start : block.stop], column], ["line_hash", "keys"])

    return lines.select("line_hash", "line").mapInArrow(sign, "line_hash long, keys array<long>")


def shared_buckets(bands: DataFrame) -> DataFrame:
    """``band, line_hash, members, low`` of every line in a bucket that others share; ``low`` is its smallest."""
    # Spark takes the exploded rows for as small as the arrays and would broadcast them.
    rows = bands.select("line_hash", F.explode("keys").alias("band"))
    buckets = rows.groupBy("band").agg(F.count(F.lit(1)).alias("members"), F.min("line_hash").alias("low")).where("members > 1")
    return rows.join(buckets.hint("merge"), "band")


def candidate_pairs(shared: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of line hashes to compare, ``a`` above ``b``.

    In a bucket of up to ``PAIRWISE_BUCKET`` lines that is every pair; in a larger one every line
    meets the bucket's smallest, so the work stays linear in the bucket.
    """
    few = shared.where(F.col("members") <= PAIRWISE_BUCKET).select("band", "line_hash")
    pairs = few.select("band", F.col("line_hash").alias("a")).join(few.select("band", F.col("line_hash").alias("b")).hint("merge"), "band").where("a > b").select("a", "b")
    stars = shared.where((F.col("members") > PAIRWISE_BUCKET) & (F.col("line_hash") > F.col("low"))).select(F.col("line_hash").alias("a"), F.col("low").alias("b"))
    return pairs.union(stars).distinct()


def split_again(shared: DataFrame, groups: DataFrame, texts: DataFrame, seed: int) -> DataFrame:
    """New buckets, as ``shared_buckets`` gives them, of the large ones whose lines are in several groups.

    A line goes into ``SPLITS`` new buckets for each old one.
    """
    grouped = shared.where(F.col("members") > PAIRWISE_BUCKET).join(groups, F.col("line_hash") == F.col("node"), "left")
    grouped = grouped.select("band", "line_hash", F.coalesce("component", "line_hash").alias("group"))
    mixed = grouped.groupBy("band").agg((F.min("group") != F.max("group")).alias("mixed")).where("mixed")
    owed = stored(grouped.join(mixed, "band", "left_semi").select("band", "line_hash"), "owed")
    keys = with_keys(texts.join(owed.select("line_hash").distinct(), "line_hash", "left_semi"), seed, SPLITS, SPLIT_ROWS)
    own = F.transform("keys", lambda key: F.xxhash64("band", key))
    return shared_buckets(owed.join(keys, "line_hash").select("line_hash", own.alias("keys")))


def sketched(lines: DataFrame) -> DataFrame:
    """``line_hash, line`` with the number of distinct shingles ``size`` and a ``sketch`` of 256 bits.

    Every shingle turns one bit over, so two sketches differ in at most as many bits as the sets in shingles.
    """

    def draw(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["line"].to_pylist()
            for block in _blocks(texts):
                hashes, at = shingle_hashes(texts[block])
                owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
                order = np.lexsort((hashes, owner))
                hashes, owner = hashes[order], owner[order]
                new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])))
                hashes, sizes = hashes[new], np.bincount(owner[new])
                starts = np.cumsum(sizes) - sizes
                place = hashes >> np.uint64(56)
                bits = np.uint64(1) << (place & np.uint64(63))
                words = [np.bitwise_xor.reduceat(np.where(place >> np.uint64(6) == k, bits, np.uint64(0)), starts).view(np.int64) for k in range(4)]
                sketch = pa.StructArray.from_arrays([pa.array(w) for w in words], _SKETCH_WORDS)
                own = batch.slice(block.start, len(sizes))
                yield pa.RecordBatch.from_arrays([own["line_hash"], own["line"], pa.array(sizes, pa.int64()), sketch], ["line_hash", "line", "size", "sketch"])

    fields = ", ".join(f"{w}: long" for w in _SKETCH_WORDS)
    return lines.select("line_hash", "line").mapInArrow(draw, f"line_hash long, line string, size long, sketch struct<{fields}>")


def remaining_pairs(shared: DataFrame, groups: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(a, b)`` of lines in different groups of a large bucket that can be similar, ``a`` above ``b``.

    At least one line of such a pair is outside the bucket's largest group, so those lines meet all
    lines of the bucket, a part of it at a time.  Pairs whose sketches differ in more bits than similar
    lines can differ in shingles are left out.
    """
    large = shared.where(F.col("members") > PAIRWISE_BUCKET).join(groups, F.col("line_hash") == F.col("node"), "left")
    large = stored(large.select("band", "line_hash", "members", F.coalesce("component", "line_hash").alias("group")), "large-buckets")
    sizes = large.groupBy("band", "members", "group").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("band", "members").agg(F.max(F.struct("n", "group")).alias("top")).where("top.n < members")
    parts = F.ceil(F.col("members") / PART_LINES).alias("parts")
    mixed = large.drop("members").join(largest.select("band", F.col("top.group").alias("main"), parts).hint("merge"), "band")
    mixed = mixed.join(texts.select("line_hash", "size", "sketch").hint("merge"), "line_hash")
    line = F.struct("line_hash", "group", "size", "sketch")
    everyone = mixed.select("band", F.pmod("line_hash", "parts").alias("part"), line.alias("one"), "main")
    outside = mixed.where("group != main").select("band", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), line.alias("other"))
    differing = sum((F.bit_count(F.col(f"one.sketch.{w}").bitwiseXOR(F.col(f"other.sketch.{w}"))) for w in _SKETCH_WORDS), F.lit(0))
    # Rounding must not leave out a pair at the limit.
    possible = differing * (1 + similarity) <= (F.col("one.size") + F.col("other.size")) * (1 - similarity) + 1e-6
    met = everyone.join(outside.hint("merge"), ["band", "part"])
    met = met.where("one.group != other.group and (one.group = main or one.line_hash > other.line_hash)").where(possible)
    return met.select(F.greatest("one.line_hash", "other.line_hash").alias("a"), F.least("one.line_hash", "other.line_hash").alias("b")).distinct()


def between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose lines are in different groups so far."""
    for side in "ab":
        found = groups.select(F.col("node").alias(side), F.col("component").alias(f"group_{side}"))
        pairs = pairs.join(found, side, "left").withColumn(f"group_{side}", F.coalesce(f"group_{side}", side))
    return pairs.where("group_a != group_b").select("a", "b")


def verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose exact Jaccard similarity reaches ``similarity``."""
    both = pairs.join(texts.select(F.col("line_hash").alias("a"), F.col("line").alias("line_a")), "a")
    both = both.join(texts.select(F.col("line_hash").alias("b"), F.col("line").alias("line_b")), "b").select("a", "b", "line_a", "line_b")

    def alike(a: set, b: set) -> bool:
        least = min(len(a), len(b))
        return least >= similarity * max(len(a), len(b)) and (shared := len(a & b)) >= similarity * (len(a) + len(b) - shared)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch["line_a"].to_pylist(), batch["line_b"].to_pylist()
            similar = []
            for block in _blocks(left):
                (a, at), (b, bt) = shingle_hashes(left[block]), shingle_hashes(right[block])
                for k in range(len(at) - 1):
                    similar.append(alike(set(a[at[k] : at[k + 1]].tolist()), set(b[bt[k] : bt[k + 1]].tolist())))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return both.mapInArrow(compare, "a long, b long")


def _with_links(links: DataFrame, groups: DataFrame, pairs: DataFrame, texts: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """``links`` with the similar ones of ``pairs``, and the groups that they make."""
    more = stored(verified(pairs, texts, similarity), "similar")
    if more.isEmpty():
        return links, groups
    links = links.union(more)
    return links, connected_components(links, "a", "b")


def line_groups(lines: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``node, component``: the group of each line hash that is linked to another line's.

    Lines link at a Jaccard similarity of ``similarity`` if they share a band, however many others do.
    """
    bands = stored(with_keys(lines, 0, BANDS, BAND_ROWS).dropDuplicates(["line_hash"]), "signatures")
    shared = stored(shared_buckets(bands), "bands")
    needed = shared.select("line_hash").distinct()
    texts = stored(sketched(lines.join(needed, "line_hash", "left_semi").dropDuplicates(["line_hash"])), "shared-lines")
    links = stored(verified(candidate_pairs(shared), texts, similarity), "similar")
    groups = connected_components(links, "a", "b")
    split = shared
    for seed in range(1, SPLIT_LEVELS + 1):
        split = stored(split_again(split, groups, texts, seed), "bands")
        links, groups = _with_links(links, groups, between_groups(candidate_pairs(split), groups), texts, similarity)
    return _with_links(links, groups, remaining_pairs(shared, groups, texts, similarity), texts, similarity)[1]


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, text_hash, removed``: the line numbers that repeat an earlier line, per document.

    Earlier means a smaller (id, text hash, line number); a null id comes first.
    """
    lines = line_table(docs, id_col, text).withColumn("line_hash", F.xxhash64("line"))
    groups = line_groups(lines)
    places = lines.select("line_hash", F.struct("id", "text_hash", "line_no").alias("place"))
    distinct = places.groupBy("line_hash").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    named = stored(distinct.join(groups, distinct["line_hash"] == groups["node"], "left").withColumn("group", F.coalesce("component", "line_hash")), "lines")
    heads = named.groupBy("group").agg(F.min("first").alias("head"), F.max("last").alias("tail")).where("head < tail")
    repeated = named.join(heads, "group").select("line_hash", "head")
    gone = places.join(repeated, "line_hash").where("place > head")
    return gone.groupBy("place.id", "place.text_hash").agg(F.collect_set("place.line_no").alias("removed"))


def deduplicate_lines(docs: DataFrame, id_col: str = "doc_id", text: str = "text", count_col: str = "lines_removed") -> DataFrame:
    """``docs`` with repeated lines cut from the text, and their number as ``count_col``.

    A column of ``docs`` with that name is replaced.
    Every row stays: a text that only repeats others becomes empty, and a null text stays null.
    Lines without a letter or digit are never removed.  Rows equal in id and text count as one
    and keep the same lines.
    """
    removed = repeated_lines(docs, id_col, text).select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), "removed")
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_row"))
    joined = packed.join(removed, F.col(f"_row.{id_col}").eqNullSafe(F.col("_id")) & (F.xxhash64(f"_row.{text}") == F.col("_hash")), "left")
    kept = F.array_join(F.filter(F.split(f"_row.{text}", "\n"), lambda line, at: ~F.array_contains("removed", at)), "\n")
    body = F.when(F.col("removed").isNull(), F.col(f"_row.{text}")).otherwise(kept)
    columns = [body.alias(c) if c == text else F.col(f"_row.{c}") for c in docs.columns if c != count_col]
    return joined.select(*columns, F.coalesce(F.size("removed"), F.lit(0)).alias(count_col))
