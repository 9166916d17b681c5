"""SimHash near-duplicate documents through an index of deletion variants.

A document's 64-bit fingerprint takes, for every bit, the majority over the hashes of its
word shingles.  Fingerprints at most two bits apart are linked: cut into two halves, one half
then differs by at most one bit, so the two agree on that half once one bit position is
blanked.  Every distinct fingerprint is indexed under its 64 one-wildcard half values, an
equality join on them gives the candidates, and the bit distance decides.

A half value shared by very many fingerprints would make that join quadratic.  Fingerprints
in such a crowded bucket are linked another exact way: each lists itself and its 64 one-bit
neighbours, and all that list the same value are at most two bits apart, so each is linked
to the smallest of them.

A small table of fingerprints has very many variants, which Spark's size estimates do not see.
The joins on them are merge joins, so that no side is gathered for a broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questflow.llm.components import connected_components
from questflow.llm.storage import stored

HASH_SEED = 42
SHINGLE_WORDS = 3
#: Fingerprints in one index bucket that are compared pair by pair; larger buckets go the other way.
PAIRWISE_BUCKET = 32
_BLOCK = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of the word shingles of ``text``; 0 if it has no word."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    n = max(1, len(found) - words + 1)
    ones = np.zeros(64, dtype=np.int64)
    digest = partial(xxhash.xxh64_intdigest, seed=HASH_SEED)
    for start in range(0, n, _BLOCK):
        stop = min(n, start + _BLOCK)
        columns = [found[start + k : stop + k] for k in range(min(words, len(found)))]
        hashes = np.fromiter(map(digest, map(b" ".join, zip(*columns))), dtype="<u8", count=stop - start)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS) -> Column:
    """Column with the fingerprint of each text."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return simhash(docs[text])


def _bit(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def _far(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def close_pairs(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values at most two bits apart."""
    half = F.when(F.col("at") < 32, F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))).otherwise(F.shiftrightunsigned("fingerprint", 32))
    blanked = half.bitwiseAND(F.bitwise_not(_bit(F.col("at") % 32)))
    variants = prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("at"))
    variants = variants.select("fingerprint", F.call_function("shiftleft", F.col("at").cast("long"), F.lit(32)).bitwiseOR(blanked).alias("variant"))
    buckets = variants.groupBy("variant").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = stored(variants.join(buckets.hint("merge"), "variant"), "variants")

    few = shared.where(F.col("members") <= PAIRWISE_BUCKET)
    pairs = few.select("variant", F.col("fingerprint").alias("a")).join(few.select("variant", F.col("fingerprint").alias("b")).hint("merge"), "variant")
    pairs = pairs.where((F.col("a") < F.col("b")) & (_far("a", "b") <= 2)).select("a", "b")

    crowded = shared.where(F.col("members") > PAIRWISE_BUCKET).select("fingerprint").distinct()
    flips = F.explode(F.sequence(F.lit(0), F.lit(64))).alias("at")
    near = crowded.select("fingerprint", flips).select(
        "fingerprint", F.when(F.col("at") < 64, F.col("fingerprint").bitwiseXOR(_bit(F.col("at")))).otherwise(F.col("fingerprint")).alias("middle")
    )
    lowest = near.groupBy("middle").agg(F.min("fingerprint").alias("b"))
    stars = near.join(lowest.hint("merge"), "middle").where(F.col("fingerprint") != F.col("b")).select(F.col("fingerprint").alias("a"), "b")
    return pairs.union(stars).distinct()


def grouped(docs: DataFrame, id_col: str, text: str, words: int = SHINGLE_WORDS) -> DataFrame:
    """``id, text_hash, fingerprint, group, component_id`` for every row of ``docs``."""
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), fingerprints(docs, text, words).alias("fingerprint"))
    rows = stored(rows, "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("low")), "prints")
    groups = connected_components(close_pairs(prints.select("fingerprint")), "a", "b")
    named = prints.join(groups, prints["fingerprint"] == groups["node"], "left").select("fingerprint", "low", F.coalesce("component", "fingerprint").alias("group"))
    lowest = named.groupBy("group").agg(F.min("low").alias("component_id"))
    return rows.join(named.join(lowest, "group").select("fingerprint", "group", "component_id"), "fingerprint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """Every row's id, ``fingerprint`` (long) and ``component_id``.

    The component is the smallest id reachable over fingerprints at most two bits apart.
    Null and wordless texts have fingerprint zero and link like any other; rows with a null
    id take part, but never name a component while another id does.  Repeated rows repeat in
    the result, and columns besides the two that are named are not looked at.
    """
    return grouped(docs, id_col, text, words).select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: that with the smallest id.

    A group without any id keeps one row, and so do rows equal in id and text.
    """
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash")
    first = grouped(docs, id_col, text).groupBy("group").agg(F.min(place).alias("first")).select(F.col("first.id").alias("_id"), F.col("first.text_hash").alias("_hash"))
    keyed = docs.withColumn("_text_hash", F.xxhash64(text))
    kept = keyed.join(first, keyed[id_col].eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")), "left_semi")
    return kept.dropDuplicates([id_col, "_text_hash"]).drop("_text_hash")
