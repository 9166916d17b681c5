"""Language identification by prediction by partial matching.

For every language, byte counts under contexts of zero to three bytes form a context tree.
A byte that a context has seen costs by its share of the counts; an unseen one costs an escape,
and the shorter context then shares out what is left among the bytes not yet excluded.  With
the counts frozen, each (context, byte) has one exact code length per language, so a text's
code length is a sum of table look-ups, and the shortest names the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of context.
ORDER = 3
#: Training documents per language, on average; fewer where a language has fewer.
TRAINING_DOCUMENTS = 2_000
#: Contexts seen less often in all languages together are left out of the trees.
LEAST_SEEN = 8
#: Text bytes looked up at once; each takes some 100 bytes of memory meanwhile.
BLOCK = 1 << 16
#: Contexts whose code lengths are worked out at once.
CONTEXTS = 1 << 10
UNKNOWN = "und"
#: Score from which a text's language stands against its label.
SURE = 0.999
_START = b"\n" * ORDER


def windows(data: np.ndarray) -> np.ndarray:
    """Each byte with the three before it, as one number; ``data`` starts with three extra bytes."""
    d = data.astype(np.uint32)
    return d[:-3] << 24 | d[1:-2] << 16 | d[2:-1] << 8 | d[3:]


def training_counts(docs: DataFrame, learn: Column, per_language: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``lang, window, n``: counts of four-byte windows in a bounded sample of labelled texts.

    Rows are drawn by a hash of id and text until about ``per_language`` documents of each language
    are left.  Rows with a null text or language, or where ``learn`` isn't true, never take part.
    """
    rows = docs.where(learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = rows.groupBy("lang").count().collect()
    share = F.lit(0.0)
    for lang, n in sizes:
        share = F.when(F.col("lang") == lang, min(1.0, per_language / n)).otherwise(share)
    drawn = rows.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                for lang, texts in batch.iloc[start : start + 256].groupby("lang")["text"]:
                    data = [text.encode("utf-8") for text in texts]
                    own = np.repeat(np.tile([False, True], len(data)), [n for d in data for n in (ORDER, len(d))])
                    joined = np.frombuffer(b"".join(part for d in data for part in (_START, d)), np.uint8)
                    seen, n = np.unique(windows(joined)[own[ORDER:]], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "window": seen.astype(np.int64), "n": n})

    return drawn.select("lang", "text").mapInPandas(count, "lang string, window long, n long").groupBy("lang", "window").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class ContextTrees:
    """Code lengths in bits for every kept context, byte class and language.

    ``classes`` maps a byte to its class (0: never seen in training), ``node`` maps three classes
    to the longest kept context that ends there, and ``bits[node, class, language]`` is the cost.
    """

    languages: list[str]
    classes: np.ndarray
    node: np.ndarray
    bits: np.ndarray

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Total bits of each text under each language."""
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        ends = np.cumsum(sizes + ORDER)
        starts = ends - sizes
        data = self.classes[np.frombuffer(b"".join(part for t in texts for part in (_START, t)), np.uint8)]
        total = np.zeros((len(texts), len(self.languages)))
        for begin in range(ORDER, len(data), BLOCK):
            stop = min(begin + BLOCK, len(data))
            near = data[begin - ORDER : stop]
            cost = self.bits[self.node[near[:-3], near[1:-2], near[2:-1]], near[3:]]
            sums = np.concatenate([np.zeros((1, cost.shape[1])), np.cumsum(cost, axis=0, dtype=np.float64)])
            first, last = np.searchsorted(ends, begin, "right"), np.searchsorted(starts, stop, "left")
            low, high = (np.clip(x[first:last], begin, stop) - begin for x in (starts, ends))
            total[first:last] += sums[high] - sums[low]
        return total


def _blended(seen: np.ndarray, parent: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Each byte's share in its context: by the counts if seen there, else what the escape leaves of ``parent``'s."""
    distinct, total = (seen > 0).sum(1, keepdims=True), seen.sum(1, keepdims=True)
    rest = (np.where(seen > 0, 0, parent) * weight).sum(1, keepdims=True)
    escape = np.where(total > 0, distinct / np.maximum(total + distinct, 1), 1)
    return np.where(seen > 0, seen / np.maximum(total + distinct, 1), escape * parent / np.maximum(rest, 1e-300))


def build_trees(counts: pd.DataFrame, least_seen: int = LEAST_SEEN) -> ContextTrees:
    """Freeze the window counts of all languages into tables of code lengths."""
    languages = sorted(counts["lang"].unique())
    window = counts["window"].to_numpy(np.uint32)
    parts = np.stack([window >> shift & 255 for shift in (24, 16, 8, 0)], axis=1).astype(np.int64)
    known = np.unique(parts[:, 3])
    classes = np.zeros(256, np.int32)
    classes[known] = np.arange(1, len(known) + 1)
    a, parts = len(known) + 1, classes[parts]
    lang, n = np.searchsorted(languages, counts["lang"].to_numpy(str)), counts["n"].to_numpy(np.float64)

    # Order 0 escapes to an even spread over all 256 bytes; class 0 is any one byte never seen.
    even = np.full((a, len(languages)), 1 / 256)
    bits, node = [], np.zeros((a, a, a), np.int32)
    below, keys = even[None], None
    # Class 0 stands for one byte out of those never seen in training.
    weight = np.ones((1, a, 1))
    weight[0, 0] = 256 - len(known)
    for order in range(ORDER + 1):
        context = sum((parts[:, 3 - k].astype(np.int64) * a ** (k - 1) for k in range(1, order + 1)), np.zeros(len(parts), np.int64))
        kept, place = np.unique(context, return_inverse=True)
        enough = np.bincount(place, n) >= (least_seen if order else 0)
        row = np.where(enough, np.cumsum(enough) - 1, -1)[place]
        kept = kept[enough]
        parent = np.searchsorted(keys, kept % a ** (order - 1)) if order else np.zeros(len(kept), int)
        by_row = np.argsort(row, kind="stable")
        base, shares = sum(len(b) for b in bits), [below[:0]]
        for start in range(0, len(kept), CONTEXTS):
            stop = min(start + CONTEXTS, len(kept))
            own = by_row[slice(*np.searchsorted(row, (start, stop), sorter=by_row))]
            seen = np.zeros((stop - start, a, len(languages)))
            np.add.at(seen, (row[own] - start, parts[own, 3], lang[own]), n[own])
            share = _blended(seen, below[parent[start:stop]], weight)
            bits.append(-np.log2(share).astype(np.float32))
            # No context is longer than the last ones, so nothing escapes to them.
            if order < ORDER:
                shares.append(share)
        below, keys = np.concatenate(shares), kept
        ids = base + np.arange(len(kept), dtype=np.int32)
        if order == 0:
            node[:] = 0
        elif order == 1:
            node[:, :, kept] = ids
        elif order == 2:
            node[:, kept // a, kept % a] = ids
        else:
            node[kept // a**2, kept // a % a, kept % a] = ids
    return ContextTrees(languages, classes, node, np.concatenate(bits))


def identify(docs: DataFrame, trees: ContextTrees, text: str = "text") -> Column:
    """Struct column ``lang, score, bits_per_byte`` for each text.

    ``lang`` is ``und``, with score 0, for texts that are null or have no letter.  The score is the share of
    the best language when each weighs by its probability of the text; ties go to the first
    language by name.
    """

    @F.pandas_udf("lang string, score double, bits_per_byte double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = []
            for start in range(0, len(texts), 256):
                part = texts.iloc[start : start + 256]
                data = [(t or "").encode("utf-8") for t in part]
                lengths = trees.code_lengths(data)
                best = lengths.argmin(axis=1)
                low = lengths.min(axis=1)
                score = 1 / np.exp2(np.maximum(low[:, None] - lengths, -1000)).sum(axis=1)
                lettered = np.array([t is not None and any(map(str.isalpha, t)) for t in part], dtype=bool)
                out.append(
                    pd.DataFrame(
                        {
                            "lang": np.where(lettered, np.array(trees.languages, dtype=object)[best], UNKNOWN),
                            "score": np.where(lettered, score, 0.0),
                            "bits_per_byte": low / np.maximum([len(d) for d in data], 1),
                        }
                    )
                )
            yield pd.concat(out, ignore_index=True) if out else pd.DataFrame({"lang": [], "score": [], "bits_per_byte": []})

    return predict(docs[text])


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """True for the rows whose id, as text, has a CRC-32 in ``fold`` of ``folds``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def learned_trees(docs: DataFrame, learn: Column) -> ContextTrees | None:
    """Trees fitted on the labelled rows where ``learn`` is true; None if there are none."""
    counts = training_counts(docs, learn).toPandas()
    return build_trees(counts) if len(counts) else None


def document_languages(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` of every document, learned from two thirds of them.

    Documents of the held-out third are scored by trees that never saw them.  Without any
    labelled row every language is ``und``.
    """
    apart = held_out("doc_id", 3, 1)
    trees = learned_trees(docs, ~apart)
    found = identify(docs, trees) if trees else F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    rows = docs.select("doc_id", apart.alias("held_out"), found.alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts that are null or have no letter, with ``lang`` put right.

    Every text is identified by trees learned from the labelled rows of the other half of all texts,
    so that a wrong label doesn't confirm itself.  The result stands in for a missing ``lang``, and
    for one that these trees know and contradict with a score of at least ``SURE``.  Where the other
    half has no labelled rows, languages stay as they are.
    """
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    parts = []
    for own in range(2):
        part, trees = lettered.where(half == own), learned_trees(docs, half != own)
        if trees:
            contradicted = F.col("lang").isin(trees.languages) & (F.col("_found.score") >= SURE)
            lang = F.when(F.col("lang").isNull() | contradicted, F.col("_found.lang")).otherwise(F.col("lang"))
            part = part.withColumn("_found", identify(part, trees)).withColumn("lang", lang).drop("_found")
        parts.append(part)
    return parts[0].union(parts[1])
