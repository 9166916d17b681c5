"""Benchmark decontamination: shared word n-grams find the places, Smith-Waterman scores them.

Every n-gram of a test item is a seed, however often the corpus holds it: in a large corpus most
n-grams are frequent, and an edited copy may keep no rare one.  A training document that holds a
seed is aligned with the item around it, unless it has too few of the item's words there to reach
the least score.  The local alignment tolerates replaced, missing and added words, so edited copies
score close to verbatim ones, while a shared turn of phrase stays far below.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questflow.llm.storage import stored
from questflow.operators.joins import union_all

#: Words of a seed; a copy with every fourth word replaced keeps such runs.
SEED_WORDS = 3
#: Share of the item's best possible score that marks a document as contaminated.
LEAST_SCORE = 0.5
#: A match is also worth so many words in a row, or the whole item; documents aren't dropped for shorter items.
LEAST_WORDS = 5
MATCH, MISMATCH, GAP = 2, -1, -1
#: Test items that one pass over the corpus carries to every task.
ITEMS_PER_PASS = 10_000
#: Meetings of a document's n-grams with the items' that are held at a time.
_MEETINGS = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Scripts without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = r"\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
_WORD = re.compile(rf"[^\W_{_UNSPACED}]+|[^\W_]")
MATCH_SCHEMA = "doc_id long, item_id long, score double, start_word int, end_word int, text_hash long"


def words(text: str | None) -> list[str]:
    """Lower-case words; punctuation and underscores separate them.

    In scripts without spaces each character is a word.
    """
    return _WORD.findall((text or "").lower())


class _Numbers(dict):
    """Numbers of known words; any other word is -1."""

    def __missing__(self, word: str) -> int:
        return -1


def gram_keys(codes: np.ndarray, size: int = SEED_WORDS) -> np.ndarray:
    """A number for the n-gram of ``size`` words that starts at each word number; 0 where a word is unknown (-1)."""
    n = max(0, len(codes) - size + 1)
    keys, known = np.zeros(n, np.uint64), np.ones(n, bool)
    for k in range(size):
        part = codes[k : k + n]
        keys = keys * _FACTOR + part.astype(np.uint64) + np.uint64(1)
        known &= part >= 0
    return np.where(known, keys, np.uint64(0))


def among(grams: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Places in ``grams`` whose key is in the sorted array ``keys``."""
    at = np.flatnonzero(grams) if len(keys) else np.zeros(0, np.int64)
    if not len(at):
        return at
    return at[keys[np.searchsorted(keys, grams[at]).clip(max=len(keys) - 1)] == grams[at]]


def coded_documents(docs: DataFrame, vocabulary: dict[str, int], keys: dict[int, np.ndarray]) -> DataFrame:
    """``doc_id, text_hash, codes`` of the documents that share an n-gram with the test items.

    ``keys`` has the sorted n-grams by their number of words.  ``codes`` holds a 32-bit number for every word, -1 for words that no item has.
    """

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = _Numbers(vocabulary).__getitem__
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.iloc[start : start + 256]
                coded = [np.fromiter(map(number, words(text)), np.int32) for text in part["text"]]
                shared = [any(len(among(gram_keys(codes, size), own)) for size, own in keys.items()) for codes in coded]
                yield part.loc[shared, ["doc_id", "text_hash"]].assign(codes=[c.tobytes() for c, hit in zip(coded, shared) if hit])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInPandas(code, "doc_id long, text_hash long, codes binary")


class Seeds:
    """The n-grams of the test items, sorted, with the item and place of each."""

    def __init__(self, items: list[np.ndarray]) -> None:
        self.lengths = np.array([len(item) for item in items], np.int64)
        grams = [gram_keys(item) for item in items]
        keys = np.concatenate(grams)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.item = np.repeat(np.arange(len(items)), [len(g) for g in grams])[order]
        self.at = np.concatenate([np.arange(len(g)) for g in grams])[order]

    def stretches(self, codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``item, begin, stop`` of the parts of a document that may hold an item; overlapping ones are joined."""
        grams = gram_keys(codes)
        places = among(grams, self.keys)
        first = np.searchsorted(self.keys, grams[places])
        each = np.searchsorted(self.keys, grams[places], "right") - first
        total = np.cumsum(each)
        cuts = np.searchsorted(total, np.arange(_MEETINGS, total[-1], _MEETINGS)) if len(total) else []
        for place, start, n in zip(*(np.split(x, cuts) for x in (places, first, each))):
            seed = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
            item, begin = self.item[seed], np.repeat(place, n) - self.at[seed]
            slack = self.lengths[item] // 4 + 2
            stop = np.minimum(len(codes), begin + self.lengths[item] + slack)
            last = None
            for row in np.unique(np.stack([item, np.maximum(0, begin - slack), stop], axis=1), axis=0).tolist():
                if last and last[0] == row[0] and last[2] >= row[1] and row[2] - last[1] <= 3 * self.lengths[row[0]] + 8:
                    last[2] = max(last[2], row[2])
                    continue
                if last:
                    yield tuple(last)
                last = row
            if last:
                yield tuple(last)


def align(passages: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best Smith-Waterman score of ``item`` in each row of ``passages``, and the column it ends in.

    Words are numbers; negative ones match nothing.  All rows advance together, one item word
    at a time; gaps along the passage follow from a running maximum.
    """
    rows, width = passages.shape
    above = np.zeros((rows, width + 1), dtype=np.int32)
    best, end = np.zeros(rows, dtype=np.int32), np.zeros(rows, dtype=np.int32)
    slope = -GAP * np.arange(width + 1, dtype=np.int32)
    for word in item:
        now = np.zeros_like(above)
        now[:, 1:] = np.maximum(above[:, :-1] + np.where(passages == word, MATCH, MISMATCH), above[:, 1:] + GAP)
        now = np.maximum(np.maximum.accumulate(np.maximum(now, 0) + slope, axis=1) - slope, 0)
        high = now.max(axis=1)
        better = high > best
        end[better] = now[better].argmax(axis=1)
        best, above = np.maximum(best, high), now
    return best, end


def contaminated(docs: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE, least_words: int = 1) -> DataFrame:
    """``doc_id, item_id, score, start_word, end_word, text_hash``: test items found in documents.

    One row per document and item, with the best alignment; the score is its share of the
    item's own length, 1 for a verbatim copy.  The benchmark is taken in blocks of a bounded
    number of items, each held against every document.  Null and wordless texts match nothing,
    items with a null id or fewer than ``least_words`` words are left out, and of an id's several
    texts each counts.  Items of up to ``LEAST_WORDS`` words are found by all their words in a row,
    never edited: one of a single word is in every document that has the word.
    """
    rows = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct().orderBy("item_id", "text")
    items = ((row["item_id"], words(row["text"])) for row in rows.toLocalIterator())
    found = []
    while block := list(islice((x for x in items if len(x[1]) >= max(1, least_words)), ITEMS_PER_PASS)):
        found.append(_pass(docs, block, least_score))
    # An empty table comes from Python workers of its own, which stay in memory beside the others.
    return union_all(found) if found else docs.sparkSession.createDataFrame([], MATCH_SCHEMA)


def _pass(docs: DataFrame, numbered: list[tuple[int, list[str]]], least_score: float) -> DataFrame:
    ids = [item for item, _ in numbered]
    vocabulary = {word: k for k, word in enumerate(sorted({w for _, found in numbered for w in found}))}
    items = [np.array([vocabulary[w] for w in found], dtype=np.int32) for _, found in numbered]
    lengths = [len(item) for item in items]
    sizes = [min(n, SEED_WORDS) for n in lengths]
    keys = {size: np.unique(np.concatenate([gram_keys(item, size) for item, n in zip(items, sizes) if n == size])) for size in sorted(set(sizes))}
    coded = stored(coded_documents(docs, vocabulary, keys), "coded")
    seeds = Seeds(items)
    least = np.maximum(least_score, np.minimum(1, LEAST_WORDS / seeds.lengths))
    short: dict[tuple[int, int], list[int]] = defaultdict(list)
    for item, n in enumerate(lengths):
        if n < SEED_WORDS:
            short[n, int(gram_keys(items[item], n)[0])].append(item)

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            waiting = defaultdict(list)
            hits: dict[tuple[int, int], tuple[float, int, int]] = {}
            for row, data in enumerate(batch["codes"]):
                codes = np.frombuffer(data, np.int32)
                for item, begin, stop in seeds.stretches(codes):
                    waiting[item].append((row, begin, codes[begin:stop]))
                for size in keys.keys() - {SEED_WORDS}:
                    grams = gram_keys(codes, size)
                    for at in among(grams, keys[size]).tolist():
                        for item in short[size, int(grams[at])]:
                            hits.setdefault((row, ids[item]), (1.0, at, at + size))
            own = np.zeros(len(vocabulary) + 1, bool)
            for item, spans in waiting.items():
                own[:] = False
                own[items[item]] = True
                for k in range(0, len(spans), 1024):
                    part = spans[k : k + 1024]
                    passages = np.full((len(part), max(len(p[2]) for p in part)), -1, dtype=np.int32)
                    for line, (_, _, codes) in enumerate(part):
                        passages[line, : len(codes)] = codes
                    # Code -1, a word of no item, reads the last place, which is never true.
                    enough = np.flatnonzero(own[passages].sum(axis=1) >= least[item] * lengths[item])
                    best, end = align(passages[enough], items[item])
                    for (row, begin, _), value, last in zip((part[k] for k in enough), best / (MATCH * lengths[item]), end):
                        stop = begin + int(last)
                        if value >= least[item] and value > hits.get((row, ids[item]), (0,))[0]:
                            hits[row, ids[item]] = (float(value), max(begin, stop - lengths[item]), stop)
            order = sorted(hits)
            out = batch.iloc[[row for row, _ in order]][["doc_id", "text_hash"]].reset_index(drop=True)
            out["item_id"] = pd.Series([item for _, item in order], dtype="int64")
            for at, name in enumerate(("score", "start_word", "end_word")):
                out[name] = pd.Series([hits[key][at] for key in order], dtype="float64" if name == "score" else "int32")
            yield out[["doc_id", "item_id", "score", "start_word", "end_word", "text_hash"]].astype({"doc_id": "Int64"})

    return coded.mapInPandas(match, MATCH_SCHEMA)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a test item of ``LEAST_WORDS`` words or more."""
    found = contaminated(docs, benchmark, least_words=LEAST_WORDS).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_hash")), "left_anti")
