"""Collocations: phrases of two or three words whose words belong together, by Toivonen's method.

A bounded sample proposes phrases.  One pass over the whole corpus then counts, exactly, all words
and every phrase whose parts are all proposed: the proposed phrases and their negative border,
that is, phrases just outside the proposals.  If a border phrase turns out to be frequent, longer
phrases with it were not counted yet; it joins the proposals and a further pass counts what it
adds, until no frequent phrase is left outside.  The sample therefore decides how many passes
there are, never a result.

The proposals travel as a Bloom filter.  What it takes for proposed by mistake is counted as well,
exactly, so its size bounds memory and doesn't touch results either.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questflow.llm import bloom
from questflow.llm.storage import stored

# Documents that the sample takes on average, and its largest share of the corpus.
SAMPLE_DOCUMENTS = 20_000
SAMPLE_SHARE = 0.1
# What the sample must hold this often is proposed; a phrase seen once says little.
SAMPLE_COUNT = 2
# Size limit of the filter of proposals: 64 MB.
MOST_FILTER_BITS = 1 << 29

# These end a piece of text; phrases don't reach across them.
_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_CLEAN = bytes.maketrans(ascii_uppercase.encode() + b"\t" + _PIECE_ENDS, ascii_lowercase.encode() + b" " + b"\n" * len(_PIECE_ENDS))
# Words that are counted together before a task passes its counts on.
_CHUNK_WORDS = 1 << 18
# A language's first phrases are found in so many parts, then among the first of these, so no task ranks them all.
_RANK_BUCKETS = (256, 16, 1)

_COUNTS = "lang string, phrase binary, words int, proposed boolean, n long"
_ARROW = pa.schema([("lang", pa.string()), ("phrase", pa.binary()), ("words", pa.int32()), ("proposed", pa.bool_()), ("n", pa.int64())])
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _tokens(text: bytes) -> list[bytes]:
    """The words of a text and a line feed after each piece, with empty strings between."""
    return (text.translate(_CLEAN).replace(b"\n", b" \n ") + b" \n").split(b" ")


class _Chunk:
    """Text of one language as numbers: 0 ends a piece, 1 is nothing, the others are words."""

    def __init__(self, lang: str) -> None:
        self.lang = lang
        self.numbers: defaultdict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.numbers.update({b"\n": 0, b"": 1})
        self.texts: list[np.ndarray] = []

    def add(self, text: bytes) -> int:
        tokens = _tokens(text)
        codes = np.fromiter(map(self.numbers.__getitem__, tokens), np.int64, len(tokens))
        self.texts.append(codes[codes != 1])
        return len(self.texts[-1])

    def counts(self, proposals: list[bloom.Bloom] | None, earlier: list[bloom.Bloom]) -> Iterator[pa.RecordBatch]:
        """Occurrences of what ``proposals`` cover and ``earlier``, a part of them, don't.

        Without proposals all words and pairs are counted, and no triples.
        """
        codes, words = np.concatenate(self.texts), pa.array(self.numbers, pa.binary())
        size, seed = len(words), xxhash.xxh32_intdigest(self.lang.encode())
        hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in self.numbers), np.uint64, size)
        known = _held(proposals, hashes)
        if not earlier:
            times = np.bincount(codes, minlength=size)
            yield self._rows(words[2:], 1, known[2:], times[2:])
            yield self._rows(pa.nulls(1, pa.binary()), 0, np.array([True]), times[2:].sum(keepdims=True))
        before = _held(earlier, hashes)
        known[0] = before[0] = False

        at = np.flatnonzero(known[codes[:-1]] & known[codes[1:]])
        pairs, pair_of, times = np.unique(codes[at] * size + codes[at + 1], return_inverse=True, return_counts=True)
        first, second = pairs // size, pairs % size
        pair_hashes = (hashes[first] * _MIX) ^ (hashes[second] + _MIX)
        pair_known = _held(proposals, pair_hashes)
        old = before[first] & before[second]
        yield self._rows(_joined(words, first[~old], second[~old]), 2, pair_known[~old], times[~old])
        if proposals is None:
            return

        # A triple is a known pair whose second word starts another one.
        place = np.full(len(codes), -1)
        place[at] = pair_of
        start = np.flatnonzero((place[:-1] >= 0) & (place[1:] >= 0))
        old &= _held(earlier, pair_hashes)
        one, two = place[start], place[start + 1]
        start = start[pair_known[one] & pair_known[two] & ~(old[one] & old[two])]
        triples, times = np.unique(place[start] * size + codes[start + 2], return_counts=True)
        pair = triples // size
        yield self._rows(_joined(words, first[pair], second[pair], triples % size), 3, np.ones(len(triples), bool), times)

    def _rows(self, phrases: pa.Array, words: int, proposed: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        langs, sizes = pa.repeat(self.lang, len(phrases)), pa.repeat(pa.scalar(words, pa.int32()), len(phrases))
        return pa.RecordBatch.from_arrays([langs, phrases, sizes, pa.array(proposed), pa.array(times, pa.int64())], schema=_ARROW)


def _joined(words: pa.Array, *places: np.ndarray) -> pa.Array:
    return pc.binary_join_element_wise(*[words.take(pa.array(p)) for p in places], b" ")


def _held(filters: list[bloom.Bloom] | None, hashes: np.ndarray) -> np.ndarray:
    held = np.full(len(hashes), filters is None)
    for one in filters or []:
        held |= one.holds(hashes)
    return held


def _phrase_hash(phrase: bytes, seed: int) -> int:
    first, *second = (np.uint64(xxhash.xxh64_intdigest(w, seed)) for w in phrase.split(b" "))
    with np.errstate(over="ignore"):
        return (first * _MIX) ^ (second[0] + _MIX) if second else first


def _proposal_filter(phrases: DataFrame) -> bloom.Bloom:
    """A filter of the words and pairs in ``lang`` and ``phrase``."""

    def hashed(batch: pd.DataFrame) -> np.ndarray:
        return np.fromiter((_phrase_hash(p, xxhash.xxh32_intdigest(lang.encode())) for lang, p in zip(batch["lang"], batch["phrase"])), np.uint64, len(batch))

    return bloom.build(phrases.select("lang", "phrase"), hashed, 0.01, MOST_FILTER_BITS)


def _count(docs: DataFrame, proposals: list[bloom.Bloom] | None, earlier: list[bloom.Bloom]) -> DataFrame:
    filters = docs.sparkSession.sparkContext.broadcast((proposals, earlier))

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks: dict[str, _Chunk] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                if lang not in chunks:
                    chunks[lang] = _Chunk(lang)
                size += chunks[lang].add(text.as_py())
                if size >= _CHUNK_WORDS:
                    for chunk in chunks.values():
                        yield from chunk.counts(*filters.value)
                    chunks, size = {}, 0
        for chunk in chunks.values():
            yield from chunk.counts(*filters.value)

    found = docs.mapInArrow(counted, _COUNTS)
    return found.groupBy("lang", "phrase", "words").agg(F.max("proposed").alias("proposed"), F.sum("n").alias("n"))


def _sample_phrases(docs: DataFrame) -> DataFrame:
    """Words and pairs of a sample of documents, drawn by a hash of the row."""
    share = min(SAMPLE_SHARE, SAMPLE_DOCUMENTS / max(docs.count(), 1))
    drawn = docs.where(F.pmod(F.xxhash64(*docs.columns), F.lit(1_000_000)) < int(share * 1_000_000))
    return stored(_count(drawn, None, []).where((F.col("n") >= SAMPLE_COUNT) & (F.col("words") > 0)), "sample-phrases")


def frequent_phrases(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and exact count ``n`` of all phrases of one to three words that occur ``least`` times.

    ``docs`` has ``doc_id``, ``lang`` and ``text``.  The row with a null phrase and no words holds the
    number of all words of the language.
    """
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text")).where("text is not null")
    proposals, earlier, passes = [_proposal_filter(_sample_phrases(texts))], [], []
    while True:
        counts = _count(texts.select("lang", "text"), proposals, earlier)
        passes.append(stored(counts.where((F.col("n") >= least) | (F.col("words") == 0)), "phrase-counts"))
        border = passes[-1].where("not proposed and words in (1, 2)")
        if border.isEmpty():
            break
        proposals, earlier = [*proposals, _proposal_filter(border)], proposals
    out = passes[0]
    for one in passes[1:]:
        out = out.union(one)
    return out.select("lang", F.col("phrase").cast("string").alias("phrase"), "words", "n")


def collocations(docs: DataFrame, least: int = 10, contained: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their parts meet than chance lets them.

    A phrase of two or three words that occurs ``a`` times is cut in two after each of its words but
    the last; with ``l`` and ``r`` occurrences of the parts a cut scores ``floor(1000000 * a * a / (l * r))``,
    and the lowest cut counts, the first of equal ones.  A phrase inside a longer one that has at least
    ``contained`` percent of its occurrences is left out.  Phrases rank by score, count and text.

    Words are lower-cased in A-Z and end at spaces and tabs, pieces at ``.,;:!?`` and line breaks.
    Null and empty texts have no words; documents without a language count as ``und``; repeated rows
    count each time.  ``n`` is the number of words of the language.
    """
    frequent = frequent_phrases(docs, least)
    totals = frequent.where("words = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = frequent.where("words > 0")
    phrases = frequent.where("words > 1").withColumnRenamed("n", "a").withColumn("parts", F.split("phrase", " "))

    longer = phrases.where("words = 3").select(
        "lang", F.col("a").alias("longer"), F.explode(F.array(*[F.array_join(F.slice("parts", i, 2), " ") for i in (1, 2)])).alias("phrase")
    )
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = phrases.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < contained * F.col("a"), F.lit(True)))

    cuts = kept.select("lang", "phrase", "words", "a", "parts", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumns(
        {"_left": F.array_join(F.slice("parts", F.lit(1), F.col("k")), " "), "_right": F.array_join(F.slice("parts", F.col("k") + 1, F.col("words")), " ")}
    )
    for side, count in (("_left", "l"), ("_right", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    score = F.expr("cast(1000000 * cast(a as decimal(19, 0)) * cast(a as decimal(18, 0)) div (cast(l as decimal(19, 0)) * cast(r as decimal(18, 0))) as long)")
    scored = cuts.withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    ranked = lowest
    for buckets in _RANK_BUCKETS:
        own = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(buckets))).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
