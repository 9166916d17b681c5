"""Repeated-substring removal with suffix arrays.

Every byte goes that lies in a 50-byte string which also starts in a document with a smaller id.
Anchors keep the search to places that can repeat: the anchor of a 50-byte string is the smallest
hash of the 35 16-byte strings in it, so all its copies have the same.  Neighbouring strings
mostly share theirs, and each such run of strings is one stretch of text.  Stretches whose anchor
is seen in one document only are dropped.  The others are dealt out by anchor, and each task finds
equal 50-byte strings in a suffix array built by two-stage sorting: only suffixes smaller than their successors are sorted
directly, the rest are induced from them by bucket scans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questflow.llm.storage import stored
from questflow.operators.joins import checked_small

LENGTH = 50
ANCHOR_BYTES = 16
#: Context bytes that one suffix array covers, unless a single anchor has more; small enough for a core's cache.
BLOCK_BYTES = 1 << 18
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """At each place the next eight bytes as one big-endian number; zeros follow the end."""
    x = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for shift in (1, 2, 4):
        x = x[:-shift] << np.uint64(8 * shift) | x[shift:]
    return x[: len(data)]


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values, size = pick(values[:-size], values[size:]), 2 * size
    return pick(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, stop and anchor of each run of 50-byte strings that have the same anchor."""
    if len(data) < LENGTH:
        return (np.empty(0, np.int64),) * 3
    x = eight_bytes(data)[: len(data) - 7]
    h = (x[:-8] * _MIX[0] ^ x[:-8] >> np.uint64(29)) + x[8:] * _MIX[1]
    h = (h ^ h >> np.uint64(32)) * _MIX[2]
    h ^= h >> np.uint64(29)
    lowest = _sliding(h, LENGTH - ANCHOR_BYTES + 1, np.minimum)
    begin = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
    return begin, np.append(begin[1:], len(lowest)) + LENGTH - 1, lowest[begin].view(np.int64)


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Suffix starts ordered by at least their first ``LENGTH`` bytes.

    A suffix smaller than the one after it is sorted by its own bytes.  Any other follows from
    its successor: scanning the buckets of equal first bytes upwards, each suffix found puts the
    one before it next in that one's bucket.
    """
    n = len(data)
    change = np.flatnonzero(data[1:] != data[:-1])
    rises = np.append(data[change + 1] > data[change], False)
    small = np.zeros(n, bool)
    small[:] = rises[np.searchsorted(change, np.arange(n))]
    direct = np.flatnonzero(small)
    words = eight_bytes(np.concatenate([data, np.zeros(LENGTH + 8, np.uint8)]))
    direct = direct[np.lexsort([words[direct + k] for k in range(LENGTH // 8 * 8, -1, -8)])]
    ends = np.searchsorted(data[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([n - 1]))
    order = []
    for byte in range(256):
        found = np.concatenate(waiting[byte]) if waiting[byte] else np.empty(0, np.int64)
        sorted_part = direct[ends[byte] : ends[byte + 1]]
        while True:
            last = not len(found)
            scan = sorted_part if last else found
            order.append(scan)
            before = scan[scan > 0] - 1
            before = before[~small[before]]
            first = data[before]
            found = before[first == byte]
            others, first = before[first > byte], first[first > byte]
            place = np.argsort(first, kind="stable")
            for part in np.split(others[place], np.flatnonzero(np.diff(first[place])) + 1):
                if len(part):
                    waiting[data[part[0]]].append(part)
            if last:
                break
    return np.concatenate(order)


def lowest_owners(contexts: list[bytes], owners: np.ndarray) -> np.ndarray:
    """For each place in the joined contexts, the smallest owner of an equal 50-byte string.

    Places with fewer than 50 bytes left in their context get the largest number.
    """
    data = np.frombuffer(b"".join(contexts), np.uint8)
    sizes = np.array([len(c) for c in contexts])
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data))
    order = suffix_array(data)
    order = order[left[order] >= LENGTH]
    low = np.full(len(data), np.iinfo(np.int64).max)
    if len(order):
        words = eight_bytes(data)
        # Common prefixes of neighbours: 50 bytes are equal if these overlapping eights are.
        same = np.all([words[order[1:] + k] == words[order[:-1] + k] for k in (0, 8, 16, 24, 32, 40, LENGTH - 8)], axis=0)
        first = np.flatnonzero(np.concatenate([[True], ~same]))
        owner = np.repeat(owners, sizes)[order]
        low[order] = np.repeat(np.minimum.reduceat(owner, first), np.diff(np.append(first, len(order))))
    return low


def _anchor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), 512):
            part = batch.iloc[start : start + 512]
            found = [anchors(np.frombuffer(text.encode("utf-8"), np.uint8)) for text in part["text"]]
            own = np.repeat(np.arange(len(part)), [len(begin) for begin, _, _ in found])
            begin, stop, anchor = (np.concatenate(column) for column in zip(*found))
            yield pd.DataFrame({"anchor": anchor, "id": part["id"].to_numpy()[own], "text_hash": part["text_hash"].to_numpy()[own], "begin": begin, "stop": stop})


def _context_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Bytes of each stretch with a shared anchor; one that a smaller id in the batch has too is settled here."""
    for batch in batches:
        rows = []
        for doc, key, text, *shared in zip(*(batch[c] for c in ("id", "text_hash", "text", "anchor", "begin", "stop"))):
            data = text.encode("utf-8")
            rows.extend((anchor, doc, key, begin, stop, data[begin:stop]) for anchor, begin, stop in zip(*(column.tolist() for column in shared)))
        out = pd.DataFrame(rows, columns=["anchor", "id", "text_hash", "begin", "stop", "context"])
        settled = out["id"] > out.assign(key=list(map(hash, out["context"]))).groupby(["anchor", "key"])["id"].transform("min")
        yield out.assign(context=out["context"].where(~settled, None))


def _repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated stretches among contexts that arrive sorted by anchor."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += int(batch["context"].str.len().sum())
        if size > BLOCK_BYTES:
            rows = pd.concat(held, ignore_index=True)
            tail = rows["anchor"] == rows["anchor"].iloc[-1]
            if not tail.all():
                yield _repeats_in(rows[~tail])
            held = [rows[tail]]
            size = int(held[0]["context"].str.len().sum())
    if held:
        yield _repeats_in(pd.concat(held, ignore_index=True))


def _repeats_in(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.assign(key=list(map(hash, rows["context"]))).sort_values("id", kind="stable")
    kinds = rows.drop_duplicates(["anchor", "key"])[["anchor", "key", "id", "context"]].reset_index(drop=True)
    alike = ~kinds["anchor"].duplicated(keep=False)
    found = kinds.drop(columns="context").assign(kind=np.arange(len(kinds)), alike=alike).rename(columns={"id": "owner"})
    rows = rows.merge(found, on=["anchor", "key"])
    whole = rows[rows["alike"] & (rows["id"] > rows["owner"])]
    out = [whole[["id", "text_hash", "begin", "stop"]]]
    mixed = kinds[~alike]
    if len(mixed):
        low = lowest_owners(mixed["context"].tolist(), mixed["id"].to_numpy())
        sizes = mixed["context"].str.len().to_numpy()
        offset = np.zeros(len(kinds), np.int64)
        offset[mixed.index] = np.cumsum(sizes) - sizes
        rest = rows[~rows["alike"]]
        lengths = rest["context"].str.len().to_numpy()
        step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        hit = low[np.repeat(offset[rest["kind"]], lengths) + step] < np.repeat(rest["id"].to_numpy(), lengths)
        edge = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
        # Contexts end with places that never hit, so no run crosses into the next one.
        first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        row = np.repeat(np.arange(len(rest)), lengths)[first]
        begin = rest["begin"].to_numpy()[row] + step[first]
        out.append(rest[["id", "text_hash"]].iloc[row].assign(begin=begin, stop=begin + (last - first) + LENGTH - 1))
    return pd.concat(out, ignore_index=True)


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``id, text_hash, begin, stop``: stretches of ``texts`` (``id, text_hash, text``) that repeat a smaller id."""
    texts = texts.where(F.octet_length("text") >= LENGTH)
    places = texts.mapInPandas(_anchor_rows, "anchor long, id long, text_hash long, begin int, stop int")
    shared = stored(places.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("anchor"), "anchors")
    by_text = places.join(shared, "anchor", "left_semi").groupBy("id", "text_hash").agg(F.collect_set(F.struct("anchor", "begin", "stop")).alias("shared"))
    by_text = stored(by_text, "places")
    around = texts.join(by_text, ["id", "text_hash"]).select("id", "text_hash", "text", "shared.anchor", "shared.begin", "shared.stop")
    contexts = stored(around.mapInPandas(_context_rows, "anchor long, id long, text_hash long, begin int, stop int, context binary"), "contexts")
    spans = "id long, text_hash long, begin int, stop int"
    unsettled = contexts.where("context is not null").repartition("anchor").sortWithinPartitions("anchor")
    return contexts.where("context is null").select("id", "text_hash", "begin", "stop").union(unsettled.mapInPandas(_repeats, spans))


def _cut(texts: pd.Series, begins: pd.Series, stops: pd.Series) -> pd.DataFrame:
    rows = []
    for text, first, last in zip(texts, begins, stops):
        data, runs = text.encode("utf-8"), []
        for begin, stop in sorted(zip(first, last)) if first is not None else ():
            if runs and begin <= runs[-1][1]:
                runs[-1][1] = max(runs[-1][1], stop)
            else:
                runs.append([begin, stop])
        edges = [0, *(x for run in runs for x in run), len(data)]
        kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
        rows.append((len(data) - len(kept), len(runs), kept))
    return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, n_bytes, n_removed, n_spans, kept`` for every row: its text's bytes without the repeats.

    A null text is empty.  A null id is neither smaller nor larger than another, so such rows
    stay whole and remove nothing; so do rows of one id among themselves.  ``kept`` is binary, as
    a cut may fall inside a character.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), body.alias("text"), F.sha2(body, 256).alias("digest"), F.xxhash64(body).alias("text_hash"))
    # Whole copies are settled by their digest; only the first of equal texts is searched.
    copied = rows.groupBy("digest").agg(F.min("id").alias("owner"), F.max("id").alias("last")).where("owner < last").drop("last")
    marked = rows.join(checked_small(copied), "digest", "left").withColumn("copy", F.coalesce(F.col("id") > F.col("owner"), F.lit(False)))
    spans = repeated_spans(marked.where("id is not null and not copy").select("id", "text_hash", "text"))
    by_text = stored(spans.groupBy("id", "text_hash").agg(F.collect_set(F.struct("begin", "stop")).alias("spans")), "spans")
    joined = marked.join(by_text, ["id", "text_hash"], "left")
    whole = F.array(F.struct(F.lit(0).alias("begin"), F.octet_length("text").alias("stop")))
    chosen = F.when(F.col("copy") & (F.octet_length("text") >= LENGTH), whole).when(~F.col("copy"), F.col("spans"))
    cut = joined.withColumn("chosen", chosen).withColumn("cut", F.pandas_udf(_cut, "n_removed long, n_spans long, kept binary")("text", "chosen.begin", "chosen.stop"))
    return cut.select(F.col("id").alias(id_col), F.octet_length("text").cast("long").alias("n_bytes"), "cut.n_removed", "cut.n_spans", "cut.kept")
