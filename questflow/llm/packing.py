"""Documents as token pieces, packed best-fit decreasing into sequences of a fixed length.

Tokenising is a narrow step over the documents.  Packing needs only lengths: pieces are dealt
evenly over tasks of a bounded number of pieces, and each task fills its own sequences, the
longest piece first into the fullest sequence that still has room.  A segment tree over the
possible remaining capacities finds that sequence in logarithmic time.
"""

from __future__ import annotations

import base64
import json
import math
import re
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questflow.llm.storage import stored

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
#: Pieces that one task packs; more tasks leave more last, part-filled sequences.
PIECES_PER_TASK = 400_000
#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast encoder overflows its stack on much longer runs of white space.
_LONG_SPACE, _SPACES = 10_000, re.compile(r"\s(?<!\s\s)\s{9999}")
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


@cache
def encoder(ranks_path: str) -> Callable[[str], list[int]]:
    """Token ids of a text by the byte-level BPE whose ranks are in ``ranks_path``, once per Python process.

    The ids are those of the ``tokenizers`` file beside it, ``.json`` instead of ``.tiktoken``, which
    names the special tokens.  It also encodes the few texts with very long runs of white space.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(ranks_path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    path = Path(ranks_path).with_suffix(".json")
    special = {token["content"]: token["id"] for token in json.loads(path.read_text("utf-8"))["added_tokens"]}
    ranks = {token: rank for token, rank in ranks.items() if rank not in special.values()}
    fast, slow = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special), Tokenizer.from_file(str(path))

    def encode(text: str) -> list[int]:
        if len(text) >= _LONG_SPACE and _SPACES.search(text):
            return slow.encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all")

    return encode


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: only the first may be shorter than ``capacity``."""
    first = (length - 1) % capacity + 1
    return [(0, first), *((start, capacity) for start in range(first, length, capacity))]


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of every document, ``ids`` holding little-endian unsigned 32-bit token ids.

    A null text counts as empty: one piece with the end token alone.  A special token written
    in a text gets its own id.  ``ranks_path``, and the ``.json`` file beside it, must be readable
    on every worker.
    """

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(ranks_path)
        for batch in batches:
            rows = []
            for doc, body in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*encode(body or ""), END_OF_DOCUMENT], dtype="<u4")
                rows += [(doc, k, start, n, ids[start : start + n].tobytes()) for k, (start, n) in enumerate(cut(len(ids), capacity))]
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text].alias("text")).mapInPandas(pieces, PIECE_SCHEMA)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length, given in decreasing order, each 1 to ``capacity``.

    ``tree`` is a segment tree over remaining capacities: a node is true if an open bin has a
    capacity in its range.  The leaf at or above a length gives the tightest open bin.
    """
    size = 1 << capacity.bit_length()
    tree, open_bins = bytearray(2 * size), [[] for _ in range(capacity + 1)]
    bins, offsets, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for k, length in enumerate(lengths.tolist()):
        at = size + length
        while not tree[at]:
            while at & 1:
                at >>= 1
            if not at:
                break
            at += 1
        if at:
            while at < size:
                at = 2 * at if tree[2 * at] else 2 * at + 1
            room = at - size
            bin_ = open_bins[room].pop()
            if not open_bins[room]:
                tree[at] = 0
                while at > 1 and not tree[at ^ 1]:
                    at >>= 1
                    tree[at] = 0
        else:
            room, bin_, made = capacity, made, made + 1
        bins[k], offsets[k] = bin_, capacity - room
        if left := room - length:
            open_bins[left].append(bin_)
            at = size + left
            while at and not tree[at]:
                tree[at] = 1
                at >>= 1
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece lies in which sequence.

    ``pieces`` needs a column ``length`` from 1 to ``capacity``; its other columns are kept as
    they are.  Equal rows are packed one by one.  The pieces are stored first, so that counting
    and packing read the same rows.  Only numbered lengths go through the packing tasks, so
    their memory doesn't grow with what else a piece holds.
    """
    pieces = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    tasks = max(1, math.ceil(pieces.count() / pieces_per_task))

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if parts := list(batches):
            rows = pd.concat(parts, ignore_index=True)
            order = np.argsort(-rows["length"].to_numpy(), kind="stable")
            bins, offsets = best_fit(rows["length"].to_numpy()[order], capacity)
            yield pd.DataFrame({"_row": rows["_row"].to_numpy()[order], "sequence_id": (TaskContext.get().partitionId() << 40) + bins, "offset": offsets})

    places = pieces.select("_row", "length").repartition(tasks).mapInPandas(fill, "_row long, sequence_id long, offset long")
    return pieces.join(places, "_row").drop("_row")


def packed_documents(docs: DataFrame, ranks_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its token ids and its place in a sequence."""
    return pack(token_pieces(docs, ranks_path, capacity), capacity)
