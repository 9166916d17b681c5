"""Bloom filters that Spark builds and whose size is chosen before their keys are read."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bloom:
    """A set of 64-bit hashes that may hold more than were put in, never less."""

    bits: int
    probes: int
    words: np.ndarray

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        held = np.ones(len(hashes), bool)
        for at in _places(hashes, self.bits, self.probes):
            held &= (self.words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1
        return held


def _places(hashes: np.ndarray, bits: int, probes: int) -> Iterator[np.ndarray]:
    for probe in range(probes):
        x = hashes + np.uint64(probe * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
        x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
        yield (x ^ (x >> np.uint64(33))) % np.uint64(bits)


def build(rows: DataFrame, hashed: Callable[[pd.DataFrame], np.ndarray], rate: float, most_bits: int | None = None) -> Bloom:
    """A filter of the rows' hashes, which ``hashed`` computes for a batch, at a rate of false hits.

    ``most_bits`` bounds its size at the price of more false hits.  Each task sets bits of its
    own; Spark merges them word by word, and the driver receives the filter alone.
    """
    keys = max(rows.count(), 1)
    bits = min(64 * ceil(keys * -log(rate) / log(2) ** 2 / 64), most_bits or 1 << 62)
    probes = max(1, round(bits / keys * log(2)))

    def set_bits(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = np.zeros(bits // 64, np.uint64)
        for batch in batches:
            for at in _places(hashed(batch), bits, probes):
                np.bitwise_or.at(words, at >> np.uint64(6), np.uint64(1) << (at & np.uint64(63)))
        used = np.flatnonzero(words)
        yield pd.DataFrame({"word": used, "mask": words[used].view("int64")})

    merged = rows.mapInPandas(set_bits, "word long, mask long").groupBy("word").agg(F.bit_or("mask").alias("mask")).toPandas()
    words = np.zeros(bits // 64, np.uint64)
    words[merged["word"].to_numpy("int64")] = merged["mask"].to_numpy("int64").view("uint64")
    return Bloom(bits, probes, words)
