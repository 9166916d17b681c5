"""Allow and block lists for URLs, held in Bloom filter cascades.

A rule is a host and the beginning of a path, such as ``example.org/en/``.  It fits the URLs of its
host and of all hosts below it whose path begins that way; of several the longest decides.

Each list becomes a cascade of Bloom filters: the first level holds the listed keys, the second
those keys of the corpus that the first one takes for listed, the third the listed ones that the
second takes for those, and so on until nothing is mistaken.  As the levels are built over every
key that any URL of the corpus can ask for, the answer is exact for all of them, and rules are
found without a join.  The first level's rate of false hits falls with the number of keys, so
each further level is no larger than the list: a cascade takes a few bytes for each listed key,
whatever the size of the corpus, and can be sent to every task.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questflow.llm import bloom
from questflow.llm.storage import stored

_URL = r"(?s)\A.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


@dataclass(frozen=True)
class Cascade:
    """Exact membership for the keys over which it was built."""

    levels: list[bloom.Bloom]

    def holds(self, keys: list[str]) -> np.ndarray:
        listed = np.zeros(len(keys), bool)
        open_keys = np.arange(len(keys))
        for number, level in enumerate(self.levels):
            passed = level.holds(_hashes([keys[i] for i in open_keys], number))
            listed[open_keys] = passed == (number % 2 == 0)
            open_keys = open_keys[passed]
        return listed


def _hashes(keys: list[str], level: int) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(k.encode(), level) for k in keys), np.uint64, len(keys))


def _level(keys: DataFrame, number: int, rate: float) -> bloom.Bloom:
    return bloom.build(keys, lambda batch: _hashes(batch["key"].tolist(), number), rate)


def _taken(keys: DataFrame, level: bloom.Bloom, number: int) -> DataFrame:
    def passing(batches):
        for batch in batches:
            yield batch[level.holds(_hashes(batch["key"].tolist(), number))]

    return keys.mapInPandas(passing, "key string")


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade for the ``key`` column of ``listed`` that is right for every ``key`` of ``universe``.

    Both hold each key once.  Null keys are left out.
    """
    listed, universe = (t.select("key").where("key is not null") for t in (listed, universe))
    inside, outside = stored(listed, "listed"), universe
    rate = min(0.5, 0.5**0.5 * max(inside.count(), 1) / max(universe.count(), 1))
    levels = []
    while True:
        number = len(levels)
        levels.append(_level(inside, number, rate))
        mistaken = _taken(outside, levels[-1], number)
        if number == 0:
            mistaken = mistaken.join(listed, "key", "left_anti")
        mistaken = stored(mistaken, "mistaken")
        if mistaken.isEmpty():
            return Cascade(levels)
        inside, outside, rate = mistaken, inside, 0.5


def _keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """The rules that would fit a URL, longest first: its last labels with the beginning of its path."""
    texts = [F.when(F.length(path) >= length, F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, length))) for labels, length in shapes]
    fitting = F.array_distinct(F.array_compact(F.array(*texts)))
    ordered = F.sort_array(F.transform(fitting, lambda k: F.struct(F.length(k).alias("length"), k.alias("key"))), asc=False)
    return F.transform(ordered, lambda k: k["key"])


def judge(urls: DataFrame, url: str, rules: DataFrame, unlisted: str = "allow") -> DataFrame:
    """``urls`` with ``host``, ``path``, the longest fitting ``rule`` and its ``verdict``.

    ``rules`` has ``host``, ``path`` (from its ``/`` on) and ``verdict``; a rule given twice counts
    once, and with two verdicts the greater one, ``block`` before ``allow``, decides.  Of two fitting
    rules of equal length the greater text decides.  A URL that no rule fits, an
    empty or a null one has a null rule and the verdict ``unlisted``.  Columns of ``urls`` with
    the names of added ones are replaced.
    """
    spark = urls.sparkSession
    listed = rules.where("host is not null and path is not null").groupBy(F.concat("host", "path").alias("key")).agg(
        F.max("verdict").alias("verdict"),
        F.max(F.size(F.split("host", r"\."))).alias("labels"),
        F.max(F.length("path")).alias("length"),
    )
    listed = stored(listed, "rules")
    # Rules come in few shapes: so many host labels, so many characters of path.
    shapes = sorted(tuple(r) for r in listed.select("labels", "length").distinct().collect())
    verdicts = sorted(r[0] for r in listed.select("verdict").distinct().collect())
    parts = urls.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    if not shapes:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(unlisted)})
    keys = _keys(F.col("host"), F.col("path"), shapes)
    universe = stored(parts.select(F.explode(keys).alias("key")).distinct(), "url-keys")
    cascades = spark.sparkContext.broadcast({v: build_cascade(listed.where(F.col("verdict") == v), universe) for v in verdicts})

    @F.pandas_udf("rule string, verdict string")
    def longest_listed(asked: pd.Series) -> pd.DataFrame:
        flat = [k for ks in asked for k in ks]
        found = np.full(len(flat), None, object)
        for verdict, cascade in cascades.value.items():
            found[cascade.holds(flat)] = verdict
        out, at = [], 0
        for ks in asked:
            hit = next((i for i in range(at, at + len(ks)) if found[i] is not None), None)
            out.append((None, None) if hit is None else (flat[hit], found[hit]))
            at += len(ks)
        return pd.DataFrame(out, columns=["rule", "verdict"])

    judged = parts.withColumn("_judged", longest_listed(keys))
    return judged.withColumns({"rule": F.col("_judged.rule"), "verdict": F.coalesce("_judged.verdict", F.lit(unlisted))}).drop("_judged")
