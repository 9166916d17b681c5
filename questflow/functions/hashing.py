"""Repeatable pseudo-random numbers derived from a key.

``uniform_hash(salt, key)`` reads the first 8 hex digits of ``md5("<salt>:<key>")`` as an
unsigned integer and divides it by 2**32, giving a value in [0, 1).  It depends only on the
salt and the key, so splits, folds and noise columns are identical across reruns, partition
counts and engines, and no shuffle is needed to draw them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0

# Key used for a NULL id, so that rows without an id still land on exactly one side.
NULL_KEY = -1


def _key_text(key: Column | str) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return k.cast("string")


def hash32(salt: str, key: Column | str, null_key: int | None = NULL_KEY) -> Column:
    """The first 8 hex digits of ``md5(salt:key)`` as an integer in [0, 2**32)."""
    text = _key_text(key)
    if null_key is not None:
        text = F.coalesce(text, F.lit(str(null_key)))
    digest = F.md5(F.concat(F.lit(salt + ":"), text))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def uniform_hash(salt: str, key: Column | str, null_key: int | None = NULL_KEY) -> Column:
    """Uniform [0, 1) value of ``md5(salt:key)``; a NULL key hashes as ``null_key``."""
    return hash32(salt, key, null_key).cast("double") / F.lit(TWO_POW_32)


def fold_of(salt: str, key: Column | str, k: int) -> Column:
    """Fold number 0..k-1 of a key: ``floor(k * u(salt, key))``."""
    return F.floor(F.lit(float(k)) * uniform_hash(salt, key)).cast("int")
