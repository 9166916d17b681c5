"""Join helpers: broadcast a side only when its checked size allows it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questflow.session import shared_root

# Largest number of rows a side may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 100_000


def checked_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` materialised once, with a broadcast hint only if it has at most ``limit`` rows.

    The frame is checkpointed to the shared checkpoint folder first, so counting it and
    joining it read the same rows and its upstream work runs once.  Beyond the limit the
    plain frame is returned and Spark plans an ordinary shuffle join.
    """
    shared_root(df.sparkSession)
    stored = df.checkpoint(eager=True)
    return F.broadcast(stored) if stored.count() <= limit else stored


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Bag union by column name of one or more frames; duplicates are kept."""
    if not frames:
        raise ValueError("union_all needs at least one frame")
    return reduce(DataFrame.unionByName, frames)
