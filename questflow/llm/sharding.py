"""Shards cut from a Hilbert curve over several metadata columns.

Each column is quantised to equally filled steps, the steps are a cell of a cube, and the rows
are sorted by the cell's place on the Hilbert curve through it.  Runs of that order are
compact in every column at once, so the files of a shard can be skipped by any of them.
The runs have equal row counts, at most one apart.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questflow.operators.ranking import rank_within_groups

#: Bits per column; three columns of 4 bits make 4,096 cells.
CELL_BITS = 4
QUANTILE_ACCURACY = 10_000


def hilbert_places(columns: int, bits: int) -> list[int]:
    """The place on the Hilbert curve of every cell of a cube with ``2 ** bits`` steps a side.

    A cell's number has the first column's step in its highest bits.  The curve is walked from
    its definition: a Gray code orders the sub-cubes of a cube, and each sub-cube holds the
    same curve turned so that its ends meet its neighbours.
    """
    side, places = 1 << columns, [0] * (1 << columns * bits)

    def turn(value: int, by: int) -> int:
        by %= columns
        return (value << by | value >> (columns - by)) & (side - 1)

    def walk(level: int, entry: int, axis: int, corner: list[int], place: int) -> None:
        if level < 0:
            places[reduce(lambda cell, step: cell << bits | step, corner)] = place
            return
        for k in range(side):
            cube = turn(k ^ k >> 1, axis + 1) ^ entry
            low = 0 if k == 0 else 2 * ((k - 1) // 2)
            inner_entry = entry ^ turn(low ^ low >> 1, axis + 1)
            odd = k if k % 2 else max(k - 1, 0)
            inner_axis = (odd ^ odd + 1).bit_length() - 1 if odd else 0
            walk(level - 1, inner_entry, (axis + inner_axis + 1) % columns, [c | (cube >> i & 1) << level for i, c in enumerate(corner)], place << columns | k)

    walk(bits - 1, 0, 0, [0] * columns, 0)
    return places


def _number(df: DataFrame, name: str) -> Column:
    """A number that keeps the column's order: strings count by their first seven bytes."""
    if dict(df.dtypes)[name] in ("string", "binary"):
        head = F.rpad(F.hex(F.substring(df[name].cast("binary"), 1, 7)), 14, "0")
        return F.conv(head, 16, 10).cast("double")
    return df[name].cast("double")


def curve_place(df: DataFrame, columns: list[str], bits: int = CELL_BITS) -> Column:
    """Each row's place on the Hilbert curve over ``columns``; nulls take the first step.

    A column is cut at its approximate quantiles, at most ``2 ** bits - 1`` of them, so frequent
    ranges get finer steps; the cut points are all that reaches the driver.
    """
    parts = [i / (1 << bits) for i in range(1, 1 << bits)]
    numbers = [_number(df, c) for c in columns]
    cuts = df.select(*[F.percentile_approx(n, parts, QUANTILE_ACCURACY) for n in numbers]).first()
    steps = [sum((F.coalesce((n > cut).cast("int"), F.lit(0)) for cut in sorted(set(own or []))), F.lit(0)) for n, own in zip(numbers, cuts)]
    cell = reduce(lambda a, b: a * (1 << bits) + b, steps)
    return F.element_at(F.lit(hilbert_places(len(columns), bits)), cell + 1)


def shard_rows(df: DataFrame, columns: list[str], shards: int, tie_breakers: list[str]) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards - 1``) and ``slot``, its gapless place in the shard.

    Rows are ordered along the Hilbert curve over ``columns`` and then by ``tie_breakers``; the
    order is cut into runs whose row counts differ by at most one.  One value that most rows
    share is spread over tasks and shards like any other rows, and rows equal in all of these
    columns may change places.
    """
    placed = df.withColumn("_place", curve_place(df, columns))
    ranked = rank_within_groups(placed, [], [F.col(c) for c in ("_place", *tie_breakers)], "_rank")
    total = ranked.count()
    shard = F.floor(F.col("_rank") * shards / F.lit(max(total, 1)).cast("decimal(20,0)"))
    start = F.ceil(F.col("shard") * F.lit(total).cast("decimal(20,0)") / shards)
    rows = ranked.withColumn("shard", shard.cast("int"))
    return rows.withColumn("slot", (F.col("_rank") - start).cast("long")).drop("_place", "_rank")


def document_rows(docs: DataFrame) -> DataFrame:
    """What sharding needs of each document: id, metadata, byte size plus one, and text checksum.

    A null text has size 1 and the checksum of an empty text.
    """
    body = F.coalesce(docs["text"], F.lit(""))
    return docs.select("doc_id", "lang", "source", (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body.cast("binary")).alias("text_crc32"))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Place of every document in ``shards`` shards ordered by language, source and size."""
    rows = shard_rows(document_rows(docs), ["lang", "source", "size"], shards, ["size", "text_crc32", "doc_id"])
    return rows.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
