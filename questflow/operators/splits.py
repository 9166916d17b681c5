"""Repeatable train/test splits, cross-validation folds and control columns.

All randomness is ``uniform_hash`` of a salt and a key, so a row's side or fold depends
only on its key: no shuffle, no driver state, and the same answer on every rerun,
partitioning and engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questflow.functions.hashing import fold_of, hash32, uniform_hash
from questflow.operators.joins import checked_small

TRAIN, TEST = "train", "test"
SPLIT_SALT = "666"
FOLD_SALT = "fold"
NOISE_SALT = "rnd"


def side_by_key(key: str, fraction: float = 0.75, salt: str = SPLIT_SALT):
    """'train' when ``u(salt, key) < fraction``, else 'test'; a NULL key hashes as -1."""
    return F.when(uniform_hash(salt, key) < F.lit(fraction), F.lit(TRAIN)).otherwise(F.lit(TEST))


def split_by_key(df: DataFrame, key: str, fraction: float = 0.75, salt: str = SPLIT_SALT, side_col: str = "side") -> DataFrame:
    """Tag each row with its key's side: every row of one key lands on the same side."""
    return df.withColumn(side_col, side_by_key(key, fraction, salt))


def train_test(df: DataFrame, key: str, fraction: float = 0.75, salt: str = SPLIT_SALT) -> tuple[DataFrame, DataFrame]:
    """The two sides of ``split_by_key`` as separate frames (two filters, no shuffle)."""
    tagged = split_by_key(df, key, fraction, salt, "_side")
    return (
        tagged.where(F.col("_side") == TRAIN).drop("_side"),
        tagged.where(F.col("_side") == TEST).drop("_side"),
    )


def complement(df: DataFrame, chosen: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key is not among ``chosen``'s keys (an anti join)."""
    return df.join(chosen.select(key).distinct(), key, "left_anti")


def features_only(df: DataFrame, label: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """Every column except the label and the row keys, selected by name."""
    return df.drop(label, *keys)


def assign_folds(df: DataFrame, key: str, k: int = 10, salt: str = FOLD_SALT, fold_col: str = "fold") -> DataFrame:
    """Tag each row with the fold of its key, 0..k-1, so a key never straddles folds."""
    return df.withColumn(fold_col, fold_of(salt, key, k))


def user_folds(df: DataFrame, key: str = "user_id", k: int = 10, salt: str = FOLD_SALT) -> DataFrame:
    """One row per distinct key (NULL once): its fold and its number of rows."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select(key, fold_of(salt, key, k).alias("fold"), "n_rows")


def split_stratified(
    df: DataFrame,
    label: str,
    key: str,
    fraction: float = 0.75,
    salt: str = SPLIT_SALT,
    side_col: str = "side",
) -> DataFrame:
    """Exact stratified split: the first ceil(fraction·n) rows of each class are 'train'.

    Rows of a class are ordered by ``u(salt, key)`` and then by ``key``.  The order key is
    a 32-bit hash, so each class's cut point is found by a radix select instead of a sort:
    a count per (class, high 16 bits) locates the bucket holding the cut, a count per
    (class, low 16 bits) inside that bucket locates the exact hash, and the few rows that
    share that hash are ordered by key.  Each step is a grouped count with map-side
    combining; the tables in between have at most 65,536 rows per class, and the
    one-row-per-class tables joined back are broadcast only after their size is checked.
    No class, however large, is ever gathered in one task.
    """
    h = hash32(salt, key)
    tagged = df.withColumn("_h", h)
    cuts = _stratified_cuts(tagged.select(label, key, "_h"), label, key, fraction)
    joined = tagged.join(checked_small(cuts), F.col(label).eqNullSafe(F.col("_cg")), "left")
    before_cut = (F.col("_h") < F.col("_ch")) | ((F.col("_h") == F.col("_ch")) & (F.col(key) <= F.col("_ck")))
    is_train = F.coalesce(before_cut, F.lit(False))
    out = joined.withColumn(side_col, F.when(is_train, F.lit(TRAIN)).otherwise(F.lit(TEST)))
    return out.drop("_h", "_cg", "_ch", "_ck")


def _cut_in_buckets(counts: DataFrame, bucket: str, wanted: str) -> DataFrame:
    """Per class, the bucket where the running count first reaches ``wanted``, and the rows
    in earlier buckets.  ``counts`` holds one row per (class, bucket): a few thousand rows."""
    order = Window.partitionBy("_g").orderBy(bucket).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = counts.withColumn("_run", F.sum("_n").over(order))
    hit = run.where((F.col("_run") >= F.col(wanted)) & (F.col("_run") - F.col("_n") < F.col(wanted)))
    return hit.select("_g", F.col(bucket).alias(f"{bucket}_cut"), (F.col("_run") - F.col("_n")).alias(f"{bucket}_before"))


def _stratified_cuts(rows: DataFrame, label: str, key: str, fraction: float) -> DataFrame:
    """Per class: the hash ``_ch`` and key ``_ck`` of its last training row (none if 0).

    A NULL class is a class of its own, so every join on the class is null-safe.
    """
    g = rows.select(F.col(label).alias("_g"), F.col(key).alias("_k"), "_h", F.shiftright("_h", 16).alias("_hi"))
    sizes = g.groupBy("_g").agg(F.count(F.lit(1)).alias("_size"))
    wanted = sizes.select(F.col("_g").alias("_gw"), F.ceil(F.lit(fraction) * F.col("_size")).cast("bigint").alias("_t"))
    wanted = wanted.where("_t > 0")

    def with_wanted(df: DataFrame) -> DataFrame:
        return df.join(wanted, F.col("_g").eqNullSafe(F.col("_gw")), "inner").drop("_gw")

    # Pass 1: which high-16-bit bucket holds the cut.
    hi_counts = with_wanted(g.groupBy("_g", "_hi").agg(F.count(F.lit(1)).alias("_n")))
    hi = with_wanted(_cut_in_buckets(hi_counts, "_hi", "_t"))

    # Pass 2: the exact hash inside that bucket.
    hi = hi.select(F.col("_g").alias("_g1"), "_hi_cut", (F.col("_t") - F.col("_hi_before")).alias("_t2"))
    inside = g.join(checked_small(hi), F.col("_g").eqNullSafe(F.col("_g1")) & (F.col("_hi") == F.col("_hi_cut")), "inner")
    inside = inside.select("_g", "_k", "_h", "_t2")
    lo_counts = inside.groupBy("_g", "_h", "_t2").agg(F.count(F.lit(1)).alias("_n"))
    targets = lo_counts.select(F.col("_g").alias("_gt"), "_t2").distinct()
    lo = _cut_in_buckets(lo_counts, "_h", "_t2").join(targets, F.col("_g").eqNullSafe(F.col("_gt")), "inner")
    lo = lo.select(F.col("_g").alias("_g2"), "_h_cut", (F.col("_t2") - F.col("_h_before")).alias("_t3"))

    # Pass 3: rows sharing the cut hash (hash collisions only) ordered by key.
    tied = inside.join(checked_small(lo), F.col("_g").eqNullSafe(F.col("_g2")) & (F.col("_h") == F.col("_h_cut")), "inner")
    pos = F.row_number().over(Window.partitionBy("_g").orderBy("_k"))
    last = tied.select("_g", "_k", "_h", "_t3").withColumn("_pos", pos).where(F.col("_pos") == F.col("_t3"))
    return last.select(F.col("_g").alias("_cg"), F.col("_h").alias("_ch"), F.col("_k").alias("_ck"))


def split_bernoulli(df: DataFrame, key: str, fraction: float = 0.75, seed: int = 666, side_col: str = "side") -> DataFrame:
    """Fast approximate split: each row independently to 'train' with probability ``fraction``.

    The draw is ``u(seed, key)``, the same rule for every class, so class shares hold in
    expectation without counting or sorting anything.
    """
    return df.withColumn(side_col, side_by_key(key, fraction, f"bernoulli{seed}"))


def add_noise_feature(df: DataFrame, key: str, salt: str = NOISE_SALT, name: str = "rnd") -> DataFrame:
    """Insert a uniform [0, 1) control column right after ``key``; it depends only on the key."""
    cols = df.columns
    at = cols.index(key) + 1
    return df.select(*cols[:at], uniform_hash(salt, key, null_key=None).alias(name), *cols[at:])


def level_codes(df: DataFrame, col: str) -> DataFrame:
    """1-based code of each distinct value in code-point order, with its row count.

    The window runs over the distinct levels only (one row each), after aggregation.
    """
    levels = df.groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
    return levels.select(col, F.row_number().over(Window.orderBy(col)).cast("int").alias("code"), "n_rows")
