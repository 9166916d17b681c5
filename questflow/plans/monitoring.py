"""Monitoring of the daily inputs: rejected user-dump lines and malformed prediction-file
lines per delivery day, and how far features have moved since the first week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questflow.operators.distributions import is_missing, largest_gaps
from questflow.operators.joins import checked_small
from questflow.session import read_table, written
from questflow.sources.user_records import INTEGER_RE, parse_records

CLASSES = ("X", "Y", "Z")

# Features whose distribution is watched.
WATCHED_FEATURES = ["sessions_7d", "minutes_7d", "spend_30d", "level", "friends", "tenure_days"]


def week_start(day: Column | str) -> Column:
    """The Monday of a date's week."""
    return F.trunc(day, "week")


def feature_drift(matrix: DataFrame, features: list[str] = WATCHED_FEATURES) -> DataFrame:
    """Per feature and week after the first: missing values, and the distance from the first week.

    ``ks`` is the exact two-sample Kolmogorov-Smirnov distance of the week's present values
    from those of the earliest week with rows.  Events count once; NULL and NaN are missing.
    Values are counted per week before anything is compared, so a value that fills half a
    column is one row; the first week's counts are repeated for each later week.
    """
    values = [F.col(f).cast("double").alias(f) for f in features]
    rows = matrix.dropDuplicates(["event_id"]).select(week_start("snapshot_date").alias("week_start"), *values)
    counts = rows.unpivot(["week_start"], features, "feature", "value").withColumn("value", F.when(~is_missing(F.col("value")), F.col("value")))
    counts = written(counts.groupBy("feature", "week_start", "value").agg(F.count(F.lit(1)).alias("n")), "weekly-values")

    sizes = counts.groupBy("feature", "week_start").agg(F.sum("n").alias("n_rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("_missing"))
    sizes = checked_small(sizes.withColumn("missing_share", F.col("_missing") / F.col("n_rows")).drop("_missing"))
    weeks = sorted(r[0] for r in sizes.select("week_start").distinct().collect())
    base, later = weeks[:1], weeks[1:]

    present = counts.where("value is not null")
    here = present.where(F.col("week_start").isin(later)).withColumns({"here": F.col("n"), "base": F.lit(0)})
    repeated = F.explode(F.array(*map(F.lit, later)).cast("array<date>"))
    before = present.where(F.col("week_start").isin(base)).withColumns({"week_start": repeated, "here": F.lit(0), "base": F.col("n")})
    both = here.union(before.select(here.columns)).groupBy("feature", "week_start", "value").agg(F.sum("here").alias("here"), F.sum("base").alias("base"))
    distance = largest_gaps(both, ["feature", "week_start"], "value", "here", "base")

    first = sizes.where(F.col("week_start").isin(base)).select("feature", F.col("missing_share").alias("base_missing_share"))
    out = sizes.where(F.col("week_start").isin(later)).join(first, "feature").join(distance, ["feature", "week_start"], "left")
    return out.select("feature", "week_start", "n_rows", "missing_share", "base_missing_share", "ks")


def feature_drift_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each feature's distribution has moved from the first week's, week by week."""
    return feature_drift(read_table(spark, tables_dir, "feature_rows"))


def user_quarantine_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dump day and rejection reason: rejected lines and their share of the day's lines.

    One pass groups every line by (day, reason); the day totals come from a window over
    those few grouped rows, not over the lines.
    """
    parsed = parse_records(read_table(spark, tables_dir, "user_lines")).select("snapshot_date", "parse_error")
    grouped = parsed.groupBy("snapshot_date", F.col("parse_error").alias("reason")).agg(F.count(F.lit(1)).alias("n_lines"))
    day_total = F.sum("n_lines").over(Window.partitionBy("snapshot_date"))
    with_total = grouped.withColumn("day_lines", day_total)
    return with_total.where(F.col("reason").isNotNull()).select(
        "snapshot_date",
        "reason",
        "n_lines",
        "day_lines",
        (F.col("n_lines") / F.col("day_lines")).alias("share"),
    )


def prediction_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per prediction-file day: lines, blank lines, lines without exactly three fields,
    unusable user ids, classes other than exactly X/Y/Z, and probabilities that are
    missing, NaN or outside [0, 1]."""
    lines = read_table(spark, tables_dir, "prediction_lines")
    line = F.col("line")
    blank = line.rlike(r"^\s*$")
    fields = F.split(line, "\t", -1)
    uid, cls, prob = F.get(fields, 0), F.get(fields, 1), F.get(fields, 2).try_cast("double")
    live = ~blank
    return lines.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(blank).alias("n_blank"),
        F.count_if(live & (F.size(fields) != 3)).alias("n_wrong_width"),
        F.count_if(live & ~F.coalesce(uid.rlike(INTEGER_RE) & uid.try_cast("bigint").isNotNull(), F.lit(False))).alias("n_bad_user"),
        F.count_if(live & ~F.coalesce(cls.isin(*CLASSES), F.lit(False))).alias("n_bad_class"),
        F.count_if(live & ~F.coalesce((prob >= 0) & (prob <= 1), F.lit(False))).alias("n_bad_probability"),
    )


# ---- equivalent DuckDB SQL, stating the same result ----------------------------------

PREDICTION_LINE_QUALITY_SQL = """
WITH l AS (
  SELECT snapshot_date, line, regexp_full_match(line, '\\s*') AS blank, string_split(line, chr(9)) AS f
  FROM prediction_lines)
SELECT snapshot_date,
       count(*) AS n_lines,
       count(*) FILTER (WHERE blank) AS n_blank,
       count(*) FILTER (WHERE NOT blank AND len(f) <> 3) AS n_wrong_width,
       count(*) FILTER (WHERE NOT blank AND NOT coalesce(regexp_full_match(f[1], '[+-]?[0-9]+')
                                                       AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL, false)) AS n_bad_user,
       count(*) FILTER (WHERE NOT blank AND NOT coalesce(f[2] IN ('X', 'Y', 'Z'), false)) AS n_bad_class,
       count(*) FILTER (WHERE NOT blank AND NOT coalesce(TRY_CAST(f[3] AS DOUBLE) BETWEEN 0 AND 1, false)) AS n_bad_probability
FROM l GROUP BY snapshot_date
"""
