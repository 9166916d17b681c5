"""The notebook's ad-hoc questions as queries over the input tables.

Counts of users in each source, Wizards among users, samples per weekday and hour,
audience lists from the prediction files, column profiles of the feature matrix and the
daily class mix of predictions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questflow.operators import stats
from questflow.plans.inputs import predictions, user_records
from questflow.session import read_table

# Numeric columns of the feature matrix that the profiles summarise.
SUMMARY_COLUMNS = ["sessions_7d", "minutes_7d", "spend_30d", "level", "friends", "tenure_days", "cur_lon", "cur_lat"]
WIZARD = "Wizard"


def feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feature_rows")


def samples_by_dow_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples per local weekday and hour, in SQL over the matrix exposed as view ``scores``."""
    return stats.activity_counts(spark, feature_rows(spark, tables_dir), view="scores")


def segment_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users of the parsed user dump and how many of them are Wizards."""
    users = user_records(spark, tables_dir)
    return stats.segment_counts(users, "user_id", F.col("job") == F.lit(WIZARD), "n_users", "n_wizards")


def distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct user ids (NULL counted once) in the feature rows, prediction files and user dump."""
    sources = {
        "feature_rows": feature_rows(spark, tables_dir),
        "prediction_lines": predictions(spark, tables_dir),
        "user_lines": user_records(spark, tables_dir),
    }
    parts = [
        stats.distinct_count(df.select("user_id"), "user_id").select(F.lit(name).alias("source"), "n_users")
        for name, df in sources.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def class_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users the prediction files ever assign to class X."""
    return stats.audience(predictions(spark, tables_dir), "X")


def confident_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users assigned to class X with probability strictly above 0.7."""
    return stats.audience(predictions(spark, tables_dir), "X", above=0.7)


def prediction_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users, users predicted X, and users predicted X above 0.7, in one pass."""
    preds = predictions(spark, tables_dir)
    p = F.col("prediction_probability")
    is_x = F.col("predicted_class") == F.lit("X")
    confident = is_x & (p > F.lit(0.7)) & ~F.isnan(p)
    per_user = preds.groupBy("user_id").agg(
        F.bool_or(F.coalesce(is_x, F.lit(False))).alias("_x"),
        F.bool_or(F.coalesce(confident, F.lit(False))).alias("_cx"),
    )
    return per_user.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count_if("_x").alias("n_class_x"),
        F.count_if("_cx").alias("n_confident_x"),
    )


def daily_prediction_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file day and predicted class: rows, users, confident rows and mean probability."""
    preds = predictions(spark, tables_dir)
    p = F.col("prediction_probability")
    usable = p.isNotNull() & ~F.isnan(p)
    by_user = preds.groupBy("snapshot_date", "predicted_class", "user_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(usable & (p > F.lit(0.7))).alias("_conf"),
        F.sum(F.when(usable, p)).alias("_psum"),
        F.count_if(usable).alias("_pn"),
    )
    return by_user.groupBy("snapshot_date", "predicted_class").agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_users"),
        F.sum("_conf").alias("n_confident"),
        F.try_divide(F.sum("_psum"), F.sum("_pn")).alias("mean_probability"),
    )


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 feature rows with the smallest event_id."""
    return stats.preview(feature_rows(spark, tables_dir), ["event_id"], 20)


def table_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, position and type of each feature-matrix column, with the row count."""
    return stats.table_structure(feature_rows(spark, tables_dir))


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing count, min, exact quartiles, mean and max of the matrix's numeric columns."""
    return stats.numeric_summary(feature_rows(spark, tables_dir), SUMMARY_COLUMNS)


def approx_numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same summary with sketch-based quartiles, in one scan, for very large tables."""
    return stats.approx_numeric_summary(feature_rows(spark, tables_dir), SUMMARY_COLUMNS)


def approx_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and HyperLogLog distinct users per delivery day of the feature matrix."""
    return stats.approx_distinct_by(feature_rows(spark, tables_dir), "snapshot_date", "user_id")


def level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per value of job and status in the parsed user dump (NULL is a level)."""
    return stats.level_counts(user_records(spark, tables_dir), ["job", "status"])


# ---- equivalent DuckDB SQL, stating the same result ----------------------------------

SAMPLES_BY_DOW_HOUR_SQL = """
SELECT local_dow AS day_of_week, local_hour AS hour, count(*) AS num_samples
FROM feature_rows GROUP BY local_dow, local_hour
"""

# Prediction lines parsed field by field: blank lines skipped, bad fields NULL on their own.
PARSED_PREDICTIONS_CTE = """
parsed AS (
  SELECT line_id, snapshot_date,
         CASE WHEN regexp_full_match(string_split(line, chr(9))[1], '[+-]?[0-9]+')
              THEN TRY_CAST(string_split(line, chr(9))[1] AS BIGINT) END AS user_id,
         nullif(string_split(line, chr(9))[2], '') AS predicted_class,
         TRY_CAST(nullif(string_split(line, chr(9))[3], '') AS DOUBLE) AS prediction_probability
  FROM prediction_lines WHERE NOT regexp_full_match(line, '\\s*'))
"""

CLASS_AUDIENCE_SQL = f"""
WITH {PARSED_PREDICTIONS_CTE}
SELECT DISTINCT user_id FROM parsed WHERE predicted_class = 'X'
"""

CONFIDENT_AUDIENCE_SQL = f"""
WITH {PARSED_PREDICTIONS_CTE}
SELECT DISTINCT user_id FROM parsed
WHERE predicted_class = 'X' AND prediction_probability > 0.7 AND NOT isnan(prediction_probability)
"""

PREDICTION_FILE_STATS_SQL = f"""
WITH {PARSED_PREDICTIONS_CTE}
SELECT (SELECT count(*) FROM (SELECT DISTINCT user_id FROM parsed)) AS n_users,
       (SELECT count(*) FROM (SELECT DISTINCT user_id FROM parsed WHERE predicted_class = 'X')) AS n_class_x,
       (SELECT count(*) FROM (SELECT DISTINCT user_id FROM parsed WHERE predicted_class = 'X'
                               AND prediction_probability > 0.7 AND NOT isnan(prediction_probability))) AS n_confident_x
"""

DAILY_PREDICTION_MIX_SQL = f"""
WITH {PARSED_PREDICTIONS_CTE}
SELECT snapshot_date, predicted_class, count(*) AS n_rows,
       count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS n_users,
       count(*) FILTER (WHERE prediction_probability > 0.7 AND NOT isnan(prediction_probability)) AS n_confident,
       avg(prediction_probability) FILTER (WHERE prediction_probability IS NOT NULL AND NOT isnan(prediction_probability))
         AS mean_probability
FROM parsed GROUP BY snapshot_date, predicted_class
"""

PREVIEW_SQL = """
SELECT * FROM feature_rows ORDER BY event_id LIMIT 20
"""

NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       count(*) FILTER (WHERE v IS NULL OR isnan(v)) AS n_missing,
       min(v) FILTER (WHERE NOT isnan(v)) AS min_value,
       quantile_cont(v, 0.25) FILTER (WHERE NOT isnan(v)) AS q1,
       quantile_cont(v, 0.5) FILTER (WHERE NOT isnan(v)) AS median,
       quantile_cont(v, 0.75) FILTER (WHERE NOT isnan(v)) AS q3,
       avg(v) FILTER (WHERE NOT isnan(v)) AS mean_value,
       max(v) FILTER (WHERE NOT isnan(v)) AS max_value
FROM (SELECT CAST({c} AS DOUBLE) AS v FROM feature_rows)"""
    for c in SUMMARY_COLUMNS
)
