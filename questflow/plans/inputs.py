"""Queries over the raw inputs: parsed user records, their quarantine, prediction files
and cohort lists.  Each takes a session and the folder holding the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questflow.functions.text import register_functions
from questflow.session import read_table
from questflow.sources.cohorts import cohort_members as _cohort_members
from questflow.sources.predictions import parse_prediction_lines
from questflow.sources.user_records import USER_COLUMNS, parse_records, rejected_lines


def user_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw user line as one typed record; bad lines are default rows with a reason."""
    return parse_records(read_table(spark, tables_dir, "user_lines"))


def parse_user_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed user records, one per dump line, with ``parse_error`` for rejected lines."""
    return user_records(spark, tables_dir)


def user_parse_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: original text and reason of each user line that fails validation."""
    return rejected_lines(read_table(spark, tables_dir, "user_lines"))


def predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction file lines parsed with the declared three-column schema."""
    return parse_prediction_lines(read_table(spark, tables_dir, "prediction_lines"))


def parse_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed prediction per non-blank prediction line."""
    return predictions(spark, tables_dir)


def cohort_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users named by each A/B arm's cohort list, with the lines naming them."""
    return _cohort_members(read_table(spark, tables_dir, "cohort_lines"), read_table(spark, tables_dir, "experiment_arms"))


def clean_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw user name next to its cleaned form from the registered SQL function."""
    fn = register_functions(spark)
    names = user_records(spark, tables_dir).select("name").where(F.col("name").isNotNull()).distinct()
    return names.select("name", F.call_function(fn, F.col("name")).alias("clean_name"))


# ---- equivalent DuckDB SQL, stating the same result ----------------------------------

PARSE_PREDICTIONS_SQL = """
SELECT line_id, snapshot_date,
       CASE WHEN regexp_full_match(string_split(line, chr(9))[1], '[+-]?[0-9]+')
            THEN TRY_CAST(string_split(line, chr(9))[1] AS BIGINT) END AS user_id,
       nullif(string_split(line, chr(9))[2], '') AS predicted_class,
       TRY_CAST(nullif(string_split(line, chr(9))[3], '') AS DOUBLE) AS prediction_probability
FROM prediction_lines WHERE NOT regexp_full_match(line, '\\s*')
"""

COHORT_MEMBERS_SQL = """
WITH ids AS (
  SELECT c.arm, trim(c.line, ' ' || chr(9) || chr(13) || chr(10)) AS t
  FROM cohort_lines c WHERE c.arm IN (SELECT arm FROM experiment_arms))
SELECT arm, TRY_CAST(t AS BIGINT) AS user_id, count(*) AS n_lines
FROM ids WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
GROUP BY ALL
"""

__all__ = [
    "USER_COLUMNS",
    "user_records",
    "parse_user_records",
    "user_parse_rejects",
    "predictions",
    "parse_predictions",
    "cohort_members",
    "clean_names",
]
