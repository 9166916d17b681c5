"""Feature job: raw user dump -> training feature matrix on Parquet.

The job parses the ``users`` input, keeps Wizards, adds ``isHappy`` and ``cleanName`` and
writes the matrix, replacing the target.  Generators are plain functions from named
inputs to a DataFrame, so new feature matrices plug into the same job.

Run it with ``python -m questflow.plans.feature_job --users <path> --out <path>``; the
input is either a folder of text dumps or a Parquet table with a ``line`` column.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questflow.functions.text import register_functions
from questflow.session import build_session, fresh_path, read_table
from questflow.sources.feature_matrix import write_feature_matrix
from questflow.sources.text_inputs import read_inputs
from questflow.sources.user_records import USER_COLUMNS, parse_records, rejected_lines

# A feature generator turns named raw inputs into one feature matrix.
FeatureGenerator = Callable[[Mapping[str, DataFrame]], DataFrame]

USERS_INPUT = "users"
SEGMENT_JOB = "Wizard"
HAPPY_STATUS = "Happy"
WRITE_FILES = 20


def require_input(inputs: Mapping[str, DataFrame], name: str) -> DataFrame:
    """The named input, or an error that names the missing input."""
    if name not in inputs or inputs[name] is None:
        raise KeyError(f"input '{name}' is missing; got {sorted(inputs)}")
    return inputs[name]


def indicator(col: str, value: str):
    """1 when ``col`` equals ``value``, 0 for any other value, NULL when ``col`` is NULL."""
    return (F.col(col) == F.lit(value)).cast("int")


def training_features(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Parsed users who are Wizards, with ``isHappy`` and ``cleanName`` added."""
    lines = require_input(inputs, USERS_INPUT)
    spark = lines.sparkSession
    fn = register_functions(spark)
    users = parse_records(lines).drop("parse_error")
    wizards = users.where(F.col("job") == F.lit(SEGMENT_JOB))
    return wizards.withColumns(
        {
            "isHappy": indicator("status", HAPPY_STATUS),
            "cleanName": F.call_function(fn, F.col("name")),
        }
    )


def run_feature_job(
    inputs: Mapping[str, DataFrame],
    out: str,
    generator: FeatureGenerator = training_features,
    files: int = WRITE_FILES,
    quarantine: str | None = None,
) -> str:
    """Generate the matrix and write it to ``out`` (replacing it) as ``files`` Parquet files.

    The rejected user lines and their reasons are written to ``quarantine``, by default
    ``out`` with ``_quarantine`` added; that path is returned.
    """
    quarantine = quarantine or f"{out.rstrip('/')}_quarantine"
    matrix = generator(inputs)
    write_feature_matrix(matrix, out, files)
    rejected_lines(require_input(inputs, USERS_INPUT)).write.mode("overwrite").parquet(quarantine)
    return quarantine


def user_feature_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the feature job on the user dump table and read the written matrix back."""
    out = fresh_path(spark, "training_feature_matrix")
    run_feature_job({USERS_INPUT: read_table(spark, tables_dir, "user_lines")}, out)
    return spark.read.parquet(out).select("line_id", "snapshot_date", *USER_COLUMNS, "isHappy", "cleanName")


def happy_rate_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dump day: Wizard rows, users and how the happiness flag splits."""
    rows = training_features({USERS_INPUT: read_table(spark, tables_dir, "user_lines")})
    h = F.col("isHappy")
    per_user = rows.groupBy("snapshot_date", "user_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(h == 1).alias("_happy"),
        F.count_if(h == 0).alias("_unhappy"),
        F.count_if(h.isNull()).alias("_unknown"),
    )
    day = per_user.groupBy("snapshot_date").agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_users"),
        F.sum("_happy").alias("n_happy"),
        F.sum("_unhappy").alias("n_unhappy"),
        F.sum("_unknown").alias("n_unknown"),
    )
    return day.withColumn(
        "happy_share", F.try_divide(F.col("n_happy").cast("double"), (F.col("n_happy") + F.col("n_unhappy")).cast("double"))
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Build the training feature matrix from a raw user dump.")
    parser.add_argument("--users", required=True, help="user dump: text folder or Parquet table of lines")
    parser.add_argument("--out", required=True, help="output Parquet path (replaced)")
    parser.add_argument("--files", type=int, default=WRITE_FILES, help="number of output files")
    parser.add_argument("--quarantine", default=None, help="where to write rejected lines (default: next to the output)")
    args = parser.parse_args(argv)
    spark = build_session("feature-job")
    run_feature_job(read_inputs(spark, {USERS_INPUT: args.users}), args.out, files=args.files, quarantine=args.quarantine)


if __name__ == "__main__":
    main()
