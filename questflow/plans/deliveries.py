"""Daily deliveries at rest: the partitioned feature matrix and the prediction files.

* ``load_days`` writes delivered feature rows into a matrix partitioned by
  ``snapshot_date``, one row per event.  Only the days being loaded are replaced (dynamic
  partition overwrite), so rerunning a day is idempotent and leaves other days alone.
  Spark stages the new files under a hidden folder and moves them in at job commit, so
  a stopped run leaves no partial partition visible.
* ``export_predictions`` writes scores as headerless tab-separated prediction files, one
  folder per day, with the same day-by-day replacement.

Run ``python -m questflow.plans.deliveries load --rows <parquet> --root <path> [--day D]``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questflow.plans.training import SCORE_KEEP, run_scoring, trained_model_path
from questflow.session import build_session, fresh_path, read_table
from questflow.sources.feature_matrix import PARTITION_COLUMN, read_feature_matrix
from questflow.sources.predictions import read_prediction_files, write_prediction_files

MATRIX_COLUMNS = [
    "event_id", "user_id", "snapshot_date", "cur_event_date", "cur_lon", "cur_lat", "local_dow", "local_hour",
    "sessions_7d", "minutes_7d", "spend_30d", "level", "friends", "tenure_days", "label",
]


def load_days(rows: DataFrame, root: str, days: list[str] | None = None, key: str = "event_id") -> None:
    """Load delivered rows (optionally only some days) into the day-partitioned matrix.

    Re-delivered copies share ``key`` and are identical; one is kept.  The dedup shuffle
    is by event, so a day's rows spread over every task rather than one per day.
    """
    if days is not None:
        rows = rows.where(F.col(PARTITION_COLUMN).isin([F.lit(d).cast("date") for d in days]))
    unique = rows.dropDuplicates([key])
    (
        unique.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COLUMN)
        .parquet(root)
    )


def feature_matrix_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every day, reload the first day again, and read the final table back."""
    rows = read_table(spark, tables_dir, "feature_rows")
    root = fresh_path(spark, "feature_matrix")
    load_days(rows, root)
    first = rows.agg(F.min(PARTITION_COLUMN)).first()[0]
    if first is not None:
        load_days(rows, root, [first.isoformat()])
    return read_feature_matrix(spark, root, schema=rows.schema).select(*MATRIX_COLUMNS)


def export_predictions(scores: DataFrame, root: str) -> None:
    """Write scored rows (with ``snapshot_date``) as daily prediction files."""
    write_prediction_files(scores, root)


def prediction_file_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every feature row, write the daily prediction files and read them back."""
    matrix = read_table(spark, tables_dir, "feature_rows")
    scores = run_scoring(matrix, trained_model_path(spark, tables_dir), keep=[*SCORE_KEEP, "snapshot_date"])
    root = fresh_path(spark, "predictions")
    export_predictions(scores, root)
    return read_prediction_files(spark, root).select("snapshot_date", "user_id", "predicted_class", "prediction_probability")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Load daily deliveries or export daily prediction files.")
    sub = parser.add_subparsers(dest="command", required=True)
    ld = sub.add_parser("load", help="load feature rows into the day-partitioned matrix")
    ld.add_argument("--rows", required=True)
    ld.add_argument("--root", required=True)
    ld.add_argument("--day", action="append", default=None, help="only this day (repeatable)")
    ex = sub.add_parser("export", help="score a matrix and write daily prediction files")
    ex.add_argument("--matrix", required=True)
    ex.add_argument("--model", required=True)
    ex.add_argument("--root", required=True)
    args = parser.parse_args(argv)
    spark = build_session(f"{args.command}-job")
    if args.command == "load":
        load_days(spark.read.parquet(args.rows), args.root, args.day)
    else:
        matrix = spark.read.parquet(args.matrix)
        export_predictions(run_scoring(matrix, args.model, keep=[*SCORE_KEEP, "snapshot_date"]), args.root)


if __name__ == "__main__":
    main()
