"""Weekly retraining: does a model trained on everything so far beat the first one?

Each week's model learns from all earlier weeks, is saved under its own path, loaded from there
and scores the week.  The scores become prediction files, one folder per day.

Run it with ``python -m questflow.plans.retraining --matrix <path> --models <root> --scores <root>``.
"""

from __future__ import annotations

import argparse
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questflow.operators import models
from questflow.plans.monitoring import week_start
from questflow.plans.training import LABEL, MAX_CATEGORIES, MODEL_FEATURES, SEED, check_free
from questflow.session import build_session, fresh_path, read_table, written
from questflow.sources.predictions import write_prediction_files

# Models that are trained at the same time.
PARALLEL_FITS = 3


def model_path(root: str, week: date) -> str:
    """Where the model that scores a week is saved."""
    return f"{root.rstrip('/')}/week_start={week.isoformat()}"


def _right(predicted: str):
    return F.count_if(F.col(predicted) == F.col(LABEL))


def retrain_weekly(
    matrix: DataFrame,
    models_root: str,
    scores_root: str,
    features: list[str] = MODEL_FEATURES,
    num_trees: int = 20,
    max_depth: int = 8,
    seed: int = SEED,
) -> DataFrame:
    """One row per week that has rows to score and labelled rows before it.

    Weeks start on Monday and go by ``snapshot_date``; an event counts once, and only rows with
    all features are used.  ``accuracy`` is the share of the week's labelled rows that its own
    model predicts, ``first_accuracy`` that of the earliest model; without labelled rows both are
    NULL.  The job stops before any training if a week's model path exists.  Prediction files of
    scored days are replaced, those of other days stay.
    """
    spark = matrix.sparkSession
    usable = matrix.where(models.complete(features)).dropDuplicates(["event_id"])
    usable = usable.select("event_id", "user_id", "snapshot_date", LABEL, *features, week_start("snapshot_date").alias("week_start"))
    rows = written(usable, "weekly-rows")
    sizes = rows.groupBy("week_start").agg(F.count(F.lit(1)).alias("n"), F.count(LABEL).alias("labelled"))
    weeks, seen = [], 0  # (week, training rows, scored rows, labelled rows)
    for r in sorted(sizes.where("week_start is not null").collect()):
        if seen:
            weeks.append((r["week_start"], seen, r["n"], r["labelled"]))
        seen += r["labelled"]
    check_free([model_path(models_root, w[0]) for w in weeks], spark)

    def train(week: date) -> None:
        past = rows.where((F.col("week_start") < F.lit(week)) & F.col(LABEL).isNotNull())
        indexer = models.fit_label_indexer(past, LABEL)
        pipeline = models.build_pipeline(features, indexer, LABEL, MAX_CATEGORIES, num_trees=num_trees, max_depth=max_depth, seed=seed)
        pipeline.fit(models.spread(past, num_trees)).write().save(model_path(models_root, week))

    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        list(pool.map(train, [w[0] for w in weeks]))

    out = []
    first = PipelineModel.load(model_path(models_root, weeks[0][0])) if weeks else None
    for week, trained, scored, labelled in weeks:
        model = PipelineModel.load(model_path(models_root, week))
        own = models.score(model, rows.where(F.col("week_start") == F.lit(week)), features, ["user_id", "snapshot_date", LABEL, *features])
        write_prediction_files(own, scores_root)
        kept = own.where(F.col(LABEL).isNotNull()).select(LABEL, *features, F.col(models.PREDICTED_CLASS).alias("own_class"))
        both = models.score(first, kept, features, [LABEL, "own_class"])
        right = both.agg(_right("own_class").alias("own"), _right(models.PREDICTED_CLASS).alias("first")).first()
        shares = (right["own"] / labelled, right["first"] / labelled) if labelled else (None, None)
        out.append((week, trained, scored, labelled, *shares))
    schema = "week_start date, train_rows long, scored_rows long, test_rows long, accuracy double, first_accuracy double"
    return spark.createDataFrame(out, schema)


def weekly_retrain_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrain, save, load and score week by week, and compare with keeping the first model."""
    return retrain_weekly(read_table(spark, tables_dir, "feature_rows"), fresh_path(spark, "weekly-models"), fresh_path(spark, "weekly-scores"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Train a model a week on all earlier weeks and score the week with it.")
    parser.add_argument("--matrix", required=True, help="feature matrix (Parquet)")
    parser.add_argument("--models", required=True, help="root folder of the weekly models")
    parser.add_argument("--scores", required=True, help="root folder of the daily prediction files")
    args = parser.parse_args(argv)
    spark = build_session("weekly-retraining-job")
    retrain_weekly(spark.read.parquet(args.matrix), args.models, args.scores).show(truncate=False)


if __name__ == "__main__":
    main()
