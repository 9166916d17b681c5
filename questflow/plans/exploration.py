"""Exploration of the measurements table: a random control column, summaries, a stratified
split, least-squares t-tests, lasso and elastic-net selection, three tree learners and
their holdout error.

The species is the class; its 1-based code in alphabetical order is the numeric target
of the regressions.  Training rows are the 'train' side of the exact stratified split
with every feature present; test rows are the other side with every feature present.
"""

from __future__ import annotations

import argparse
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questflow.functions.hashing import fold_of
from questflow.functions.vectors import round_to_class
from questflow.operators import ensembles, metrics, selection, stats
from questflow.operators.joins import checked_small
from questflow.operators.splits import TEST, TRAIN, add_noise_feature, level_codes, split_bernoulli, split_stratified
from questflow.session import build_session, read_table

CLASS = "species"
KEY = "row_id"
TARGET = "y"
FEATURES = ["rnd", "x1", "x2", "x3", "x4"]
MEASUREMENTS = ["x1", "x2", "x3", "x4"]
FOLDS = 10
PATH_STEPS = 20
ALPHAS = (0.9, 0.95)
FOREST_TREES = 500
FOREST_DEPTH = 30
BOOST_ROUNDS = 35
MEMBER_SEEDS = [666, 667, 668, 669, 670, 671]


def measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "measurements")


def with_noise(df: DataFrame) -> DataFrame:
    return add_noise_feature(df, KEY)


def exploration_frame(df: DataFrame) -> DataFrame:
    """Rows with ``rnd``, the class code ``y``, and the side of the exact stratified split."""
    noisy = with_noise(df)
    codes = level_codes(noisy, CLASS).select(CLASS, F.col("code").alias(TARGET))
    sided = split_stratified(noisy, CLASS, KEY)
    return sided.join(checked_small(codes), CLASS, "inner")


def model_rows(frame: DataFrame, side: str) -> DataFrame:
    """Rows of one side with every feature present (in the given tables only ``x2`` has gaps)."""
    present = F.lit(True)
    for f in FEATURES:
        present = present & F.col(f).isNotNull() & ~F.isnan(F.col(f))
    return frame.where((F.col("side") == side) & present)


def _frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exploration_frame(measurements(spark, tables_dir))


def _train_stats(train: DataFrame):
    return selection.moment_sums(train, FEATURES, TARGET)[None]


def _fold_stats(train: DataFrame):
    return selection.moment_sums(train.withColumn("_fold", fold_of("fold", KEY, FOLDS)), FEATURES, TARGET, by="_fold")


def _path_and_curve(train: DataFrame):
    full = _train_stats(train)
    lambdas = selection.lambda_grid(selection.lambda_max(full), PATH_STEPS)
    curve = selection.cv_curve(_fold_stats(train), lambdas)
    return full, lambdas, curve


# ---- queries -----------------------------------------------------------------------------


def noise_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measurements with the seeded uniform control column ``rnd``."""
    return with_noise(measurements(spark, tables_dir)).select(KEY, "rnd", *MEASUREMENTS, CLASS)


def split_stratified_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 75/25 split within each species."""
    return split_stratified(measurements(spark, tables_dir), CLASS, KEY).select(KEY, CLASS, "side")


def approx_stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row independently to 'train' with probability 0.75 (no counting, no sort)."""
    return split_bernoulli(measurements(spark, tables_dir), KEY, 0.75, 666).select(KEY, CLASS, "side")


def label_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1-based species codes in alphabetical order, with row counts."""
    return level_codes(measurements(spark, tables_dir), CLASS)


def coefficient_ttest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares estimate, standard error, t and p of each term for the species code."""
    train = model_rows(_frame(spark, tables_dir), TRAIN)
    rows = selection.ols_tests(train, FEATURES, TARGET)
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, t_value double, p_value double")


def lasso_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lasso coefficients at 20 penalties from λmax down to 1e-4·λmax."""
    full = _train_stats(model_rows(_frame(spark, tables_dir), TRAIN))
    lambdas = selection.lambda_grid(selection.lambda_max(full), PATH_STEPS)
    rows = selection.lasso_path(full, FEATURES, lambdas)
    return spark.createDataFrame(rows, "step int, lambda double, term string, coefficient double")


def _coefficients_at(full, lam: float):
    b0, b = selection.elastic_net_from_stats(full, lam)
    return [(selection.INTERCEPT, b0), *zip(FEATURES, map(float, b))]


def lasso_cv_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients at the first step whose CV error minus its own standard error reaches the minimum."""
    full, lambdas, curve = _path_and_curve(model_rows(_frame(spark, tables_dir), TRAIN))
    step = selection.choose_own_se(curve)
    lam = lambdas[step - 1]
    rows = [(t, step, lam, c) for t, c in _coefficients_at(full, lam)]
    return spark.createDataFrame(rows, "term string, step int, lambda double, coefficient double")


def _one_se_lambda(train: DataFrame):
    full, lambdas, curve = _path_and_curve(train)
    return full, lambdas[selection.choose_one_se(curve) - 1]


def lasso_lambda_1se(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients at the largest λ within one standard error of the best λ's CV error."""
    full, lam = _one_se_lambda(model_rows(_frame(spark, tables_dir), TRAIN))
    rows = [(t, lam, c) for t, c in _coefficients_at(full, lam)]
    return spark.createDataFrame(rows, "term string, lambda double, coefficient double")


def elastic_net_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elastic-net coefficients at the one-standard-error λ for mixing 0.9 and 0.95."""
    train = model_rows(_frame(spark, tables_dir), TRAIN).cache()
    _, lam = _one_se_lambda(train)
    rows = []
    for alpha in ALPHAS:
        rows += [(alpha, t, lam, c) for t, c in selection.elastic_net_spark(train, FEATURES, TARGET, lam, alpha)]
    train.unpersist()
    return spark.createDataFrame(rows, "alpha double, term string, lambda double, coefficient double")


def _sides(spark: SparkSession, tables_dir: str):
    """Training and test rows; the split's rank step already materialised the frame once."""
    frame = _frame(spark, tables_dir)
    return model_rows(frame, TRAIN), model_rows(frame, TEST)


def baseline_predictions(train: DataFrame, test: DataFrame) -> DataFrame:
    model = ensembles.fit_forest(train, FEATURES, CLASS, num_trees=FOREST_TREES, max_depth=FOREST_DEPTH)
    return model.transform(test).select(KEY, CLASS, TARGET, F.col("predicted").alias("predicted_species"))


def boosted_predictions(train: DataFrame, test: DataFrame) -> DataFrame:
    model = ensembles.boosted_regression(train, FEATURES, TARGET, rounds=BOOST_ROUNDS)
    scored = model.transform(test)
    return scored.select(
        KEY,
        F.col(TARGET).cast("int").alias("species_code"),
        "raw_prediction",
        round_to_class("raw_prediction").alias("predicted_code"),
    )


def combined_predictions(train: DataFrame, test: DataFrame) -> DataFrame:
    members = ensembles.fit_members(train, FEATURES, CLASS, MEMBER_SEEDS, FOREST_TREES, FOREST_DEPTH)
    voted = ensembles.vote(members, test.select(KEY, CLASS, TARGET, *FEATURES), ensembles.member_labels(members[0]))
    return voted.select(KEY, CLASS, TARGET, F.col("predicted").alias("predicted_species"))


def baseline_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """500-tree forest with two candidate features per split, predicting held-out species."""
    train, test = _sides(spark, tables_dir)
    return baseline_predictions(train, test).select(KEY, CLASS, "predicted_species")


def boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """35 rounds of boosted regression trees on the species code, rounded half to even."""
    train, test = _sides(spark, tables_dir)
    return boosted_predictions(train, test)


def combined_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six independently seeded forests voting by summed class probabilities."""
    train, test = _sides(spark, tables_dir)
    return combined_predictions(train, test).select(KEY, CLASS, "predicted_species")


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of class codes on the same held-out rows for the three learners."""
    train, test = _sides(spark, tables_dir)
    codes = level_codes(measurements(spark, tables_dir), CLASS)
    code_of = {name: codes.select(F.col(CLASS).alias(name), F.col("code").alias(f"{name}_code")) for name in ("forest", "combined_forest")}
    forest = baseline_predictions(train, test).select(KEY, TARGET, F.col("predicted_species").alias("forest"))
    forest = forest.join(code_of["forest"], "forest", "left").select(KEY, TARGET, F.col("forest_code").alias("forest"))
    combined = combined_predictions(train, test).select(KEY, F.col("predicted_species").alias("combined_forest"))
    combined = combined.join(code_of["combined_forest"], "combined_forest", "left").select(KEY, F.col("combined_forest_code").alias("combined_forest"))
    boosted = boosted_predictions(train, test).select(KEY, F.col("predicted_code").alias("boosted"))
    side_by_side = forest.join(boosted, KEY).join(combined, KEY)
    return metrics.compare_rmse(side_by_side, TARGET, ["forest", "boosted", "combined_forest"])


def exploration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole exploration as one tidy table of (section, item, metric, value) rows."""
    m = measurements(spark, tables_dir)
    summary = stats.numeric_summary(m, MEASUREMENTS)
    parts = [
        summary.select(
            F.lit("summary").alias("section"), F.col("column_name").alias("item"),
            F.explode(F.create_map(*[x for c in ("n_missing", "min_value", "q1", "median", "q3", "mean_value", "max_value") for x in (F.lit(c), F.col(c).cast("double"))])).alias("metric", "value"),
        ),
        label_codes(spark, tables_dir).select(F.lit("levels").alias("section"), F.col(CLASS).alias("item"), F.lit("n_rows").alias("metric"), F.col("n_rows").cast("double").alias("value")),
        coefficient_ttest(spark, tables_dir).select(F.lit("ttest").alias("section"), F.col("term").alias("item"), F.lit("t_value").alias("metric"), F.col("t_value").alias("value")),
        lasso_lambda_1se(spark, tables_dir).select(F.lit("lasso_1se").alias("section"), F.col("term").alias("item"), F.lit("coefficient").alias("metric"), F.col("coefficient").alias("value")),
        lasso_cv_select(spark, tables_dir).select(F.lit("lasso_cv").alias("section"), F.col("term").alias("item"), F.lit("coefficient").alias("metric"), F.col("coefficient").alias("value")),
        compare_models(spark, tables_dir).select(F.lit("holdout").alias("section"), F.col("model").alias("item"), F.lit("rmse").alias("metric"), F.col("rmse").alias("value")),
    ]
    return reduce(DataFrame.unionByName, parts)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Explore the measurements table and write the findings.")
    parser.add_argument("--tables", required=True, help="folder holding measurements.parquet")
    parser.add_argument("--out", required=True, help="Parquet path for the findings table")
    args = parser.parse_args(argv)
    spark = build_session("exploration-job")
    exploration_job(spark, args.tables).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()


# ---- equivalent DuckDB SQL, stating the same result ----------------------------------

NOISE_FEATURE_SQL = """
SELECT row_id, ('0x' || substr(md5('rnd:' || CAST(row_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296 AS rnd,
       x1, x2, x3, x4, species
FROM measurements
"""

SPLIT_STRATIFIED_SQL = """
WITH r AS (
  SELECT row_id, species,
         row_number() OVER (PARTITION BY species
                            ORDER BY ('0x' || substr(md5('666:' || CAST(row_id AS VARCHAR)), 1, 8))::BIGINT, row_id) AS rn,
         count(*) OVER (PARTITION BY species) AS n
  FROM measurements)
SELECT row_id, species, CASE WHEN rn <= ceil(0.75 * n) THEN 'train' ELSE 'test' END AS side FROM r
"""

LABEL_CODES_SQL = """
SELECT species, CAST(row_number() OVER (ORDER BY species) AS INTEGER) AS code, count(*) AS n_rows
FROM measurements GROUP BY species
"""
