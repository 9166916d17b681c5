"""Jobs that learn from outcomes: how far to trust a probability, and which arm made users happier."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questflow.operators.joins import checked_small
from questflow.plans.feature_job import HAPPY_STATUS
from questflow.plans.inputs import predictions
from questflow.plans.user_history import labelled_outcomes
from questflow.session import read_table, written
from questflow.sources.cohorts import cohort_members
from questflow.sources.user_records import valid_records


def calibration(outcomes: DataFrame) -> DataFrame:
    """Per delivered probability, how often such predictions were right, and the calibrated value.

    The calibrated values are the isotonic regression of right (1) and wrong (0) on the
    probability: of all sequences that never fall, the one nearest to the outcomes.
    """
    pairs = outcomes.where("prediction is not null")
    counts = pairs.groupBy("probability").agg(F.count(F.lit(1)).alias("n_pairs"), F.count_if(F.col("label") == F.col("prediction")).alias("n_right"))
    observed = written(counts.withColumn("observed", F.col("n_right") / F.col("n_pairs")), "calibration")
    if observed.isEmpty():
        return observed.withColumn("calibrated", F.col("observed"))
    weighted = observed.withColumn("weight", F.col("n_pairs").cast("double"))
    fit = IsotonicRegression(featuresCol="probability", labelCol="observed", weightCol="weight", predictionCol="calibrated")
    return fit.fit(weighted).transform(weighted).drop("weight")


def prediction_calibration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calibrate the delivered predictions by the labels their users' events got that day."""
    return calibration(labelled_outcomes(read_table(spark, tables_dir, "feature_rows"), predictions(spark, tables_dir)))


def happiness_changes(arms: DataFrame, cohort_lines: DataFrame, records: DataFrame) -> DataFrame:
    """``arm, user_id, change``: each user's status after the arm's start minus the one before.

    A status is 1 if happy, else 0; the latest record on each side of midnight of ``starts_on``
    decides.  Users of several arms, and those without a status on either side, are left out.
    """
    members = cohort_members(cohort_lines, arms).groupBy("user_id").agg(F.count(F.lit(1)).alias("n_arms"), F.first("arm").alias("arm"))
    theirs = members.where("n_arms = 1").join(checked_small(arms.select("arm", "starts_on")), "arm").drop("n_arms")
    after = F.col("updated_at") >= F.col("starts_on").cast("timestamp_ntz")
    last = {"before": ~after, "after": after}
    record = F.struct("updated_at", "line_id", "status")
    sides = records.join(theirs, "user_id").groupBy("arm", "user_id").agg(*[F.max(F.when(side, record)).alias(name) for name, side in last.items()])
    happy = {name: (F.col(f"{name}.status") == HAPPY_STATUS).cast("int") for name in last}
    return sides.select("arm", "user_id", (happy["after"] - happy["before"]).alias("change")).where("change is not null")


def compare_arms(arms: DataFrame, changes: DataFrame) -> DataFrame:
    """Each pair of arms with the difference of their mean changes and its z value.

    What can't be computed, such as the mean of no users, is NULL.
    """
    found = changes.groupBy("arm").agg(F.count("change").alias("n_users"), F.avg("change").alias("mean_change"), F.var_samp("change").alias("variance"))
    one = checked_small(arms.select("arm").join(found, "arm", "left").fillna(0, ["n_users"]))
    other = one.select(*[F.col(c).alias(f"other_{c}") for c in one.columns])
    error = F.sqrt(F.try_divide("variance", "n_users") + F.try_divide("other_variance", "other_n_users"))
    pairs = one.join(other, F.col("arm") < F.col("other_arm")).withColumns({"difference": F.col("other_mean_change") - F.col("mean_change"), "std_error": error})
    return pairs.select(
        "arm", "other_arm", "n_users", "other_n_users", "mean_change", "other_mean_change", "difference", "std_error", F.try_divide("difference", "std_error").alias("z")
    )


def experiment_outcome_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Did one arm's users grow happier than another's after the experiment began?"""
    arms = read_table(spark, tables_dir, "experiment_arms")
    records = valid_records(read_table(spark, tables_dir, "user_lines"))
    return compare_arms(arms, happiness_changes(arms, read_table(spark, tables_dir, "cohort_lines"), records))
