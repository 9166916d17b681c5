"""Jobs that bring events, predictions and user records together.

A few users own a large share of the events.  Events are therefore never grouped by user: the
user side is first reduced to one row per user and version (or day), and the events are joined
to it, which lets Spark split a hot user's events over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questflow.functions.text import register_functions
from questflow.plans.feature_job import HAPPY_STATUS, indicator
from questflow.plans.inputs import predictions
from questflow.plans.notebook import confident_audience
from questflow.session import fresh_path, read_table
from questflow.sources.feature_matrix import write_feature_matrix
from questflow.sources.user_records import valid_records

CLASSES = ("X", "Y", "Z")
CONFIDENT = 0.7
RECORD_COLUMNS = ["line_id", "updated_at", "job", "isHappy", "user_level", "xp", "gold"]


def record_versions(records: DataFrame) -> DataFrame:
    """Each user's records with ``replaced_at``, the time of the next one (NULL for the current one).

    Of records with the same user and time the one with the largest ``line_id`` counts.
    """
    values = F.struct("line_id", "job", indicator("status", HAPPY_STATUS).alias("isHappy"), F.col("level").alias("user_level"), "xp", "gold")
    versions = records.groupBy("user_id", "updated_at").agg(F.max_by(values, "line_id").alias("record"))
    by_time = Window.partitionBy("user_id").orderBy("updated_at")
    return versions.select("user_id", "updated_at", F.lead("updated_at").over(by_time).alias("replaced_at"), "record.*")


def with_record_in_force(events: DataFrame, records: DataFrame) -> DataFrame:
    """Every event with the user record that was in force at ``cur_event_date``.

    Events before the user's first record, or without a user or time, get NULLs.
    """
    rows = events.select("event_id", "user_id", "cur_event_date", "label").dropDuplicates(["event_id"])
    versions = record_versions(records)
    in_force = (versions["updated_at"] <= rows["cur_event_date"]) & (versions["replaced_at"].isNull() | (rows["cur_event_date"] < versions["replaced_at"]))
    joined = rows.join(versions, (rows["user_id"] == versions["user_id"]) & in_force, "left")
    return joined.select(*[rows[c] for c in rows.columns], *[versions[c] for c in RECORD_COLUMNS])


def point_in_time_training_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the training set whose features come from records no later than each event, and read it back."""
    out = fresh_path(spark, "point_in_time_training")
    records = valid_records(read_table(spark, tables_dir, "user_lines"))
    write_feature_matrix(with_record_in_force(read_table(spark, tables_dir, "feature_rows"), records), out)
    return spark.read.parquet(out)


def daily_predictions(preds: DataFrame) -> DataFrame:
    """One prediction per user and day: the most probable, then the alphabetically first class."""
    p = F.col("prediction_probability")
    usable = preds.where(F.col("user_id").isNotNull() & F.col("predicted_class").isin(*CLASSES) & p.isNotNull() & ~F.isnan(p))
    best = usable.groupBy("user_id", "snapshot_date").agg(F.min(F.struct((-p).alias("order"), "predicted_class")).alias("best"))
    return best.select("user_id", "snapshot_date", F.col("best.predicted_class").alias("prediction"), (-F.col("best.order")).alias("probability"))


def labelled_outcomes(events: DataFrame, preds: DataFrame) -> DataFrame:
    """``event_id, snapshot_date, label, prediction, probability`` of every labelled event.

    The prediction is the one delivered for the event's user and day, or NULL.  Both classes are
    codes, the place in ``CLASSES`` from 0, as the evaluation metrics read them.
    """
    rows = events.select("event_id", "user_id", "snapshot_date", "label").dropDuplicates(["event_id"]).where("label is not null")
    return rows.join(daily_predictions(preds), ["user_id", "snapshot_date"], "left").select(
        "event_id", "snapshot_date", *[(F.array_position(F.lit(list(CLASSES)), F.col(c)) - 1).cast("double").alias(c) for c in ("label", "prediction")], "probability"
    )


def outcome_errors(outcomes: DataFrame) -> DataFrame:
    """Per day: labelled events, those with a prediction, and the share predicted wrongly."""
    wrong, confident = F.col("label") != F.col("prediction"), F.col("probability") > CONFIDENT
    days = outcomes.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("n_labelled"),
        F.count("prediction").alias("n_paired"),
        F.count_if(wrong).alias("n_wrong"),
        F.count_if(confident).alias("n_confident"),
        F.count_if(confident & wrong).alias("n_confident_wrong"),
    )
    error, confident_error = (F.try_divide(F.col(a).cast("double"), F.col(b).cast("double")) for a, b in (("n_wrong", "n_paired"), ("n_confident_wrong", "n_confident")))
    return days.select(
        "snapshot_date", "n_labelled", "n_paired", "n_wrong", error.alias("test_error"), "n_confident", "n_confident_wrong", confident_error.alias("confident_error")
    )


def prediction_outcome_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each labelled event beside its delivered prediction, and report the error per day."""
    out = fresh_path(spark, "prediction_outcomes")
    labelled_outcomes(read_table(spark, tables_dir, "feature_rows"), predictions(spark, tables_dir)).write.parquet(out)
    return outcome_errors(spark.read.parquet(out))


def contact_list(audience: DataFrame, records: DataFrame) -> DataFrame:
    """Current name, language and address of the audience's users that have an address."""
    clean = register_functions(records.sparkSession)
    theirs = records.join(audience, "user_id", "left_semi")
    values = F.struct("updated_at", "line_id", "name", "lang", "email")
    current = theirs.groupBy("user_id").agg(F.max(values).alias("record")).where("record.email is not null")
    return current.select("user_id", F.call_function(clean, F.col("record.name")).alias("cleanName"), "record.lang", "record.email", "record.updated_at")


def campaign_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact list of the users confidently predicted as class X."""
    return contact_list(confident_audience(spark, tables_dir), valid_records(read_table(spark, tables_dir, "user_lines")))
