"""Structured Streaming versions of the feature, counting, scoring and audience jobs.

Every job reads a landing folder of Parquet deliveries with a declared schema and keeps
its progress in a checkpoint folder, so a stopped job resumes where it left off: no
delivery is lost and none is counted twice.

* Stateless jobs (user features, scoring) append through the file sink, which commits
  each micro-batch exactly once.
* Stateful jobs keep their running aggregates in the state store and emit, per
  micro-batch, only the keys that changed (``update`` mode).  ``foreachBatch`` writes those
  rows into a folder named after the batch id with ``overwrite``, so a replayed batch
  replaces its own output.  Reading the table takes the newest row per key.

Jobs run with ``availableNow`` triggers: each run processes what has landed, in batches
of ``max_files`` deliveries, then stops.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.types import StructType

from questflow.functions.text import register_functions
from questflow.operators import models
from questflow.operators.joins import checked_small, union_all
from questflow.plans.experiments import Arm
from questflow.plans.feature_job import HAPPY_STATUS, SEGMENT_JOB, indicator
from questflow.plans.training import MODEL_FEATURES, SCORE_KEEP
from questflow.session import path_exists
from questflow.sources.predictions import parse_prediction_lines
from questflow.sources.user_records import parse_records, rejected_lines

BATCH_COLUMN = "batch_id"
# Columns carried from an event to its scores in a live experiment.
EXPERIMENT_KEEP = ["event_id", "user_id", "snapshot_date", "cur_event_date"]
EXPERIMENT_SCORES = (
    "arm string, event_id long, user_id long, snapshot_date date, cur_event_date timestamp_ntz, predicted_class string, prediction_probability double"
)
# How long to wait for the last events of a query that has ended.
LISTENER_SECONDS = 60
# Rows that one task scores in a live experiment, if there are enough for all cores.
SCORED_ROWS = 100_000
USER_FEATURE_COLUMNS = ["line_id", "snapshot_date", "user_id", "name", "job", "status", "updated_at", "isHappy", "cleanName"]


def landing_stream(spark: SparkSession, landing: str, schema: StructType, max_files: int = 1) -> DataFrame:
    """Deliveries as a stream, ``max_files`` files per micro-batch, in the order they were written."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(landing)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query {query.name} failed") from query.exception()


class LateRows(StreamingQueryListener):
    """Adds up the rows that a query drops for coming after the watermark, over all its batches.

    A query's own record of its progress keeps the latest batches only.
    """

    def __init__(self, name: str) -> None:
        self.name, self.rows, self.ended, self._run_id = name, 0, threading.Event(), None

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self._run_id = event.runId

    def onQueryProgress(self, event) -> None:
        if event.progress.runId == self._run_id:
            self.rows += sum(state.numRowsDroppedByWatermark for state in event.progress.stateOperators)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.runId == self._run_id:
            self.ended.set()


def _append(df: DataFrame, out: str, checkpoint: str, name: str) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )


def _batch_writer(root: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/{BATCH_COLUMN}={batch_id}")

    return write


def _updates(df: DataFrame, root: str, checkpoint: str, name: str) -> StreamingQuery:
    return (
        df.writeStream.foreachBatch(_batch_writer(root))
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )


def latest_values(spark: SparkSession, root: str, keys: list[str], values: list[str]) -> DataFrame:
    """Newest emitted row per key of an update log (one row per key and batch at most)."""
    log = spark.read.parquet(root)
    newest = log.groupBy(*keys).agg(
        *[F.max_by(F.col(v), F.col(BATCH_COLUMN)).alias(v) for v in values]
    )
    return newest


# ---- user features -----------------------------------------------------------------------


def user_feature_rows(lines: DataFrame) -> DataFrame:
    """Wizards among the parsed lines, with ``isHappy`` and ``cleanName`` (works on streams)."""
    fn = register_functions(lines.sparkSession)
    users = parse_records(lines).drop("parse_error").where(F.col("job") == F.lit(SEGMENT_JOB))
    rows = users.withColumns({"isHappy": indicator("status", HAPPY_STATUS), "cleanName": F.call_function(fn, F.col("name"))})
    return rows.select(*USER_FEATURE_COLUMNS)


def run_user_features(
    spark: SparkSession, landing: str, schema: StructType, out: str, quarantine: str, checkpoints: str, max_files: int = 1
) -> None:
    """Parse landed user dump lines into the feature table; bad lines go to the quarantine."""
    lines = landing_stream(spark, landing, schema, max_files)
    q1 = _append(user_feature_rows(lines), out, f"{checkpoints}/features", "user_features")
    q2 = _append(rejected_lines(lines), quarantine, f"{checkpoints}/quarantine", "user_quarantine")
    _run(q1)
    _run(q2)


# ---- activity counts ---------------------------------------------------------------------


def run_activity_counts(spark: SparkSession, landing: str, schema: StructType, updates: str, checkpoint: str, max_files: int = 1) -> None:
    """Running samples per local weekday and hour (at most 7·24 + 1 keys of state)."""
    rows = landing_stream(spark, landing, schema, max_files)
    counts = rows.groupBy(F.col("local_dow").alias("day_of_week"), F.col("local_hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("num_samples")
    )
    _run(_updates(counts, updates, checkpoint, "activity_counts"))


def read_activity_counts(spark: SparkSession, updates: str) -> DataFrame:
    return latest_values(spark, updates, ["day_of_week", "hour"], ["num_samples"])


# ---- scoring -----------------------------------------------------------------------------


def run_scoring(
    spark: SparkSession, landing: str, schema: StructType, model_path: str, out: str, checkpoint: str, max_files: int = 1
) -> None:
    """Score landed feature rows with a saved model, loaded once for the run."""
    model = PipelineModel.load(model_path)
    rows = landing_stream(spark, landing, schema, max_files)
    scored = models.score(model, rows, MODEL_FEATURES, SCORE_KEEP)
    _run(_append(scored, out, checkpoint, "scoring"))


# ---- experiment scoring ------------------------------------------------------------------


def run_experiment_scoring(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    arms: list[Arm],
    cohorts: DataFrame,
    out: str,
    checkpoint: str,
    redelivery: str = "7 days",
    max_files: int = 1,
) -> None:
    """From each arm's start day, score its cohort's landed feature rows with its saved model.

    ``cohorts`` has ``arm`` and ``user_id``.  The stream keeps the events of the last days as state
    and drops those delivered again.  Deliveries come in day order; an event that returns more than
    ``redelivery`` after its day is older than the watermark, so it is dropped without state.  Each
    micro-batch is scored once per arm into a folder of its own, which a replay after a stop replaces.
    """
    if not arms:
        raise ValueError("no experiment arms given: pass at least one arm to score")
    rows = landing_stream(spark, landing, schema, max_files).withColumn("_day", F.col("snapshot_date").cast("timestamp"))
    fresh = rows.withWatermark("_day", redelivery).dropDuplicates(["event_id", "_day"]).drop("_day")
    routes = []
    for arm in arms:
        ids = checked_small(cohorts.where(F.col("arm") == arm.name).select("user_id").distinct())
        routes.append((arm, PipelineModel.load(arm.model_path), ids))

    def score(batch: DataFrame, batch_id: int) -> None:
        # Reading the batch asks the state for its events, so it is kept until all arms are done.
        batch = batch.persist()
        try:
            # Every task loads the models anew, which takes longer than scoring the few rows of one state partition.
            tasks = max(spark.sparkContext.defaultParallelism, math.ceil(batch.count() / SCORED_ROWS))
            rows, parts = batch.coalesce(tasks), []
            for arm, model, ids in routes:
                own = rows.where(F.col("snapshot_date") >= F.lit(arm.starts_on)).join(ids, "user_id", "left_semi")
                scored = models.score(model, own, MODEL_FEATURES, EXPERIMENT_KEEP)
                parts.append(scored.select(F.lit(arm.name).alias("arm"), *EXPERIMENT_KEEP, models.PREDICTED_CLASS, models.PREDICTED_PROBABILITY))
            union_all(parts).write.mode("overwrite").parquet(f"{out}/{BATCH_COLUMN}={batch_id}")
        finally:
            batch.unpersist()

    stream = fresh.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint).outputMode("append")
    _run(stream.queryName("experiment_scoring").trigger(availableNow=True).start())


def read_experiment_scores(spark: SparkSession, out: str) -> DataFrame:
    """All scores so far; none if no batch was written yet."""
    if not path_exists(spark, out):
        return spark.createDataFrame([], EXPERIMENT_SCORES)
    return spark.read.schema(EXPERIMENT_SCORES).parquet(out).select(*[c.split()[0] for c in EXPERIMENT_SCORES.split(", ")])


# ---- confident audience ------------------------------------------------------------------


def run_confident_audience(
    spark: SparkSession, landing: str, schema: StructType, updates: str, checkpoint: str, cls: str = "X", above: float = 0.7, max_files: int = 1
) -> None:
    """Users ever predicted ``cls`` with probability above ``above``, with their first day."""
    preds = parse_prediction_lines(landing_stream(spark, landing, schema, max_files))
    p = F.col("prediction_probability")
    hits = preds.where((F.col("predicted_class") == F.lit(cls)) & (p > F.lit(above)) & ~F.isnan(p))
    first = hits.groupBy("user_id").agg(F.min("snapshot_date").alias("first_date"))
    _run(_updates(first, updates, checkpoint, "confident_audience"))


def read_confident_audience(spark: SparkSession, updates: str) -> DataFrame:
    log = spark.read.parquet(updates)
    return log.groupBy("user_id").agg(F.min("first_date").alias("first_date"))


# ---- daily active users ------------------------------------------------------------------


def run_daily_active_users(
    spark: SparkSession, landing: str, schema: StructType, updates: str, checkpoint: str, lateness: str = "3 days", max_files: int = 1
) -> int:
    """Rows per (event day, user), accepting rows up to ``lateness`` late.

    The watermark trails the newest event time by ``lateness``; a day's state is kept
    until the watermark passes the end of that day, then released.  Returns how many
    (day, user) updates came too late and were dropped; deliveries in day order lose none.
    """
    rows = landing_stream(spark, landing, schema, max_files)
    valid = rows.where(F.col("cur_event_date").isNotNull() & F.col("user_id").isNotNull())
    # The event time has no zone; read as UTC, its days are the calendar days in any session zone.
    at = F.col("cur_event_date")
    utc = F.make_timestamp(F.year(at), F.month(at), F.dayofmonth(at), F.hour(at), F.minute(at), F.extract(F.lit("SECOND"), at), F.lit("UTC"))
    timed = valid.withColumns({"_t": utc, "event_day": F.to_date(at)}).withWatermark("_t", lateness)
    per_user = timed.groupBy(F.window("_t", "1 day").alias("_w"), "event_day", "user_id").agg(F.count(F.lit(1)).alias("n_rows"))
    # A window cuts days at midnight UTC, whatever the zone, so each (day, user) is in one window.
    late = LateRows("daily_active_users")
    spark.streams.addListener(late)
    try:
        query = _updates(per_user.drop("_w"), updates, checkpoint, "daily_active_users")
        _run(query)
        late.ended.wait(LISTENER_SECONDS)
    finally:
        spark.streams.removeListener(late)
    return late.rows


def read_daily_active_users(spark: SparkSession, updates: str) -> DataFrame:
    latest = latest_values(spark, updates, ["event_day", "user_id"], ["n_rows"])
    return latest.groupBy("event_day").agg(F.count(F.lit(1)).alias("n_users"), F.sum("n_rows").alias("n_rows"))
