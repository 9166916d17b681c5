"""Jobs that describe users over time: job and status periods, recent habits and usual places.

A few users own a large share of the events.  Events are first counted per user and day (or
position), and only those counts are ordered, so no task ever holds all events of a user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questflow.operators.distributions import running_sums
from questflow.plans.user_history import CLASSES
from questflow.session import fresh_path, read_table
from questflow.sources.feature_matrix import PARTITION_COLUMN, read_feature_matrix
from questflow.sources.user_records import valid_records

HISTORY_DAYS = 7
HABITS = ["events_7d", "days_7d", "x_share_7d", "y_share_7d", "z_share_7d", "days_since_seen"]
EARTH_RADIUS_KM = 6371.0


def user_periods(records: DataFrame) -> DataFrame:
    """Per user, the periods in which job and status stayed the same.

    ``valid_to`` is the start of the user's next period, NULL for the current one, and
    ``n_updates`` counts the period's records.  Of records with the same user and time only the
    one with the largest ``line_id`` counts.  NULL equals only NULL.
    """
    state = F.struct("job", "status")
    versions = records.groupBy("user_id", "updated_at").agg(F.max_by(state, "line_id").alias("state"))
    by_time = Window.partitionBy("user_id").orderBy("updated_at")
    began = versions.withColumn("begins", ~F.col("state").eqNullSafe(F.lag("state").over(by_time)))
    numbered = began.withColumn("period", F.count_if("begins").over(by_time))
    periods = numbered.groupBy("user_id", "period").agg(
        F.min("updated_at").alias("valid_from"), F.min_by("state", "updated_at").alias("state"), F.count(F.lit(1)).alias("n_updates")
    )
    next_start = F.lead("valid_from").over(Window.partitionBy("user_id").orderBy("period"))
    return periods.select("user_id", "valid_from", next_start.alias("valid_to"), "state.job", "state.status", "n_updates")


def user_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the job and status periods of all users and read them back."""
    out = fresh_path(spark, "user_history")
    user_periods(valid_records(read_table(spark, tables_dir, "user_lines"))).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def with_recent_habits(events: DataFrame) -> DataFrame:
    """Every event once, with its user's activity in the ``HISTORY_DAYS`` days before its delivery.

    Only earlier deliveries count, so events of the same or a later day change nothing.  The class
    shares are taken over events labelled with a known class and are NULL if there are none.
    ``days_since_seen`` looks back without limit.  Events without a user have no history.
    """
    rows = events.dropDuplicates(["event_id"])
    days = (
        rows.where("user_id is not null")
        .groupBy("user_id", PARTITION_COLUMN)
        .agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("label") == c).alias(c) for c in CLASSES])
        .withColumn("day", F.unix_date(PARTITION_COLUMN))
    )
    by_day = Window.partitionBy("user_id").orderBy("day")
    recent = by_day.rangeBetween(-HISTORY_DAYS, -1)

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column).over(recent), F.lit(0))

    counted = days.select(
        "user_id",
        PARTITION_COLUMN,
        total("n").alias("events_7d"),
        F.count("day").over(recent).alias("days_7d"),
        *[total(c).alias(c) for c in CLASSES],
        (F.col("day") - F.lag("day").over(by_day)).alias("days_since_seen"),
    )
    known = sum((F.col(c) for c in CLASSES), F.lit(0))
    shares = {f"{c.lower()}_share_7d": F.try_divide(F.col(c).cast("double"), known.cast("double")) for c in CLASSES}
    habits = counted.withColumns(shares).select("user_id", PARTITION_COLUMN, *HABITS)
    joined = rows.join(habits, ["user_id", PARTITION_COLUMN], "left").fillna(0, ["events_7d", "days_7d"])
    return joined.select(*events.columns, *HABITS)


def history_feature_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the feature matrix with its users' recent habits, a folder per delivery day, and read it back."""
    out = fresh_path(spark, "history_features")
    matrix = with_recent_habits(read_table(spark, tables_dir, "feature_rows"))
    # Rebalancing gives each day few files, and splits a day that is too large for one task.
    matrix.hint("rebalance", F.col(PARTITION_COLUMN)).write.partitionBy(PARTITION_COLUMN).parquet(out)
    return read_feature_matrix(spark, out, schema=matrix.schema).select("event_id", "user_id", PARTITION_COLUMN, "label", *HABITS)


def _distance_km(lon: Column, lat: Column, to_lon: Column, to_lat: Column) -> Column:
    """Great-circle distance by the haversine formula, which stays exact for near points."""
    across, up = F.sin(F.radians(to_lon - lon) / 2), F.sin(F.radians(to_lat - lat) / 2)
    chord = up * up + F.cos(F.radians(lat)) * F.cos(F.radians(to_lat)) * across * across
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def usual_places(events: DataFrame) -> DataFrame:
    """Per user and label, the median position of the events and their mean distance from it.

    Longitude and latitude have their own medians: the smallest value that at least half of the
    events don't exceed.  Events without user, label or position are left out, and so is the
    position 0/0, which stands for a missing fix.
    """
    groups = ["user_id", "label"]
    rows = events.select("event_id", *groups, "cur_lon", "cur_lat").dropDuplicates(["event_id"])
    known = "user_id is not null and label is not null and not isnan(cur_lon) and not isnan(cur_lat) and not (cur_lon = 0 and cur_lat = 0)"
    placed = rows.where(known).drop("event_id").where("cur_lon is not null and cur_lat is not null")

    axes = F.inline(F.array(*[F.struct(F.lit(name).alias("axis"), F.col(c).alias("value")) for name, c in (("lon", "cur_lon"), ("lat", "cur_lat"))]))
    counts = placed.select(*groups, axes).groupBy(*groups, "axis", "value").agg(F.count(F.lit(1)).alias("up_to"))
    sizes = placed.groupBy(*groups).agg(F.count(F.lit(1)).alias("n_events"))
    reached = running_sums(counts, [*groups, "axis"], "value", ["up_to"]).join(sizes, groups).where("2 * up_to >= n_events")
    medians = reached.groupBy(*groups).agg(
        F.first("n_events").alias("n_events"), *[F.min(F.when(F.col("axis") == name, F.col("value"))).alias(name) for name in ("lon", "lat")]
    )
    distance = _distance_km(F.col("cur_lon"), F.col("cur_lat"), F.col("lon"), F.col("lat"))
    spread = placed.join(medians, groups).groupBy(*groups, "n_events", "lon", "lat").agg(F.avg(distance).alias("mean_km"))
    return spread.select(*groups, "n_events", "lon", "lat", "mean_km")


def user_places_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each user's events of each class gather, and how tightly."""
    return usual_places(read_table(spark, tables_dir, "feature_rows"))
