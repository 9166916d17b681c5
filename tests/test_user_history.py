"""Training rows in time, prediction outcomes and contact lists on small made-up rows and on whole tables."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from questflow.plans import user_history as jobs
from questflow.plans.notebook import confident_audience

RECORD = "line_id long, user_id long, updated_at timestamp_ntz, job string, status string, level int, xp long, gold double, name string, lang string, email string"


def at(day: int) -> datetime:
    return datetime(2025, 9, day)


@pytest.fixture(scope="module")
def records(spark):
    """Made-up user records: one replaced twice, one re-delivered with a later line."""
    rows = [
        (1, 7, at(2), "Wizard", "Happy", 1, 10, 1.0, " ann ", "en", "old@example.org"),
        (2, 7, at(5), "Wizard", "Sad", 2, 20, 2.0, "ann", "en", None),
        (3, 8, at(3), "Knight", None, 3, 30, 3.0, "bo", None, "first@example.org"),
        (4, 8, at(3), "Knight", None, 4, 40, 4.0, " bo ", None, "bo@example.org"),
    ]
    return spark.createDataFrame(rows, RECORD)


def test_each_event_gets_the_record_in_force(spark, records):
    events = [(1, 7, at(1), "X"), (2, 7, at(2), "Y"), (3, 7, at(4), None), (3, 7, at(4), None), (4, 7, at(5), "Z"), (5, 8, at(9), "X"), (6, None, at(9), "X"), (7, 8, None, "X")]
    frame = spark.createDataFrame(events, "event_id long, user_id long, cur_event_date timestamp_ntz, label string")
    found = {r["event_id"]: (r["line_id"], r["isHappy"], r["user_level"]) for r in jobs.with_record_in_force(frame, records).collect()}
    none = (None, None, None)
    assert found == {1: none, 2: (1, 1, 1), 3: (1, 1, 1), 4: (2, 0, 2), 5: (4, None, 4), 6: none, 7: none}


def test_contacts_come_from_the_current_record_only(spark, records):
    found = jobs.contact_list(spark.createDataFrame([(7,), (8,), (9,), (None,)], "user_id long"), records).collect()
    assert [tuple(r) for r in found] == [(8, "BO", None, "bo@example.org", at(3))]


def test_outcomes_pair_events_with_the_days_best_prediction(spark):
    day = date(2025, 9, 1)
    preds = [(1, day, "Y", 0.8), (1, day, "X", 0.8), (1, day, "Z", 0.5), (1, day, "Q", 0.9), (2, day, "Y", float("nan")), (3, day, "Y", 0.7), (None, day, "X", 0.9)]
    events = [(1, 1, day, "X"), (1, 1, day, "X"), (2, 1, day, "Y"), (3, 2, day, "Y"), (4, 3, day, "X"), (5, None, day, "X"), (6, 1, day, None)]
    outcomes = jobs.labelled_outcomes(
        spark.createDataFrame(events, "event_id long, user_id long, snapshot_date date, label string"),
        spark.createDataFrame(preds, "user_id long, snapshot_date date, predicted_class string, prediction_probability double"),
    )
    assert [tuple(r) for r in jobs.outcome_errors(outcomes).collect()] == [(day, 5, 3, 2, 2 / 3, 2, 1, 0.5)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_on_whole_tables(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    events = spark.read.parquet(f"{tables}/feature_rows.parquet").select("event_id").distinct().count()
    training = jobs.point_in_time_training_job(spark, tables)
    assert training.count() == training.select("event_id").distinct().count() == events
    assert training.where("updated_at > cur_event_date").count() == 0 < training.where("line_id is not null").count()
    days = jobs.prediction_outcome_job(spark, tables)
    assert days.where("n_confident > n_paired or n_paired > n_labelled").count() == 0 < days.agg(F.sum("n_paired")).first()[0]
    contacts = jobs.campaign_list_job(spark, tables)
    assert contacts.count() == contacts.join(confident_audience(spark, tables), "user_id", "left_semi").select("user_id").distinct().count() > 0
