"""Boosted trees and voting forests on hand-made values."""

import pytest

from questflow.operators import models


def test_feature_job_always_writes_rejected_lines(spark, sf001, tmp_path):
    from questflow.plans import feature_job, inputs
    from questflow.session import read_table

    path = feature_job.run_feature_job({"users": read_table(spark, sf001, "user_lines")}, str(tmp_path / "matrix"))
    reasons = spark.read.parquet(path).groupBy("reason").count()
    want = inputs.parse_user_records(spark, sf001).where("parse_error is not null").groupBy("parse_error").count()
    assert sorted(map(tuple, reasons.collect())) == sorted(map(tuple, want.collect()))
