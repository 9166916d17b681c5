"""Queries over tables with the right schemas and no rows return empty or zero results."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from questflow.plans import deliveries, exploration, feature_job, inputs, monitoring, notebook

QUERIES = [
    inputs.parse_user_records, inputs.user_parse_rejects, inputs.parse_predictions, inputs.cohort_members,
    inputs.clean_names, feature_job.user_feature_job, feature_job.happy_rate_by_day, notebook.samples_by_dow_hour,
    notebook.segment_users, notebook.distinct_users, notebook.prediction_file_stats, notebook.daily_prediction_mix,
    notebook.preview, notebook.table_structure, notebook.numeric_summary, notebook.approx_numeric_summary,
    notebook.level_counts,
    
    deliveries.feature_matrix_daily_load, monitoring.user_quarantine_by_day,
    monitoring.prediction_line_quality, exploration.split_stratified_query, exploration.label_codes,
]


@pytest.fixture(scope="module")
def empty_tables(data_root):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(data_root, "sf0.001")
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            table = pq.read_table(os.path.join(src, f))
            pq.write_table(table.slice(0, 0), os.path.join(out, f))
    return out


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_query_runs_on_empty_tables(spark, empty_tables, query):
    rows = query(spark, empty_tables).collect()
    for r in rows:
        for name, v in r.asDict().items():
            if name.startswith("n_") or name == "num_samples":
                assert v in (0, None), r
