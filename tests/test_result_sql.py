"""Queries against SQL stating their results, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from logsift.jobs import catalog, health
from logsift.plans.result_sql import result_sql
from sql_compare import spark_rows, sql_rows

CASES = [
    ("redelivered_records", health.redelivered_records, "redelivered_records"),
    ("offset_gaps", health.offset_gaps, "offset_gaps"),
    ("consumer_lag", health.consumer_lag, "consumer_lag"),
    ("partition_throughput", health.partition_throughput, "partition_throughput"),
    ("apply_retention_policies", catalog.apply_retention_policies, "retention_decisions"),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_result_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    df = job(spark, folder)
    cols = df.columns
    assert spark_rows(df, cols) == sql_rows(folder, result_sql(sql), cols)
