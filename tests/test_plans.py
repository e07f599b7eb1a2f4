"""Shape of the physical plans: what must and must not appear."""

from __future__ import annotations

import re

import pytest

from logsift.jobs import common, fields, health, parsing, traffic
from logsift.operators.parse import classify_lines
from logsift.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parse_is_one_narrow_stage_without_python(spark, sf001):
    plan = _plan(common.raw_entries(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The only exchange is the round-robin spread of a single-task scan.
    assert plan.count("Exchange") <= 1
    assert "hashpartitioning" not in plan


def test_regexes_run_once_per_line(spark, sf001):
    df = read_table(spark, sf001, "archive_lines").withColumnRenamed("value", "line")
    plan = _plan(classify_lines(df).where("reason is null and severity = 'Error'"))
    assert plan.count("regexp_extract(") == 1
    assert plan.count("regexp_extract_all(") == 1


def test_topic_filter_reaches_the_scan(spark, sf001):
    plan = _plan(traffic.blocked_requests(spark, sf001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,syslog)]" in plan
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan


def test_key_limited_parse_also_runs_regexes_once(spark, sf001):
    df = read_table(spark, sf001, "archive_lines").withColumnRenamed("value", "line")
    plan = _plan(classify_lines(df, keys=["action", "srcip"]).where("reason is null and properties['action'].str = 'Denied'"))
    assert plan.count("regexp_extract(") == 1
    assert plan.count("regexp_extract_all(") == 1


def test_spread_only_when_scan_has_fewer_tasks_than_cores(spark):
    from logsift.sources.tables import spread

    cores = spark.sparkContext.defaultParallelism
    wide = spark.range(0, 1000, numPartitions=cores * 2)
    assert spread(wide) is wide
    narrow = spark.range(0, 1000, numPartitions=1)
    assert spread(narrow).rdd.getNumPartitions() == cores


@pytest.mark.parametrize(
    "job",
    [fields.filter_fields, fields.flatten_fields, fields.latest_entries, fields.search_text, common.distinct_rejects, health.reject_summary, health.partition_throughput],
    ids=lambda job: job.__name__,
)
def test_copies_are_dropped_after_narrowing(spark, sf001, job):
    """The raw value is no key of any step that drops copies."""
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    raw = set(re.findall(r"Relation \[.*?(value#\d+)", plan))
    keys = re.findall(r"Aggregate \[([^\]]*)\]", plan)
    assert raw and keys
    assert not [k for k in keys if raw & set(k.split(", "))]
