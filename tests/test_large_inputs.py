"""What keeps jobs bounded on large inputs: few passes, bounded batches, no large table sent to every task."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from logsift.functions.pairs import typed_pairs
from logsift.jobs.common import denied_entries
from logsift.jobs.traffic import traffic_bursts
from logsift.operators.parse import parse_records
from logsift.plans.access import device_attribution
from logsift.plans.graph import contact_graph
from logsift.sources import streams
from logsift.streaming.ingest import prepare

# Made up for these tests.
LINE = '10.0.0.1|<134>1 2026-03-01T00:00:00Z fw-1 fwlogd - - - srcip=10.1.1.1 dstIp=10.2.2.2 action="Denied"'


def records(spark, n: int, files: int = 1):
    return spark.range(0, n, 1, files).select(
        F.lit(None).cast("binary").alias("key"), F.encode(F.concat(F.lit(LINE + " n="), F.col("id").cast("string")), "UTF-8").alias("value"), F.lit("syslog").alias("topic"),
        F.lit(0).alias("partition"), F.col("id").alias("offset"), F.timestamp_seconds(F.lit(1772323200)).alias("timestamp"),
    )


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_shuffle_drops_copies_and_brings_days_together(spark, scratch):
    streams.land_records(records(spark, 3), f"{scratch}/topic")
    plan = executed(prepare(streams.record_batch(spark, f"{scratch}/topic")))
    assert plan.count("Exchange ") == plan.count("Exchange rangepartitioning(timestamp") == 1


def test_one_shuffle_brings_stated_days_together(spark, scratch):
    streams.land_records(records(spark, 3), f"{scratch}/topic")
    plan = executed(prepare(streams.record_batch(spark, f"{scratch}/topic"), by="event"))
    assert plan.count("Exchange ") == plan.count("Exchange rangepartitioning(_day") == 1


def test_values_are_tested_once_for_text_and_number(spark):
    assert executed(spark.range(1).select(typed_pairs(F.col("id").cast("string")).alias("pairs"))).count("RLIKE") == 1


def test_only_lines_that_can_be_denied_traffic_are_parsed(spark, scratch):
    allowed = records(spark, 30).withColumns({"value": F.encode(F.lit(LINE.replace("Denied", "Allowed")), "UTF-8"), "partition": F.lit(1)})
    records(spark, 25).unionByName(allowed).write.parquet(f"{scratch}/wire_records.parquet")
    report = traffic_bursts(spark, scratch)
    assert "Contains(" in executed(report)
    assert [(r.srcip, r.requests) for r in report.collect()] == [("10.1.1.1", 25)]
    assert denied_entries(spark, scratch, ["action"]).count() == 25


def test_header_is_split_once_per_line(spark):
    assert executed(parse_records(records(spark, 1))).count("split(") == 1


def test_numbers_and_texts_of_bare_values(spark):
    line = 'a=1. b=.5 c=1.2.3 d=. e=10:20 f=007 g="12" h=" x "'
    pairs = spark.range(1).select(F.explode(typed_pairs(F.lit(line))).alias("p")).select("p.*").collect()
    assert [tuple(p) for p in pairs] == [
        ("a", None, 1.0), ("b", None, 0.5), ("c", "1.2.3", None), ("d", ".", None), ("e", "10:20", None), ("f", None, 7.0), ("g", "12", None), ("h", " x ", None),
    ]


@pytest.mark.parametrize("report", [device_attribution, lambda entries: contact_graph(entries)[1]])
def test_entries_are_read_once(spark, report):
    read = spark.sparkContext.accumulator(0)

    def counted(value: bytes) -> bytes:
        read.add(1)
        return bytes(value)

    entries = parse_records(records(spark, 10).withColumn("value", F.udf(counted, "binary")("value")))
    report(entries).collect()
    assert read.value == 10


def test_slices_of_arrivals_skip_parts_of_files(spark, scratch):
    records(spark, 30).withColumn("timestamp", F.timestamp_micros(F.col("offset"))).write.parquet(f"{scratch}/records")
    stored = spark.read.parquet(f"{scratch}/records")
    for bounds, pushed in [((10, None), "GreaterThanOrEqual(timestamp"), ((None, 20), "LessThan(timestamp")]:
        assert pushed in executed(streams.arrived_between(stored, *bounds)).split("PushedFilters: ")[1]
    assert sorted(r.offset for r in streams.arrived_between(stored, 10, 20).collect()) == list(range(10, 20))
