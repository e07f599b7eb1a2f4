"""Jobs that choose where reading starts: a time, or committed offsets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.jobs.common import wire_records
from logsift.operators.parse import entries_from_lines, entry_columns, parse_records
from logsift.plans.health import committed_positions
from logsift.schema import RECORD_ID
from logsift.sources.positions import from_positions, since
from logsift.sources.tables import distinct_records, read_table, topic_records

DEFAULT_GROUP = "syslog-ingest"
DEFAULT_START = dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc)


def _entries(records: DataFrame) -> DataFrame:
    recs = distinct_records(records.select(*RECORD_ID, "timestamp", "value"))
    return entry_columns(entries_from_lines(parse_records(recs)))


def start_at_timestamp(spark: SparkSession, folder: str, start: dt.datetime = DEFAULT_START) -> DataFrame:
    """Entries of records that arrived at or after ``start``, whatever their event time."""
    return _entries(since(topic_records(wire_records(spark, folder)), start))


def resume_from_committed(spark: SparkSession, folder: str, group: str = DEFAULT_GROUP) -> DataFrame:
    """Entries of records at or after the group's committed position per partition."""
    offsets = read_table(spark, folder, "consumer_offsets").where(F.col("topic") == "syslog")
    positions = committed_positions(offsets, group).select("topic", "partition", F.col("committed").alias("position"))
    return _entries(from_positions(topic_records(wire_records(spark, folder)), positions))
