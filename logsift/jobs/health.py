"""Ingest validation jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.jobs.common import parsed_syslog, wire_records
from logsift.plans import health as H
from logsift.schema import RECORD_ID
from logsift.sources.tables import (
    distinct_archive_lines,
    distinct_records,
    read_lines_table,
    read_table,
    topic_records,
)


def _distinct_syslog(spark: SparkSession, folder: str, cols: list[str]) -> DataFrame:
    return distinct_records(topic_records(wire_records(spark, folder)).select(*cols))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined lines per arrival day and reason, with their share of the day."""
    outcomes = parsed_syslog(spark, folder, properties=False).select(*RECORD_ID, "record_ts", "reason")
    return H.reject_summary(outcomes.distinct())


def redelivered_records(spark: SparkSession, folder: str) -> DataFrame:
    """Record identities delivered more than once, over all topics."""
    return H.redelivered_records(wire_records(spark, folder))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing offsets inside each topic partition, over all topics."""
    return H.offset_gaps(wire_records(spark, folder))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Committed position against partition end for each group and partition."""
    return H.consumer_lag(wire_records(spark, folder), read_table(spark, folder, "consumer_offsets"))


def invalid_utf8_records(spark: SparkSession, folder: str) -> DataFrame:
    """Syslog records whose bytes are not valid UTF-8."""
    return H.invalid_utf8_records(topic_records(wire_records(spark, folder))).distinct()


def partition_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Records and bytes per topic partition and arrival hour."""
    sized = wire_records(spark, folder).select(*RECORD_ID, "timestamp", F.octet_length("value").alias("bytes"))
    return H.partition_throughput(distinct_records(sized))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Identical lines delivered at more than one offset."""
    return H.repeated_lines(_distinct_syslog(spark, folder, RECORD_ID + ["timestamp", "value"]))


def backfill_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Lines found both in the relay archive and on the stream."""
    archive = distinct_archive_lines(read_lines_table(spark, folder, "archive_lines"))
    return H.backfill_overlap(archive, _distinct_syslog(spark, folder, RECORD_ID + ["value"]))


def sender_reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines per sender and reason, with a sample line."""
    return H.sender_reject_reasons(parsed_syslog(spark, folder, properties=False))
