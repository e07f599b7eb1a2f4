"""Shared inputs of the jobs: tables of a data folder, parsed once per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.props import DENIED_TEXT
from logsift.operators.parse import entries_from_lines, entry_columns, parse_records, rejects_from_lines
from logsift.schema import RECORD_ID
from logsift.sources.tables import distinct_records, read_lines_table, topic_records


def wire_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines_table(spark, folder, "wire_records")


def parsed_syslog(
    spark: SparkSession, folder: str, properties: bool = True, payload: bool = False, keys=None
) -> DataFrame:
    """Every syslog-topic record decoded and classified; copies not yet removed.

    ``keys`` limits the property map to the keys a report reads.
    """
    return parse_records(topic_records(wire_records(spark, folder)), properties, payload, keys)


def raw_entries(
    spark: SparkSession, folder: str, properties: bool = True, payload: bool = False, keys=None
) -> DataFrame:
    """Entries of the syslog topic, redelivered copies still present.

    Reports project to their few columns and then drop copies by identity,
    which shuffles far less than deduplicating whole records.
    """
    return entries_from_lines(parsed_syslog(spark, folder, properties, payload, keys))


def denied_entries(spark: SparkSession, folder: str, keys) -> DataFrame:
    """Like :func:`raw_entries`, for reports on denied traffic: lines that can't be denied traffic aren't parsed."""
    records = topic_records(wire_records(spark, folder))
    held = records.where(F.coalesce(F.col("value").cast("string").contains(DENIED_TEXT), F.lit(False)))
    return entries_from_lines(parse_records(held, keys=keys))


def distinct_entries(
    spark: SparkSession, folder: str, properties: bool = True, payload: bool = False, keys=None
) -> DataFrame:
    """One entry per distinct syslog record, in the entry column order.

    For whole-entry outputs the raw records are deduplicated before parsing:
    a raw record is smaller than its parsed form.
    """
    records = topic_records(wire_records(spark, folder)).select(*RECORD_ID, "timestamp", "value")
    entries = entries_from_lines(parse_records(distinct_records(records), properties, payload, keys))
    if properties:
        return entry_columns(entries, ["payload"] if payload else [])
    return entries


def distinct_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """One reject per distinct syslog record that gives no entry; only rejects are shuffled."""
    parsed = parsed_syslog(spark, folder, properties=False)
    return rejects_from_lines(parsed).select(*RECORD_ID, "value", "reason").distinct()
