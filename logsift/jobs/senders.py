"""Sender, fleet and approximate-summary jobs over a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from logsift.jobs.common import parsed_syslog, raw_entries
from logsift.operators.parse import entries_from_lines, parse_records
from logsift.plans import approx as A
from logsift.plans import senders as S
from logsift.plans import summaries
from logsift.plans.shifts import volume_shifts
from logsift.session import new_work_dir
from logsift.sources.tables import read_lines_table, topic_records

SILENCE_AS_OF = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)


def severity_facility_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Entries, senders and apps per facility and severity."""
    return S.severity_facility_matrix(raw_entries(spark, folder, properties=False))


def sender_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, severe entries, hosts, first and last arrival and rejects per sender."""
    return S.sender_activity(parsed_syslog(spark, folder, properties=False))


def silent_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Senders quiet for six hours before 2026-03-15T00:00Z."""
    return S.silent_senders(raw_entries(spark, folder, properties=False), SILENCE_AS_OF)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Entries arriving on a later day than their event."""
    return S.late_arrivals(raw_entries(spark, folder, properties=False))


def sender_clock_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival minus stated time per sender."""
    return S.sender_clock_skew(raw_entries(spark, folder, properties=False))


def latest_per_sender(spark: SparkSession, folder: str) -> DataFrame:
    """Each sender's most recent entry."""
    return S.latest_per_sender(raw_entries(spark, folder, properties=False))


def approx_distinct_sources_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct source addresses per event day."""
    return A.approx_distinct_sources_daily(raw_entries(spark, folder, keys=A.SOURCE_KEYS))


def approx_arrival_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate arrival-lag quantiles per arrival day."""
    return A.approx_arrival_lag_quantiles(raw_entries(spark, folder, properties=False))


def approx_heavy_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Destinations with at least 1% of a day's firewall requests."""
    return A.heavy_destinations(raw_entries(spark, folder, keys=A.DESTINATION_KEYS))


def rolling_summaries(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Distinct sources and arrival lag per application over any run of days, from saved daily summaries."""
    path = new_work_dir(spark, "summaries")
    summaries.save_summaries(summaries.daily_summaries(raw_entries(spark, folder, keys=A.SOURCE_KEYS)), path)
    return summaries.over_days(summaries.read_summaries(spark, path), days)


def sender_volume_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """When applications' senders began to send lastingly more or less."""
    records = topic_records(read_lines_table(spark, folder, "app_records"), "apps")
    return volume_shifts(entries_from_lines(parse_records(records, properties=False)))
