"""Traffic report jobs over a data folder's syslog records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsift.jobs.common import denied_entries, raw_entries
from logsift.plans import networks
from logsift.plans import traffic as T


def blocked_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Denied traffic per event day and severity with distinct senders and sources."""
    return T.blocked_requests(denied_entries(spark, folder, T.BLOCKED_KEYS))


def traffic_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Sources with at least 20 denied requests in a 5-minute window."""
    return T.traffic_bursts(denied_entries(spark, folder, T.BURST_KEYS))


def top_talkers(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day, the ten busiest firewall source addresses."""
    return T.top_talkers(raw_entries(spark, folder, keys=T.TALKER_KEYS))


def denied_by_port(spark: SparkSession, folder: str) -> DataFrame:
    """Denied traffic per destination port."""
    return T.denied_by_port(denied_entries(spark, folder, T.PORT_KEYS))


def port_scan_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Sources touching 20 or more distinct ports in a 10-minute window."""
    return T.port_scan_sources(denied_entries(spark, folder, T.SCAN_KEYS))


def source_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Activity sessions per source address, split by 5-minute gaps."""
    return T.source_sessions(raw_entries(spark, folder, keys=T.SESSION_KEYS))


def sliding_request_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Peak requests per source in any 10-minute window sliding by a minute."""
    return T.sliding_request_rates(raw_entries(spark, folder, keys=T.RATE_KEYS))


def hourly_denied_by_app(spark: SparkSession, folder: str) -> DataFrame:
    """Denied traffic per event hour and reporting app."""
    return T.hourly_denied_by_app(denied_entries(spark, folder, T.APP_KEYS))


def heavy_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Networks of any size that at least 1% of a day's denied requests come from."""
    return networks.heavy_networks(raw_entries(spark, folder, keys=networks.NETWORK_KEYS))
