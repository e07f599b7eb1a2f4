"""Search and field-browser jobs over a data folder's syslog records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsift.jobs.common import distinct_entries, raw_entries
from logsift.plans import fields as FB


def field_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Property keys with number and text counts; mixed keys flagged."""
    return FB.field_catalog(distinct_entries(spark, folder), distinct=False)


def property_value_top(spark: SparkSession, folder: str) -> DataFrame:
    """The five most frequent values of every property key."""
    return FB.property_value_top(distinct_entries(spark, folder), distinct=False)


def numeric_property_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, min, max, sum and mean of every numeric property key."""
    return FB.numeric_property_stats(distinct_entries(spark, folder), distinct=False)


def key_case_clashes(spark: SparkSession, folder: str) -> DataFrame:
    """Property keys that differ only in letter case."""
    return FB.key_case_clashes(distinct_entries(spark, folder), distinct=False)


def flatten_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Firewall properties as typed columns beside the header fields."""
    return FB.flatten_fields(raw_entries(spark, folder, keys=FB.DEFAULT_FLATTEN_KEYS)).distinct()


def filter_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Denied traffic to well-known ports seen by the core firewall."""
    return FB.filter_fields(raw_entries(spark, folder, keys=FB.condition_keys(FB.DEFAULT_CONDITIONS))).distinct()


def search_text(spark: SparkSession, folder: str) -> DataFrame:
    """Entries whose raw line holds the tokens 'denied' and '10.50.0.62'."""
    return FB.search_text(raw_entries(spark, folder, properties=False)).distinct()


def aggregate_by_field(spark: SparkSession, folder: str) -> DataFrame:
    """Port metrics per host and action, top 20 groups."""
    return FB.aggregate_by_field(raw_entries(spark, folder, keys=("action", "dstPort")))


def time_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Entries per event hour and severity."""
    return FB.time_histogram(raw_entries(spark, folder, properties=False))


def latest_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The newest 100 entries by stated time."""
    return FB.latest_entries(raw_entries(spark, folder, properties=False))
