"""Jobs over structured firewall events: rendering and round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsift.plans import roundtrip as RT
from logsift.sources.tables import read_lines_table


def traffic_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines_table(spark, folder, "traffic_events")


def render_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct firewall event as a wire-format syslog line."""
    return RT.render_lines(traffic_events(spark, folder))


def roundtrip_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Events whose rendered line does not parse back to their own fields."""
    return RT.roundtrip_mismatches(traffic_events(spark, folder))
