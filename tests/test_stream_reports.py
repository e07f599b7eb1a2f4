"""Reports kept on the stream equal the batch reports on closed windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logsift.jobs import common
from logsift.plans import fields
from logsift.sources.streams import kafka_read_options, kafka_write_options
from logsift.sources.tables import read_table


def _checked_range(spark, folder):
    records = read_table(spark, folder, "wire_records")
    lo = records.agg(F.min("timestamp")).first()[0]
    hi = common.distinct_entries(spark, folder, properties=False).agg(F.max("timestamp")).first()[0]
    return lo.date() - dt.timedelta(days=1), hi - dt.timedelta(days=2)


def test_kafka_options():
    start = dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc)
    opts = kafka_read_options("b1:9092,b2:9092", start=start, group_prefix="ingest")
    assert opts["subscribe"] == "syslog"
    assert opts["startingTimestamp"] == str(int(start.timestamp() * 1000))
    assert opts["startingOffsetsByTimestampStrategy"] == "latest"
    w = kafka_write_options("b1:9092", "syslog")
    assert (w["kafka.acks"], w["kafka.linger.ms"], w["kafka.compression.type"]) == ("1", "100", "snappy")


def _line(second: dt.datetime, severity: int = 4) -> bytes:
    """A made-up denied request."""
    return f'10.0.0.1|<{128 + severity}>1 {second:%Y-%m-%dT%H:%M:%SZ} fw app - - - srcip="10.9.9.9" action="Denied"'.encode()
