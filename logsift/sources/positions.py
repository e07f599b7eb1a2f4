"""Where a read starts: at a record time, or at committed positions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def since(records: DataFrame, start: dt.datetime) -> DataFrame:
    """Records whose record (arrival) timestamp is at or after ``start``.

    The event time inside the line plays no part.  On Parquet the filter
    reaches the scan; on a topic use :func:`logsift.sources.streams.kafka_read_options`.
    """
    return records.where(F.col("timestamp") >= F.lit(start).cast("timestamp"))


def from_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after the position of their (topic, partition).

    ``positions`` has columns topic, partition, position.  Partitions without
    a position start at their earliest record; a position past a partition's
    end leaves nothing of it.
    """
    joined = records.join(positions, ["topic", "partition"], "left")
    return joined.where(F.col("position").isNull() | (F.col("offset") >= F.col("position"))).drop("position")
