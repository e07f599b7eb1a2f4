"""Publishing lines as transport records.

With a broker, lines go to a Kafka topic with leader acknowledgement, a
100 ms linger and Snappy compression (the producer settings of
:func:`logsift.sources.streams.kafka_write_options`).  Without one, a folder
of Parquet record files is the topic: each Spark partition of the write is
one topic partition, offsets count from the partition's previous end, and
the record timestamp is the write time.  A folder stream reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.schema import RECORD
from logsift.sources.streams import kafka_write_options, published_value

_ROW_BITS = 33


def publish_to_kafka(lines: DataFrame, servers: str, topic: str = "syslog", line_col: str = "line") -> None:
    """Write lines to a Kafka topic: no key, UTF-8 value."""
    out = lines.select(published_value(line_col).alias("value"))
    out.write.format("kafka").options(**kafka_write_options(servers, topic)).save()


def _partition_ends(spark: SparkSession, folder: str, topic: str) -> DataFrame | None:
    try:
        existing = spark.read.schema(RECORD).parquet(folder)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise
    return existing.where(F.col("topic") == topic).groupBy("partition").agg(
        (F.max("offset") + 1).alias("_start")
    )


def publish_to_folder(lines: DataFrame, folder: str, topic: str = "syslog", line_col: str = "line") -> None:
    """Append lines to a folder topic as records (key null, UTF-8 value).

    Partition and offset come from the write itself: the Spark partition
    number and the row's position in it (from ``monotonically_increasing_id``,
    whose low bits count rows within a partition), so no shuffle or global
    ordering is needed.
    """
    spark = lines.sparkSession
    rec = lines.select(
        F.lit(None).cast("binary").alias("key"),
        published_value(line_col).alias("value"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    ends = _partition_ends(spark, folder, topic)
    if ends is not None:
        # One row per topic partition of the folder: small by construction.
        rec = rec.join(F.broadcast(ends), "partition", "left").select(
            "key", "value", "topic", "partition",
            (F.col("offset") + F.coalesce("_start", F.lit(0))).alias("offset"), "timestamp",
        )
    rec.write.mode("append").parquet(folder)


def read_folder_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of a folder topic as a batch."""
    return spark.read.schema(RECORD).parquet(folder)
