"""Batch sources: transport records, archived relay lines and catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.session import use_utc

DEFAULT_TOPIC = "syslog"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``; the session is set to UTC."""
    use_utc(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer tasks than the cluster has cores.

    A small file with a single row group is read by one task, which would
    then parse every line alone.  Large inputs already split into many
    tasks and pass through untouched, so this never adds a shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_lines_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of raw lines or records, spread over the cluster's cores."""
    return spread(read_table(spark, folder, name))


def topic_records(records: DataFrame, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """Records of one topic (all topics when ``topic`` is None); pushed to the scan."""
    return records if topic is None else records.where(F.col("topic") == topic)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record identity (topic, partition, offset).

    Redelivered copies of a record are identical rows, so a hash distinct
    over the whole row removes them; unlike keeping the first of each
    identity it needs no sort.  Identities are unique apart from the copies,
    so no key is hot.
    """
    return records.distinct()


def distinct_archive_lines(lines: DataFrame) -> DataFrame:
    """One row per archived line identity (file_path, line_no); copies are identical rows."""
    return lines.distinct()
