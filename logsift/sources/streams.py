"""Streaming sources of transport records: a message topic or a record folder.

With a broker, records come from Spark's Kafka source.  Without one, a
folder of Parquet files with the same columns stands in for the topic: new
files are new records.  Both give the columns of :data:`logsift.schema.RECORD`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.schema import RECORD

DEFAULT_TOPIC = "syslog"
#: Files read in one batch at most, in bytes: what a task holds grows with its batch, not with the backlog.
BATCH_BYTES = 256 * 1024 * 1024


def kafka_read_options(
    servers: str,
    topic: str = DEFAULT_TOPIC,
    start: dt.datetime | None = None,
    group_prefix: str | None = None,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Options for ``readStream.format('kafka')``.

    ``start`` skips the backlog: reading begins at the first record whose
    record timestamp is at or after it, in every partition.
    """
    if not servers:
        raise ValueError("a broker list is required")
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic}
    if start is not None:
        millis = int(start.replace(tzinfo=start.tzinfo or dt.timezone.utc).timestamp() * 1000)
        opts["startingTimestamp"] = str(millis)
        opts["startingOffsetsByTimestampStrategy"] = "latest"
    if group_prefix:
        opts["groupIdPrefix"] = group_prefix
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def kafka_write_options(servers: str, topic: str = DEFAULT_TOPIC) -> dict[str, str]:
    """Producer options: leader acknowledgement, 100 ms linger, Snappy."""
    if not servers:
        raise ValueError("a broker list is required")
    return {
        "kafka.bootstrap.servers": servers,
        "topic": topic,
        "kafka.acks": "1",
        "kafka.linger.ms": "100",
        "kafka.compression.type": "snappy",
    }


def kafka_stream(spark: SparkSession, **options) -> DataFrame:
    """Records from a Kafka topic (needs the Kafka connector on the classpath)."""
    df = spark.readStream.format("kafka").options(**kafka_read_options(**options)).load()
    return df.select("key", "value", "topic", "partition", "offset", "timestamp")


def batch_size(spark: SparkSession, folder: str, batches: int = 1) -> int:
    """Bytes per batch that deal a folder's files to about ``batches`` batches, or to more if those got too large."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    length = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path).getLength()
    return max(1, min(BATCH_BYTES, -(-length // batches)))


def folder_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Records from a folder of Parquet record files, new files as they arrive.

    A batch takes at most so many files, or files of about so many bytes; name one of the two.
    """
    reader = spark.readStream.schema(RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(folder)


def arrived_between(records: DataFrame, start: int | None, end: int | None) -> DataFrame:
    """Records that arrived in [start, end), in microseconds since 1970; None leaves a side open.

    The bounds are plain times, so a scan skips the parts of files that lie outside.
    """
    if start is not None:
        records = records.where(F.col("timestamp") >= F.timestamp_micros(F.lit(start)))
    if end is not None:
        records = records.where(F.col("timestamp") < F.timestamp_micros(F.lit(end)))
    return records


def land_records(records: DataFrame, folder: str, slices: int = 1, append: bool = False) -> None:
    """Lay records out in a folder, every row kept as it is (copies included).

    With ``slices`` > 1 the arrival-time range is cut at approximate
    quantiles and each slice is written after the previous one, so a folder
    stream meets them as successive deliveries.  Each slice is written by
    as many tasks as the input has partitions; nothing is gathered into one
    task.  ``append`` adds files to a folder a stream already reads.
    """
    out = records.select(*[f.name for f in RECORD.fields])
    mode = "append" if append else "errorifexists"
    if slices <= 1:
        out.write.mode(mode).parquet(folder)
        return
    cuts = out.select(F.unix_micros("timestamp").alias("t")).approxQuantile("t", [i / slices for i in range(1, slices)], 0.001)
    bounds = [None, *map(int, cuts), None]
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        arrived_between(out, lo, hi).write.mode(mode if i == 0 else "append").parquet(folder)


def record_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The records of a folder read once as a batch (the bounded backlog)."""
    return spark.read.schema(RECORD).parquet(folder)


def published_value(line_col: str = "line"):
    """The UTF-8 bytes of a line as a record value."""
    return F.encode(F.col(line_col), "UTF-8")
