"""The continuous ingest job: topic to parsed, quarantined, daily-routed store.

    records --drop redelivered copies--> parse --> entries --route--> store
                                              \\--> rejects ----------> quarantine

No watermark drops rows: a late record is stored like any other, in the day
it arrived.  Redelivered copies are dropped by record identity; the checkpointed
state holds ranges of offsets and so stays small.  Each micro-batch writes its own (day, batch)
partitions with dynamic overwrite, naming the batch after the checkpoint and
the batch id, so a replayed batch replaces its files and a restart on the
same checkpoint continues without loss or duplicates.
"""

from __future__ import annotations

import hashlib
import time
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import StreamingQueryException

from logsift.functions import header
from logsift.operators.parse import entries_from_lines, entry_columns, parse_records, rejects_from_lines
from logsift.schema import RECORD_ID
from logsift.sinks.store import check_prefix, latest_batch, make_folder, mark_store, route, write_batch, write_quarantine
from logsift.streaming.seen import first_deliveries


POSITIONS = "topic string, partition int, committed_offset bigint, committed_at timestamp, group_id string, batch string"


@dataclass(frozen=True)
class IngestSettings:
    """Where the ingest job reads, writes and checkpoints."""

    store: str
    quarantine: str
    checkpoint: str
    prefix: str = "syslog"
    topic: str = "syslog"
    positions: str | None = None
    group: str = "syslog-ingest"

    def validate(self) -> "IngestSettings":
        for name in ("store", "quarantine", "checkpoint"):
            if not getattr(self, name):
                raise ValueError(f"{name} path is required")
        if len({self.store, self.quarantine, self.checkpoint}) < 3:
            raise ValueError("store, quarantine and checkpoint must be different paths")
        if not self.topic or not self.group:
            raise ValueError("topic and group need a name")
        check_prefix(self.prefix)
        return self


def run_name(checkpoint: str) -> str:
    """A stable name for one checkpoint: batch ids restart with a new checkpoint."""
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:10]


def prepare(records: DataFrame, topic: str | None = "syslog", by: str = "ingest") -> DataFrame:
    """Records of the topic, copies dropped, parsed; ``ingest_ts`` is the arrival time.

    The arrival time is set here, in the streaming plan, so a replayed
    batch routes every row to the same day again.  On a stream, a copy is dropped
    however late it comes; in batch, copies are identical rows, and the rows of a
    day come out together: days of arrival, or with ``by='event'`` those stated in the lines.
    """
    recs = records if topic is None else records.where(F.col("topic") == topic)
    if recs.isStreaming:
        recs = first_deliveries(recs.select(*RECORD_ID, "timestamp", "value"))
    else:
        if by == "event":
            recs = recs.withColumn("_day", header.day_text(F.col("value").cast("string")))
        recs = recs.repartitionByRange("_day" if by == "event" else "timestamp", *RECORD_ID).distinct()  # copies are in one part, so one shuffle does both
    return parse_records(recs).withColumn("ingest_ts", F.col("record_ts"))


def write_parsed(batch: DataFrame, settings: IngestSettings, batch_name: str) -> None:
    """Write one parsed batch: entries to the store, rejects to the quarantine."""
    batch.persist()
    try:
        entries = route(entry_columns(entries_from_lines(batch), ["ingest_ts"]), settings.prefix)
        write_batch(entries, settings.store, batch_name)
        rejects = rejects_from_lines(batch).select(*RECORD_ID, "value", "reason")
        write_quarantine(rejects, settings.quarantine, batch_name)
        if settings.positions:
            commit_positions(batch, settings.positions, settings.group, batch_name)
    finally:
        batch.unpersist()


def read_positions(spark: SparkSession, path: str) -> DataFrame:
    """All commits below ``path``, one row per group, topic partition and written batch."""
    return spark.read.schema(POSITIONS).parquet(path)


def commit_positions(batch: DataFrame, path: str, group: str, batch_name: str) -> None:
    """Record the group's next offset to read per topic partition after a written batch.

    Every commit repeats the positions before it, so only the last one is read.
    A batch of older records doesn't lower a position that was committed before.
    """
    nxt = batch.select("topic", "partition", (F.col("offset") + 1).alias("committed_offset"))
    folder = f"{path}/group_id={quote(group, safe='')}"
    if last := latest_batch(batch.sparkSession, folder, batch_name):
        earlier = batch.sparkSession.read.schema("topic string, partition int, committed_offset bigint").parquet(last)
        nxt = nxt.unionByName(earlier)
    out = nxt.groupBy("topic", "partition").agg(F.max("committed_offset").alias("committed_offset"), F.current_timestamp().alias("committed_at"))
    # Only the few finished rows come together in one task, not the grouping itself.
    out.repartition(1).write.mode("overwrite").parquet(f"{folder}/batch={batch_name}")


def start_ingest(
    records: DataFrame,
    settings: IngestSettings,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the ingest query on a streaming frame of records."""
    settings.validate()
    spark = records.sparkSession
    mark_store(spark, settings.store)
    if settings.positions:
        make_folder(spark, settings.positions)
    run = run_name(settings.checkpoint)
    parsed = prepare(records, settings.topic)

    def each(batch: DataFrame, batch_id: int) -> None:
        write_parsed(batch, settings, f"{run}-{batch_id:06d}")

    writer = parsed.writeStream.foreachBatch(each).option("checkpointLocation", settings.checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "30 seconds"}))
    return writer.start()


def run_with_retries(start, restarts: int = 3, delay_seconds: float = 10.0) -> None:
    """Run a streaming query to its end, restarting it on failure.

    ``start`` starts the query (on its checkpoint); a failed run is restarted
    after ``delay_seconds``, at most ``restarts`` times.
    """
    for left in range(restarts, -1, -1):
        query = start()
        try:
            query.awaitTermination()
            return
        except StreamingQueryException:
            if not left:
                raise
            time.sleep(delay_seconds)


def backfill(
    spark: SparkSession,
    lines: DataFrame,
    settings: IngestSettings,
    ingest_ts,
    batch_name: str,
) -> None:
    """Parse a bounded backlog of archived lines into the same store layout.

    ``lines`` has ``file_path``, ``line_no`` and ``value`` (text).  Copies of
    a (file_path, line_no) count once.  Rerunning with the same
    ``batch_name`` overwrites the partitions it wrote, so a rerun over the
    same files leaves the same store.
    """
    from logsift.operators.parse import classify_lines
    from logsift.schema import ARCHIVE_ID, ENTRY_FIELDS

    settings.validate()
    mark_store(spark, settings.store)
    distinct = lines.select(*ARCHIVE_ID, F.col("value").alias("line")).distinct()
    parsed = classify_lines(distinct, line="line").withColumn(
        "ingest_ts", F.lit(ingest_ts).cast("timestamp")
    )
    parsed.persist()
    try:
        entries = entries_from_lines(parsed).select(*ARCHIVE_ID, *ENTRY_FIELDS, "ingest_ts")
        write_batch(route(entries, settings.prefix), settings.store, batch_name)
        rejects = rejects_from_lines(parsed).select(*ARCHIVE_ID, "value", "reason")
        write_quarantine(rejects, settings.quarantine, batch_name)
    finally:
        parsed.unpersist()
