"""Store jobs over a data folder: backfill, export, routing, retention, merges.

Jobs that need a store build one in a fresh folder under the session's
shared checkpoint folder, using the same parse and routing as the stream.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions import header
from logsift.functions.props import prop_str
from logsift.jobs.common import parsed_syslog, wire_records
from logsift.operators.parse import entries_from_lines, entry_columns, rejects_from_lines
from logsift.operators.recover import recover
from logsift.plans.roundtrip import render_lines
from logsift.schema import ENTRY_FIELDS, RECORD_ID
from logsift.session import new_work_dir
from logsift.sinks import documents as D
from logsift.sinks import store as S
from logsift.sinks.erasure import erase_people
from logsift.sinks.rebuild import read_rebuilt, rebuild, reprocess
from logsift.sinks.records import publish_to_folder, read_folder_records
from logsift.sinks.text_index import index_days, read_index, token_counts
from logsift.sources.tables import read_lines_table, topic_records
from logsift.streaming.ingest import IngestSettings, backfill, prepare

STORE_COLUMNS = RECORD_ID + [
    "record_ts", "sourceIp", "facility", "severity", "properties", "message", "timestamp",
    "hostName", "appName", "procId", "msgId", "ingest_ts", "index_date", "index_name",
]
BACKFILL_RUN_TS = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)
SCAN_START = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
SCAN_END = dt.datetime(2026, 3, 6, tzinfo=dt.timezone.utc)
EXPIRE_AS_OF = dt.date(2026, 3, 14)
#: Who stands in for people who ask to be erased, and when they ask.
ERASED_USERS = r"^\p{L}[\p{L}\p{Nd}_]*7\z"
ERASED_AT = dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc)
UPSERT_SPLIT = dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc)


def ingested_rows(spark: SparkSession, folder: str, prefix: str = "syslog") -> DataFrame:
    """The rows the ingest stream stores for a data folder, computed as a batch.

    Same steps as the stream: drop copies, parse, route by arrival day.
    """
    parsed = prepare(wire_records(spark, folder).select(*RECORD_ID, "timestamp", "value"))
    return S.route(entry_columns(entries_from_lines(parsed), ["ingest_ts"]), prefix).select(*STORE_COLUMNS)


def build_store(spark: SparkSession, folder: str, name: str, batches: int = 1) -> str:
    """Write the ingested rows of a folder into a new store, in ``batches`` writes."""
    path = new_work_dir(spark, name) + "/store"
    S.mark_store(spark, path)
    rows = ingested_rows(spark, folder)
    if batches == 1:
        S.write_batch(rows, path, "b000000", gather=False)
    else:
        rows = rows.persist()
        slot = F.pmod(F.xxhash64(*RECORD_ID), F.lit(batches))
        for b in range(batches):
            S.write_batch(rows.where(slot == b), path, f"b{b:06d}")
        rows.unpersist()
    return path


def batch_backfill(spark: SparkSession, folder: str, run_ts: dt.datetime = BACKFILL_RUN_TS) -> DataFrame:
    """Parse archived relay lines into the store layout; rejects quarantined."""
    work = new_work_dir(spark, "backfill")
    settings = IngestSettings(store=f"{work}/store", quarantine=f"{work}/quarantine", checkpoint=f"{work}/checkpoint")
    lines = read_lines_table(spark, folder, "archive_lines")
    backfill(spark, lines, settings, run_ts, batch_name="backfill-" + run_ts.strftime("%Y%m%dT%H%M%S"))
    return S.read_store(spark, settings.store).select(
        "file_path", "line_no", "sourceIp", "facility", "severity", "properties", "message", "timestamp",
        "hostName", "appName", "procId", "msgId", "ingest_ts", "index_date", "index_name",
    )


def export_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored entry as the JSON document the store indexes, written per daily index."""
    path = new_work_dir(spark, "documents")
    D.write_documents(D.documents(ingested_rows(spark, folder)), path)
    return D.read_documents(spark, path)


def storage_footprint(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-line bytes against property counts and payload bytes per daily index."""
    rows = ingested_rows(spark, folder)
    head = header.header_match(F.col("message"))
    payload = header.payload_after(F.col("message"), head)
    return rows.groupBy("index_name").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum(F.octet_length("message")).cast("long").alias("line_bytes"),
        F.sum(F.size("properties")).cast("long").alias("property_count"),
        F.sum(F.octet_length(payload)).cast("long").alias("payload_bytes"),
    )


def route_by_event_date(spark: SparkSession, folder: str, prefix: str = "syslog") -> DataFrame:
    """Store entries by the day they describe; late records keep their event day."""
    parsed = prepare(wire_records(spark, folder).select(*RECORD_ID, "timestamp", "value"), by="event")
    rows = S.route(entry_columns(entries_from_lines(parsed), ["ingest_ts"]), prefix, by="event")
    path = new_work_dir(spark, "by-event") + "/store"
    S.mark_store(spark, path)
    S.write_batch(rows, path, "b000000", gather=False)
    return S.read_store(spark, path).select(
        *RECORD_ID, "index_date", "index_name", F.to_date("record_ts").alias("ingest_date")
    )


def scan_time_range(spark: SparkSession, folder: str) -> DataFrame:
    """Stored entries of indices matching 'syslog*' stated between two times."""
    store = S.read_store(spark, build_store(spark, folder, "scan"))
    return S.scan(store, "syslog*", SCAN_START, SCAN_END).select(
        *RECORD_ID, "timestamp", "index_name", "message"
    )


def expire_store_days(spark: SparkSession, folder: str, as_of: dt.date = EXPIRE_AS_OF, days: int = 7) -> DataFrame:
    """Remove day partitions n days old or more; the store stays readable."""
    path = build_store(spark, folder, "expire")
    S.expire_days(spark, path, as_of, days)
    S.expire_days(spark, path, as_of, days)
    return S.read_store(spark, path).select(*RECORD_ID, "index_date")


def upsert_entries(spark: SparkSession, folder: str, split: dt.datetime = UPSERT_SPLIT) -> DataFrame:
    """Merge an overlapping batch into a store by record identity."""
    rows = ingested_rows(spark, folder).persist(StorageLevel.DISK_ONLY)
    cut = F.lit(split).cast("timestamp")
    path = new_work_dir(spark, "upsert") + "/store"
    S.mark_store(spark, path)
    S.write_batch(rows.where(F.col("record_ts") < cut), path, "base")
    overlap = rows.where(F.col("record_ts") >= cut - F.expr("INTERVAL 1 HOUR"))
    S.upsert(spark, path, overlap, "merge-1")
    rows.unpersist()
    return S.read_store(spark, path).select(*RECORD_ID, "message", "index_date")


def compact_store_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Fold each day's many small files into one; rows and days unchanged."""
    path = build_store(spark, folder, "compact", batches=4)
    S.compact_days(spark, path)
    return S.read_store(spark, path).select(*RECORD_ID, "index_date", "message")


def publish_lines(spark: SparkSession, folder: str, topic: str = "syslog") -> DataFrame:
    """Publish rendered firewall lines as transport records and read them back."""
    lines = render_lines(read_lines_table(spark, folder, "traffic_events"))
    target = new_work_dir(spark, "publish") + "/topic"
    publish_to_folder(lines, target, topic)
    return read_folder_records(spark, target)


def rebuild_store(spark: SparkSession, folder: str) -> DataFrame:
    """The store rebuilt from the relay archive and the topic, each line counted once."""
    work = new_work_dir(spark, "rebuild")
    rebuild(read_lines_table(spark, folder, "archive_lines"), topic_records(wire_records(spark, folder)), f"{work}/store", f"{work}/quarantine")
    return read_rebuilt(spark, f"{work}/store")


def reprocess_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined lines that are valid syslog in another form, as added to the store."""
    work = new_work_dir(spark, "reprocess")
    rejects = rejects_from_lines(parsed_syslog(spark, folder, properties=False)).select(*RECORD_ID, "record_ts", "value", "reason").distinct()
    S.write_quarantine(rejects, f"{work}/quarantine", "b000000")
    kept = spark.read.schema(rejects.schema).parquet(f"{work}/quarantine")
    reprocess(kept, build_store(spark, folder, "reprocess-store"), f"{work}/rest")
    return recover(kept).select(*RECORD_ID, "format", *ENTRY_FIELDS)


def text_index(spark: SparkSession, folder: str) -> DataFrame:
    """How many entries of each day hold each token, from a saved full-text index of the store."""
    index = new_work_dir(spark, "text-index")
    index_days(S.read_store(spark, build_store(spark, folder, "indexed")), index)
    return token_counts(read_index(spark, index))


def erase_subjects(spark: SparkSession, folder: str, users: str = ERASED_USERS, asked: dt.datetime = ERASED_AT) -> DataFrame:
    """Records changed by erasing the users whose names match a pattern from store and quarantine."""
    store = build_store(spark, folder, "erase")
    work = new_work_dir(spark, "erase-rejects")
    rejects = rejects_from_lines(parsed_syslog(spark, folder, properties=False)).select(*RECORD_ID, "record_ts", "value", "reason").distinct()
    S.write_quarantine(rejects, f"{work}/quarantine", "b000000")
    names = S.read_store(spark, store).select(prop_str("user").alias("name")).where(F.col("name").rlike(users)).distinct()
    requests = names.withColumn("requested_at", F.lit(asked).cast("timestamp"))
    return erase_people(requests, store, f"{work}/quarantine", f"{work}/report")
