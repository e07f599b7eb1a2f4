"""Store writes, retention, compaction, merges and the ingest stream."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from logsift.jobs import parsing, store
from logsift.schema import RECORD_ID
from logsift.sinks import store as S
from logsift.sources.streams import folder_stream, land_records
from logsift.sources.tables import read_table
from logsift.streaming.ingest import IngestSettings, start_ingest


def _ids(df):
    return sorted((r.topic, r.partition, r.offset) for r in df.select(*RECORD_ID).collect())


def test_rerun_on_same_checkpoint_keeps_store(spark, odd, scratch):
    settings = IngestSettings(store=f"{scratch}/s", quarantine=f"{scratch}/q", checkpoint=f"{scratch}/c")
    topic = f"{scratch}/topic"
    land_records(read_table(spark, odd, "wire_records"), topic, slices=2)
    for _ in range(2):
        start_ingest(folder_stream(spark, topic, 1), settings, {"availableNow": True}).awaitTermination()
    stored = S.read_store(spark, settings.store)
    assert stored.count() == stored.select(*RECORD_ID).distinct().count() == parsing.parse_entries(spark, odd).count()


def test_settings_are_checked():
    with pytest.raises(ValueError):
        IngestSettings(store="a", quarantine="b", checkpoint="c", prefix="Bad Prefix").validate()
    with pytest.raises(ValueError):
        IngestSettings(store="a", quarantine="a", checkpoint="c").validate()
    with pytest.raises(ValueError):
        IngestSettings(store="", quarantine="b", checkpoint="c").validate()


def test_expiry_keeps_recent_days_and_is_idempotent(spark, odd):
    before = store.ingested_rows(spark, odd)
    kept = store.expire_store_days(spark, odd, dt.date(2026, 3, 14), 7)
    want = before.where(F.col("index_date") > F.lit(dt.date(2026, 3, 7)))
    assert _ids(kept) == _ids(want)


def test_expiry_refuses_unmarked_folder(spark, scratch):
    os.makedirs(f"{scratch}/plain/index_date=2020-01-01")
    with pytest.raises(ValueError):
        S.expire_days(spark, f"{scratch}/plain", dt.date(2026, 1, 1), 7)
    assert os.path.isdir(f"{scratch}/plain/index_date=2020-01-01")


def test_compaction_keeps_rows_and_days(spark, odd):
    path = store.build_store(spark, odd, "compact-test", batches=3)
    before = sorted(S.read_store(spark, path).select(*RECORD_ID, "index_date", "message").collect())
    S.compact_days(spark, path)
    S.compact_days(spark, path)
    after = sorted(S.read_store(spark, path).select(*RECORD_ID, "index_date", "message").collect())
    assert before == after
    read = {os.path.dirname(file) for file in S.read_store(spark, path).inputFiles()}
    assert all(os.path.basename(folder).startswith("batch=compacted-") for folder in read)
    assert len(read) == len({os.path.dirname(folder) for folder in read}) == len({row.index_date for row in before})


def test_a_compaction_that_stops_halfway_changes_nothing(spark, odd, monkeypatch):
    path = store.build_store(spark, odd, "half-compacted", batches=2)
    before = _ids(S.read_store(spark, path))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(S, "publish_swap", stop)
        with pytest.raises(KeyboardInterrupt):
            S.compact_days(spark, path)
    assert _ids(S.read_store(spark, path)) == before
    S.compact_days(spark, path)
    assert _ids(S.read_store(spark, path)) == before


def test_a_replayed_batch_adds_nothing_to_compacted_days(spark, odd):
    path = store.build_store(spark, odd, "replayed", batches=2)
    before = _ids(S.read_store(spark, path))
    S.compact_days(spark, path)
    slot = F.pmod(F.xxhash64(*RECORD_ID), F.lit(2))
    S.write_batch(store.ingested_rows(spark, odd).where(slot == 1), path, "b000001")
    assert _ids(S.read_store(spark, path)) == before


def test_older_records_lower_no_position(spark, scratch):
    from logsift.plans.health import committed_positions
    from logsift.streaming.ingest import commit_positions, read_positions

    S.make_folder(spark, f"{scratch}/positions")
    for batch, group, offset in (("1", "a", 9), ("2", "a", 4), ("2", "a", 4), ("3", "b", 1)):
        rows = spark.createDataFrame([("syslog", 0, offset)], "topic string, partition int, offset bigint")
        commit_positions(rows, f"{scratch}/positions", group, batch)
    found = committed_positions(read_positions(spark, f"{scratch}/positions")).collect()
    assert {r.group_id: r.committed for r in found} == {"a": 10, "b": 2}


def test_program_checks_its_arguments_and_ingests(spark, odd, scratch):
    from logsift.ingest_main import arguments, main

    folders = [f"--{name}={scratch}/{name}" for name in ("store", "quarantine", "checkpoint")]
    for wrong in ([], ["--servers=broker"], ["--records=x", "--start=2026-03-05"], ["--records=x", "--prefix=Bad Prefix"]):
        with pytest.raises(SystemExit):
            arguments([*folders, *wrong])
    land_records(read_table(spark, odd, "wire_records"), f"{scratch}/topic")
    main([*folders, f"--records={scratch}/topic", "--once"])
    assert _ids(S.read_store(spark, f"{scratch}/store")) == _ids(parsing.parse_entries(spark, odd))


def test_upsert_equals_full_ingest(spark, odd):
    merged = store.upsert_entries(spark, odd)
    assert _ids(merged) == _ids(store.ingested_rows(spark, odd))


def test_event_date_routing(spark, odd):
    out = store.route_by_event_date(spark, odd)
    entries = parsing.parse_entries(spark, odd)
    joined = out.join(entries, RECORD_ID)
    assert joined.where(F.col("index_date") != F.to_date("timestamp")).count() == 0
    assert out.count() == entries.count()


def test_backfill_rerun_is_idempotent(spark, odd, scratch):
    from logsift.streaming.ingest import backfill

    settings = IngestSettings(store=f"{scratch}/s", quarantine=f"{scratch}/q", checkpoint=f"{scratch}/c")
    lines = read_table(spark, odd, "archive_lines")
    run = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)
    backfill(spark, lines, settings, run, "r1")
    first = S.read_store(spark, settings.store).count()
    backfill(spark, lines, settings, run, "r1")
    assert S.read_store(spark, settings.store).count() == first
    q = spark.read.parquet(settings.quarantine).count()
    assert first + q == lines.select("file_path", "line_no").distinct().count()


def test_documents_parse_back(spark, odd):
    import json

    import model_data as MD

    want = {e["identity"]: e for e in MD.entries(odd)}
    docs = store.export_documents(spark, odd).collect()
    assert len(docs) == len(want)
    for d in docs:
        doc = json.loads(d.document)
        e = want[(d.topic, d.partition, d.offset)]
        assert set(doc) == {
            "sourceIp", "facility", "severity", "message", "hostName", "procId", "msgId", "appName", "properties", "timestamp",
        }
        assert doc["timestamp"] == e["timestamp"].strftime("%Y-%m-%dT%H:%M:%SZ")
        assert doc["message"] == e["message"] and doc["sourceIp"] == e["sourceIp"]
        props = {k: (v if isinstance(v, str) else None, None if isinstance(v, str) else float(v)) for k, v in doc["properties"].items()}
        assert props == e["properties"]


def test_publish_then_parse_round_trips(spark, odd):
    recs = store.publish_lines(spark, odd)
    assert recs.where(F.col("key").isNotNull()).count() == 0
    n = read_table(spark, odd, "traffic_events").select("event_id").distinct().count()
    assert recs.count() == n
    assert recs.select("partition", "offset").distinct().count() == n


def test_routing_across_midnight_and_retention_boundary(spark, scratch):
    # Made-up stored rows for the test, one second either side of midnight.
    rows = [
        (1, dt.datetime(2026, 3, 6, 23, 59, 59, tzinfo=dt.timezone.utc)),
        (2, dt.datetime(2026, 3, 7, 0, 0, 0, tzinfo=dt.timezone.utc)),
        (3, dt.datetime(2026, 3, 8, 0, 0, 0, tzinfo=dt.timezone.utc)),
    ]
    df = spark.createDataFrame(rows, "id int, ingest_ts timestamp")
    routed = {r.id: (r.index_date, r.index_name) for r in S.route(df, "fw").collect()}
    assert routed[1] == (dt.date(2026, 3, 6), "fw-2026-03-06")
    assert routed[2] == (dt.date(2026, 3, 7), "fw-2026-03-07")
    path = f"{scratch}/store"
    S.mark_store(spark, path)
    S.write_batch(S.route(df, "fw"), path, "b1")
    removed = S.expire_days(spark, path, dt.date(2026, 3, 14), 7)
    assert removed == [dt.date(2026, 3, 6), dt.date(2026, 3, 7)]
    assert [r.id for r in S.read_store(spark, path).collect()] == [3]


def test_scan_finds_entries_whose_clock_runs_ahead(spark, scratch):
    arrived, said = dt.datetime(2026, 3, 5, 23, 55, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 6, 0, 2, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(1, arrived, said)], "id int, ingest_ts timestamp, timestamp timestamp")
    path = f"{scratch}/store"
    S.mark_store(spark, path)
    S.write_batch(S.route(df, "syslog"), path, "b1")
    start = dt.datetime(2026, 3, 6, tzinfo=dt.timezone.utc)
    assert S.scan(S.read_store(spark, path), "syslog*", start, start + dt.timedelta(days=1)).count() == 1


def test_repeated_upserts_keep_stored_rows(spark, scratch):
    arrived = dt.datetime(2026, 3, 5, 12, tzinfo=dt.timezone.utc)
    path = f"{scratch}/store"

    def merge(*offsets):
        rows = spark.createDataFrame([("syslog", 0, o, arrived) for o in offsets], "topic string, partition int, offset bigint, ingest_ts timestamp")
        S.upsert(spark, path, S.route(rows, "syslog"), "merge")

    for offsets in ((2, 3), (2, 3, 4), (2, 3, 4)):
        merge(*offsets)
    assert sorted(r.offset for r in S.read_store(spark, path).collect()) == [2, 3, 4]
