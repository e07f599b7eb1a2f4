"""People erased from store and quarantine, against plain Python over all lines."""

from __future__ import annotations

import datetime as dt
import re

import model_data as MD
from pyspark.sql import functions as F

from logsift.jobs import store as J
from logsift.sinks import store as S
from logsift.sinks.erasure import erase_people

WORD = re.compile(r"\w+")
AT = dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc)


def test_given_records_equal_plain_python(spark, odd, sf001):
    for folder in (odd, sf001):
        users = {MD.prop_str(entry, "user") for entry in MD.entries(folder)} - {None}
        names = {u for u in users if WORD.fullmatch(u) and u[0].isalpha() and u.endswith("7")}
        expected = {}
        for identity, arrived, line, reason, _ in MD.parsed(folder):
            found = names.intersection(WORD.findall(line or ""))
            if found and arrived.replace(tzinfo=dt.timezone.utc) < AT:
                expected[identity] = (WORD.sub(lambda m: "erased" if m[0] in names else m[0], line), len(found), reason is not None)
        got = J.erase_subjects(spark, folder)
        assert got.columns == ["topic", "partition", "offset", "value", "people", "rejected"]
        assert {tuple(r[:3]): tuple(r[3:]) for r in got.collect()} == expected
    assert expected


def test_only_files_with_names_change_and_nothing_stays_behind(spark, scratch):
    day = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
    # Made-up people and lines.
    lines = [
        ("ann7 met ann77 and émile7", "ann7-pc", {"user": ("ann7", None), "émile7": (None, 1.0), "ann7": ("x", None), "n": (None, 7.0)}, day),
        ("nobody here", "host", {"user": ("bob", None)}, day + dt.timedelta(days=1)),
        ("ann7 came later", "host", {"user": ("ann7", None)}, day + dt.timedelta(days=9)),
        ("ANN7 is someone else", "host", {}, day),
        (None, None, None, None),
    ]
    rows = [("syslog", 0, k, *line) for k, line in enumerate(lines)]
    schema = "topic string, partition int, offset bigint, message string, hostName string, properties map<string, struct<str:string, num:double>>, record_ts timestamp"
    store, rejects = f"{scratch}/store", f"{scratch}/quarantine"
    S.mark_store(spark, store)
    entries = spark.createDataFrame(rows, schema).withColumn("index_date", F.coalesce(F.to_date("record_ts"), F.lit(dt.date(2026, 3, 1))))
    for batch, part in (("007", "offset % 2 = 0"), ("b1", "offset % 2 = 1")):
        S.write_batch(entries.where(part), store, batch)
    S.compact_days(spark, store)
    S.write_quarantine(spark.createDataFrame([("syslog", 1, 0, "émile7|bad", "no_header")], "topic string, partition int, offset bigint, value string, reason string"), rejects, "b0")
    before = set(spark.read.parquet(store).inputFiles())
    requests = spark.createDataFrame([("ann7", AT), ("émile7", AT), ("zoe7", AT)], "name string, requested_at timestamp")

    got = {(r.partition, r.offset): (r.value, r.people, r.rejected) for r in erase_people(requests, store, rejects, f"{scratch}/report").collect()}
    assert got == {(0, 0): ("erased met ann77 and erased", 2, False), (1, 0): ("erased|bad", 1, True)}
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/report").collect()} == {("ann7", 1), ("émile7", 2), ("zoe7", 0)}
    now = {r.offset: r for r in S.read_store(spark, store).collect()}
    assert len(now) == len(rows) and now[2].message == "ann7 came later" and now[4].message is None
    assert now[0].hostName == "erased-pc"
    assert {k: tuple(v) for k, v in now[0].properties.items()} == {"user": ("erased", None), "erased": ("x", None), "n": (None, 7.0)}
    assert S.read_quarantine(spark, rejects).first().value == "erased|bad"
    files = set(spark.read.parquet(store).inputFiles())
    assert {f for f in before ^ files if "index_date=2026-03-01" not in f} == set()
    assert spark.read.parquet(store).where("message LIKE '%ann7 met%'").isEmpty()  # nor in files that compaction replaced

    assert erase_people(requests, store, rejects, f"{scratch}/again").isEmpty()
    assert set(spark.read.parquet(store).inputFiles()) == files


def test_requests_are_read_once(spark, scratch):
    # Made-up people and lines.
    entries = spark.createDataFrame([("syslog", 0, 0, "ann7 was here", AT)], "topic string, partition int, offset bigint, message string, record_ts timestamp")
    S.mark_store(spark, f"{scratch}/store")
    S.write_batch(entries.withColumn("index_date", F.to_date("record_ts")), f"{scratch}/store", "b0")
    rejects = entries.select("topic", "partition", "offset", F.col("message").alias("value"), F.lit("no_header").alias("reason"))
    S.write_quarantine(rejects, f"{scratch}/quarantine", "b0")
    read = spark.sparkContext.accumulator(0)

    def counted(name: str) -> str:
        read.add(1)
        return name

    later = AT + dt.timedelta(days=1)
    requests = spark.createDataFrame([("ann7", later), ("bob7", later)], "name string, requested_at timestamp").withColumn("name", F.udf(counted)("name"))
    assert erase_people(requests, f"{scratch}/store", f"{scratch}/quarantine", f"{scratch}/report").count() == 2
    assert read.value == 2
