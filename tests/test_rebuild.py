"""Stores rebuilt and rejects recovered, against plain Python."""

from __future__ import annotations

import datetime as dt

import line_model as LM
import model_data as MD
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logsift.jobs import store
from logsift.operators.recover import recover

ARRIVAL = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)


def utc(*parts: int) -> dt.datetime:
    return dt.datetime(*parts, tzinfo=dt.timezone.utc)


def test_each_line_is_rebuilt_once(spark, odd):
    topic = MD.parsed(odd)
    said = set()
    for _, _, line, _, _ in topic:
        if line is not None:
            said.add(line[:-2] if line.endswith("\r\n") else line[:-1] if line.endswith("\n") else line)
    want = {(None, None, *i): ts.date() for i, ts, _, reason, _ in topic if reason is None}
    for row in pq.read_table(f"{odd}/archive_lines.parquet").to_pylist():
        if row["value"].removesuffix("\r") not in said and LM.parse(row["value"])[0] is None:
            want[row["file_path"], row["line_no"], None, None, None] = dt.date.fromisoformat(row["file_path"].split("/")[-2])
    got = store.rebuild_store(spark, odd).collect()
    assert len(got) == len(want)
    assert {(r.file_path, r.line_no, r.topic, r.partition, r.offset): r.index_date for r in got} == want
    assert all(r.index_name == f"syslog-{r.index_date}" for r in got)


#: Made-up lines with format, time, sender, host, app, process id, message id and properties; None where a line stays rejected.
LINES = {
    "<34>1 2026-01-01T10:00:00.5+02:00 mx.example.org su - ID47 - a=1": ("rfc5424", utc(2026, 1, 1, 8, 0, 0, 500000), None, "mx.example.org", "su", "-", "ID47", {"a": 1}),
    'fe80::1|<165>1 - - - - - [x@1 k="v\\"\\]" n="2"][y@1] t=3': ("rfc5424", None, "fe80::1", "-", "-", "-", "-", {"n": "2", "t": 3}),
    "<0>1 2026-01-01T00:00:00-23:59 h a p m -": ("rfc5424", utc(2026, 1, 1, 23, 59), None, "h", "a", "p", "m", {}),
    "10.0.0.9|<13>Dec 31 23:59:58 host sshd[42]: a=1 a=2\n": ("rfc3164", utc(2025, 12, 31, 23, 59, 58), "10.0.0.9", "host", "sshd", "42", "-", {"a": 2}),
    "<13>Jan  5 00:00:00 host cron: ": ("rfc3164", utc(2026, 1, 5), None, "host", "cron", "-", "-", {}),
    "<13>Feb 29 00:00:00 host cron: x": ("rfc3164", utc(2024, 2, 29), None, "host", "cron", "-", "-", {}),
    "<13>Jan 5 00:00:00 host cron: x": None, "<13>Feb 30 00:00:00 host cron: x": None, "<13>Jan  5 24:00:00 host cron: x": None,
    "<192>1 2026-01-01T00:00:00Z h a p m -": None, "<34>1 2026-02-30T00:00:00Z h a p m -": None, "<34>1 2026-01-01T00:00:60Z h a p m -": None,
    "<34>1 2026-01-01T00:00:00Z h a p m -x": None, "<34>1 2026-01-01T00:00:00Z h a p m": None, '<34>1 - h a p m [x k="a]"] y': None,
    '<34>1 - h a p m [x k="1"][x k="2"]': None, " <34>1 - h a p m - x": None, "a b|<34>1 - h a p m - x": None, "|<34>1 - h a p m - x": None, "": None,
    "<34>1 - h a p m -\n": None, "<34>2 - h a p m -": None, '<34>1 - h a p m [x k="' + "\\\\y" * 20_000 + '"] z=1': ("rfc5424", None, None, "h", "a", "p", "m", {"z": 1}),
}


@pytest.fixture(scope="module")
def rejects(spark):
    rows = [("syslog", 0, k, ARRIVAL, line, "no_header") for k, line in enumerate(LINES)] + [("syslog", 0, 99, ARRIVAL, None, "empty")]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, record_ts timestamp, value string, reason string")


def test_other_forms_are_recovered(rejects):
    got = {r.message: r for r in recover(rejects).collect()}
    for line, want in LINES.items():
        assert (line in got) == (want is not None), line[:80]
        if want:
            r = got[line]
            time = r.timestamp and r.timestamp.astimezone(dt.timezone.utc)
            properties = {k: v["str"] if v["num"] is None else v["num"] for k, v in r.properties.items()}
            assert (r.format, time, r.sourceIp, r.hostName, r.appName, r.procId, r.msgId, properties) == want


def test_given_rejects_are_recovered(spark, odd):
    got = store.reprocess_quarantine(spark, odd)
    counts = {r.format: r.n for r in got.groupBy("format").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(counts) == {"rfc5424", "rfc3164"}
