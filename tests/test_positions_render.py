"""Read positions, port scans and line rendering against brute force."""

from __future__ import annotations

import collections
import datetime as dt

import pyarrow.parquet as pq

import line_model as LM
import model_data as MD
from logsift.jobs import events, positions, traffic

UTC = dt.timezone.utc


def _ids(df):
    return {(r.topic, r.partition, r.offset) for r in df.select("topic", "partition", "offset").collect()}


def test_start_at_timestamp(spark, odd):
    start = dt.datetime(2026, 3, 8, tzinfo=UTC)
    want = {e["identity"] for e in MD.entries(odd) if e["record_ts"] >= start}
    assert _ids(positions.start_at_timestamp(spark, odd, start)) == want


def test_resume_from_committed(spark, odd):
    commits = pq.read_table(f"{odd}/consumer_offsets.parquet").to_pylist()
    best = {}
    for c in commits:
        if c["group_id"] != "syslog-ingest" or c["topic"] != "syslog":
            continue
        k = (c["topic"], c["partition"])
        cand = (c["committed_at"], c["committed_offset"])
        if k not in best or cand > best[k]:
            best[k] = cand
    want = {
        e["identity"]
        for e in MD.entries(odd)
        if e["identity"][:2] not in best or e["identity"][2] >= best[e["identity"][:2]][1]
    }
    assert _ids(positions.resume_from_committed(spark, odd)) == want


def test_port_scan_sources(spark, odd):
    per = collections.defaultdict(list)
    for e in MD.entries(odd):
        src = MD.prop_str(e, "srcip")
        if MD.prop_str(e, "action") == "Denied" and src is not None:
            epoch = int(e["timestamp"].timestamp())
            start = dt.datetime.fromtimestamp(epoch - epoch % 600, UTC).replace(tzinfo=None)
            per[(start, src)].append(MD.prop_num(e, "dstPort"))
    want = {}
    for k, ports in per.items():
        distinct = {p for p in ports if p is not None}
        if len(distinct) >= 20:
            want[k] = (len(distinct), len(ports), min(distinct), max(distinct))
    got = {
        (r.window_start, r.srcip): (r.ports, r.requests, r.first_port, r.last_port)
        for r in traffic.port_scan_sources(spark, odd).collect()
    }
    assert got == want


def test_render_lines_follow_the_layout(spark, odd):
    rows = pq.read_table(f"{odd}/traffic_events.parquet").to_pylist()
    by_id = {r["event_id"]: r for r in rows}
    got = {r.event_id: r.line for r in events.render_lines(spark, odd).collect()}
    assert set(got) == set(by_id)
    order = [("eventtime", "eventtime", False), ("logid", "logid", True), ("type", "type", True),
             ("subtype", "subtype", True), ("level", "level", True), ("srcip", "srcip", False),
             ("srcport", "srcport", False), ("dstIp", "dstip", False), ("dstPort", "dstport", False),
             ("action", "action", True)]
    for i, e in by_id.items():
        ts = e["event_ts"].astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        pri = e["facility_code"] * 8 + e["severity_code"]
        head = (f"{e['sender_ip']}|<{pri}>1 {ts} {e['host_name']} {e['app_name'] or '-'} "
                f"{e['proc_id'] or '-'} {e['msg_id'] or '-'} -")
        pairs = [f'{k}="{e[c]}"' if q else f"{k}={e[c]}" for k, c, q in order if e[c] is not None]
        assert got[i] == head + " " + " ".join(pairs)


def test_rendered_clean_events_parse_back(spark, odd):
    got = {r.event_id: r.reason for r in events.roundtrip_mismatches(spark, odd).collect()}
    for r in pq.read_table(f"{odd}/traffic_events.parquet").to_pylist():
        clean = (
            "." not in r["host_name"] and " " not in r["host_name"]
            and r["facility_code"] < 24 and 0 <= r["severity_code"] < 8
            and (r["action"] is None or "/" not in r["action"])
        )
        if clean and LM.HEADER.match(r["sender_ip"] + "|<0>1 2024-01-01T00:00:00Z h a - - -"):
            assert r["event_id"] not in got, r
