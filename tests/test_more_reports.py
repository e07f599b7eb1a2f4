"""More reports against brute-force versions over the odd tables."""

from __future__ import annotations

import collections
import datetime as dt

import pyarrow.parquet as pq
import pytest

import model_data as MD
from logsift.jobs import common, fields, health, models, senders, traffic
from logsift.plans import fields as FB

UTC = dt.timezone.utc


def _day(ts):
    return ts.astimezone(UTC).date()


def test_approx_reports_within_bounds(spark, odd):
    per_day = collections.defaultdict(list)
    for e in MD.entries(odd):
        if MD.prop_str(e, "srcip") is not None:
            per_day[_day(e["timestamp"])].append(MD.prop_str(e, "srcip"))
    got = {r.day: (r.entries, r.sources) for r in senders.approx_distinct_sources_daily(spark, odd).collect()}
    assert set(got) == set(per_day)
    for day, srcs in per_day.items():
        assert got[day][0] == len(srcs)
        exact = len(set(srcs))
        assert abs(got[day][1] - exact) <= 0.05 * exact

    lags = collections.defaultdict(list)
    for e in MD.entries(odd):
        lags[_day(e["record_ts"])].append((e["record_ts"] - e["timestamp"]).total_seconds())
    for r in senders.approx_arrival_lag_quantiles(spark, odd).collect():
        values = sorted(lags[r.day])
        n = len(values)
        assert r.n == n
        for q, v in [(0.5, r.p50), (0.95, r.p95), (0.99, r.p99)]:
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1


def test_heavy_destinations(spark, odd):
    per = collections.defaultdict(collections.Counter)
    for e in MD.entries(odd):
        d = MD.prop_str(e, "dstIp")
        if d is not None:
            per[_day(e["timestamp"])][d] += 1
    got = {(r.day, r.dstIp): r.requests for r in senders.approx_heavy_destinations(spark, odd).collect()}
    for day, c in per.items():
        total = sum(c.values())
        for ip, n in c.items():
            if n >= 0.01 * total:
                assert abs(got[(day, ip)] - n) <= 0.001 * total
            if n < 0.009 * total:
                assert (day, ip) not in got


def test_components_match_union_find(spark, odd):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e in MD.entries(odd):
        s, d = MD.prop_str(e, "srcip"), MD.prop_str(e, "dstIp")
        if MD.prop_str(e, "action") == "Denied" and s is not None and d is not None:
            a, b = find(s), find(d)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    want = {}
    for members in groups.values():
        low = min(members, key=lambda m: m.encode("utf-8"))
        for m in members:
            want[m] = (low, len(members))
    got = {r.address: (r.component, r.size) for r in models.host_contact_components(spark, odd).collect()}
    assert got == want


def test_invalid_utf8_counts(spark, odd):
    rows = pq.read_table(f"{odd}/wire_records.parquet").to_pylist()
    want = {}
    for r in rows:
        v = r["value"]
        if r["topic"] != "syslog" or v is None:
            continue
        try:
            v.decode("utf-8")
        except UnicodeDecodeError:
            bad, pos = 0, 0
            while True:
                try:
                    v[pos:].decode("utf-8")
                    break
                except UnicodeDecodeError as err:
                    bad += err.end - err.start
                    pos += err.end
            want[(r["topic"], r["partition"], r["offset"])] = (v.decode("utf-8", "replace"), bad)
    got = {(r.topic, r.partition, r.offset): (r.decoded, r.bad_bytes) for r in health.invalid_utf8_records(spark, odd).collect()}
    assert got == want and want


def test_backfill_overlap_and_repeated_lines(spark, odd):
    archive = {}
    for r in pq.read_table(f"{odd}/archive_lines.parquet").to_pylist():
        archive.setdefault((r["file_path"], r["line_no"]), r["value"])
    a = collections.Counter(v[:-1] if v.endswith("\r") else v for v in archive.values())
    s = collections.Counter()
    lines = collections.defaultdict(list)
    for r in MD.records(odd):
        if r["value"] is None:
            continue
        text = r["value"].decode("utf-8", "replace")
        lines[text].append(r["timestamp"])
        if text.endswith("\r\n"):
            text = text[:-2]
        elif text.endswith("\n"):
            text = text[:-1]
        s[text] += 1
    got = {r.line: (r.archive_n, r.stream_n) for r in health.backfill_overlap(spark, odd).collect()}
    assert got == {t: (a[t], s[t]) for t in a if t in s}
    rep = {r.line: (r.copies, r.first_offset_ts) for r in health.repeated_lines(spark, odd).collect()}
    assert rep == {t: (len(ts), min(ts).astimezone(UTC).replace(tzinfo=None)) for t, ts in lines.items() if len(ts) >= 2}


def test_key_case_clashes_and_flatten_refusal(spark, odd):
    keys = collections.Counter()
    for e in MD.entries(odd):
        for k in e["properties"]:
            keys[k] += 1
    folded = collections.defaultdict(set)
    for k in keys:
        folded[k.lower()].add(k)
    want = {(f, k): keys[k] for f, ks in folded.items() if len(ks) > 1 for k in ks}
    got = {(r.folded, r.key): r.entries for r in fields.key_case_clashes(spark, odd).collect()}
    assert got == want
    with pytest.raises(ValueError):
        FB.flatten_fields(common.distinct_entries(spark, odd), ["dstIp", "dstip"])


def test_filter_fields_semantics(spark, odd):
    def match(e):
        return (
            MD.prop_str(e, "action") == "Denied"
            and MD.prop_num(e, "dstPort") is not None
            and 1 <= MD.prop_num(e, "dstPort") <= 1023
            and e["hostName"] == "fw-core-01"
        )

    want = {e["identity"] for e in MD.entries(odd) if match(e)}
    got = {(r.topic, r.partition, r.offset) for r in fields.filter_fields(spark, odd).collect()}
    assert got == want
    text80 = FB.Condition("dstPort", "eq", "80").column()
    num80 = FB.Condition("dstPort", "eq", 80).column()
    e = common.distinct_entries(spark, odd)
    assert e.where(text80).count() == sum(MD.prop_str(x, "dstPort") == "80" for x in MD.entries(odd))
    assert e.where(num80).count() == sum(MD.prop_num(x, "dstPort") == 80.0 for x in MD.entries(odd))


def test_sender_activity_rejects(spark, odd):
    rejects = collections.Counter()
    for ident, ts, line, reason, _ in MD.parsed(odd):
        if reason and line and "|" in line:
            rejects[line.split("|", 1)[0]] += 1
    got = {r.sourceIp: (r.entries, r.rejects) for r in senders.sender_activity(spark, odd).collect()}
    per = collections.Counter(e["sourceIp"] for e in MD.entries(odd))
    assert got == {ip: (n, rejects[ip]) for ip, n in per.items()}


def test_property_value_top_numbers_as_plain_text(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(1712165585007.0,), (0.833,), (80.0,), (1.5e20,), (0.1,)], "v double")
    got = [r.t for r in df.select(FB.plain_number(F.col("v")).alias("t")).collect()]
    assert got == ["1712165585007", "0.833", "80", "150000000000000000000", "0.1"]


def test_denied_by_port_and_scans(spark, odd):
    per = collections.defaultdict(lambda: [0, set(), set()])
    for e in MD.entries(odd):
        p = MD.prop_num(e, "dstPort")
        if MD.prop_str(e, "action") == "Denied" and p is not None:
            w = per[p]
            w[0] += 1
            w[1].add(MD.prop_str(e, "srcip"))
            w[2].add(MD.prop_str(e, "dstIp"))
    got = {r.port: (r.denied, r.sources, r.targets) for r in traffic.denied_by_port(spark, odd).collect()}
    assert got == {p: (v[0], len(v[1] - {None}), len(v[2] - {None})) for p, v in per.items()}


def test_sender_reject_reasons_and_app_hours(spark, odd):
    want = collections.defaultdict(list)
    for ident, ts, line, reason, _ in MD.parsed(odd):
        if reason:
            sender = line.split("|", 1)[0] if line and "|" in line else None
            want[(sender, reason)].append(line)
    got = {(r.sender, r.reason): (r.rejects, r.sample_line) for r in health.sender_reject_reasons(spark, odd).collect()}
    expected = {}
    for k, lines in want.items():
        present = [x for x in lines if x is not None]
        sample = min(present, key=lambda x: x.encode("utf-8")) if present else None
        expected[k] = (len(lines), sample)
    assert got == expected

    apps = collections.defaultdict(lambda: [0, set()])
    for e in MD.entries(odd):
        if MD.prop_str(e, "action") == "Denied":
            hour = e["timestamp"].astimezone(UTC).replace(minute=0, second=0, microsecond=0, tzinfo=None)
            a = apps[(hour, e["appName"])]
            a[0] += 1
            if MD.prop_str(e, "srcip") is not None:
                a[1].add(MD.prop_str(e, "srcip"))
    got_apps = {(r.hour, r.appName): (r.denied, r.sources) for r in traffic.hourly_denied_by_app(spark, odd).collect()}
    assert got_apps == {k: (v[0], len(v[1])) for k, v in apps.items()}
