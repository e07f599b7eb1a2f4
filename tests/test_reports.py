"""Reports against brute-force versions computed from the Python line model."""

from __future__ import annotations

import collections
import datetime as dt

import model_data as MD
from logsift.jobs import fields, health, senders, traffic

UTC = dt.timezone.utc


def _day(ts):
    return ts.astimezone(UTC).date() if ts.tzinfo else ts.date()


def _denied(e):
    return MD.prop_str(e, "action") == "Denied"


def _naive(ts):
    return ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts


def test_blocked_requests(spark, odd):
    want = collections.defaultdict(lambda: [0, set(), set()])
    for e in MD.entries(odd):
        if _denied(e):
            w = want[(_day(e["timestamp"]), e["severity"])]
            w[0] += 1
            w[1].add(e["sourceIp"])
            if MD.prop_str(e, "srcip") is not None:
                w[2].add(MD.prop_str(e, "srcip"))
    got = {(r.day, r.severity): (r.denied, r.senders, r.sources) for r in traffic.blocked_requests(spark, odd).collect()}
    assert got == {k: (v[0], len(v[1]), len(v[2])) for k, v in want.items()}


def _window(ts, seconds):
    epoch = int(_naive(ts).replace(tzinfo=UTC).timestamp())
    return dt.datetime.fromtimestamp(epoch - epoch % seconds, UTC).replace(tzinfo=None)


def test_traffic_bursts(spark, sf001):
    want = collections.defaultdict(list)
    for e in MD.entries(sf001):
        src = MD.prop_str(e, "srcip")
        if _denied(e) and src is not None:
            want[(_window(e["timestamp"], 300), src)].append(e)
    expected = {
        k: (len(v), len({MD.prop_str(x, "dstIp") for x in v} - {None}), len({MD.prop_num(x, "dstPort") for x in v} - {None}))
        for k, v in want.items()
        if len(v) >= 20
    }
    got = {(_naive(r.window_start), r.srcip): (r.requests, r.targets, r.ports) for r in traffic.traffic_bursts(spark, sf001).collect()}
    assert got == expected


def test_top_talkers(spark, odd):
    per = collections.defaultdict(lambda: [0, 0])
    for e in MD.entries(odd):
        src = MD.prop_str(e, "srcip")
        if src is not None and e["appName"] == "fwlogd":
            p = per[(_day(e["timestamp"]), src)]
            p[0] += 1
            p[1] += _denied(e)
    by_day = collections.defaultdict(list)
    for (day, src), (n, d) in per.items():
        by_day[day].append((-n, src, d))
    expected = {}
    for day, items in by_day.items():
        for rank, (neg, src, d) in enumerate(sorted(items)[:10], start=1):
            expected[(day, rank)] = (src, -neg, d)
    got = {(r.day, r.rank): (r.srcip, r.entries, r.denied) for r in traffic.top_talkers(spark, odd).collect()}
    assert got == expected


def test_source_sessions(spark, odd):
    per = collections.defaultdict(list)
    for e in MD.entries(odd):
        src = MD.prop_str(e, "srcip")
        if src is not None:
            per[src].append((_naive(e["timestamp"]), _denied(e)))
    expected = {}
    for src, items in per.items():
        items.sort()
        start, last, n, d = None, None, 0, 0
        for ts, den in items:
            if last is not None and (ts - last).total_seconds() > 300:
                expected[(src, start)] = (last + dt.timedelta(minutes=5), n, d)
                start, n, d = None, 0, 0
            if start is None:
                start = ts
            last, n, d = ts, n + 1, d + den
        expected[(src, start)] = (last + dt.timedelta(minutes=5), n, d)
    got = {
        (r.srcip, _naive(r.session_start)): (_naive(r.session_end), r.requests, r.denied)
        for r in traffic.source_sessions(spark, odd).collect()
    }
    assert got == expected


def test_sliding_request_rates(spark, odd):
    per = collections.defaultdict(collections.Counter)
    for e in MD.entries(odd):
        src = MD.prop_str(e, "srcip")
        if src is not None:
            per[src][_window(e["timestamp"], 60)] += 1
    expected = {}
    for src, minutes in per.items():
        best = None
        for m in minutes:
            for back in range(10):
                start = m - dt.timedelta(minutes=back)
                n = sum(c for t, c in minutes.items() if start <= t < start + dt.timedelta(minutes=10))
                if best is None or n > best[0] or (n == best[0] and start < best[1]):
                    best = (n, start)
        expected[src] = (best[0], best[1], sum(minutes.values()))
    got = {r.srcip: (r.peak, _naive(r.peak_start), r.total) for r in traffic.sliding_request_rates(spark, odd).collect()}
    assert got == expected


def test_field_catalog_and_numeric_stats(spark, odd):
    cat = collections.defaultdict(lambda: [0, 0, 0])
    nums = collections.defaultdict(list)
    for e in MD.entries(odd):
        for k, (s, n) in e["properties"].items():
            cat[k][0] += 1
            cat[k][1] += n is not None
            cat[k][2] += s is not None
            if n is not None:
                nums[k].append(n)
    got = {r.key: (r.entries, r.num_count, r.str_count, r.mixed) for r in fields.field_catalog(spark, odd).collect()}
    assert got == {k: (a, b, c, b > 0 and c > 0) for k, (a, b, c) in cat.items()}
    stats = {r.key: r for r in fields.numeric_property_stats(spark, odd).collect()}
    assert set(stats) == set(nums)
    for k, vs in nums.items():
        r = stats[k]
        assert (r.n, r.min_v, r.max_v) == (len(vs), min(vs), max(vs))
        assert abs(r.sum_v - sum(vs)) <= 1e-9 * max(1.0, abs(sum(vs)))


def test_search_text(spark, odd):
    import re

    tok = re.compile(r"[A-Za-z0-9_]+(?:\.[A-Za-z0-9_]+)*")
    want = {e["identity"] for e in MD.entries(odd) if {"denied", "10.50.0.62"} <= set(tok.findall(e["message"].lower()))}
    got = {(r.topic, r.partition, r.offset) for r in fields.search_text(spark, odd).collect()}
    assert got == want


def test_latest_entries_order(spark, odd):
    es = sorted(
        MD.entries(odd),
        key=lambda e: (-_naive(e["timestamp"]).timestamp(), e["message"].encode("utf-8"), e["identity"]),
    )[:100]
    got = [(r.rank, (r.topic, r.partition, r.offset)) for r in fields.latest_entries(spark, odd).orderBy("rank").collect()]
    assert got == [(i + 1, e["identity"]) for i, e in enumerate(es)]


def test_sender_clock_skew_and_latest(spark, odd):
    per = collections.defaultdict(list)
    for e in MD.entries(odd):
        per[e["sourceIp"]].append(e)
    skew = {r.sourceIp: r for r in senders.sender_clock_skew(spark, odd).collect()}
    latest = {r.sourceIp: r for r in senders.latest_per_sender(spark, odd).collect()}
    for ip, es in per.items():
        s = [(e["record_ts"] - e["timestamp"]).total_seconds() for e in es]
        assert skew[ip].n == len(es)
        assert skew[ip].ahead == sum(x < 0 for x in s)
        assert skew[ip].late == sum(x > 60 for x in s)
        assert abs(skew[ip].max_skew_s - max(s)) < 1e-6
        best = min(es, key=lambda e: (-e["timestamp"].timestamp(), -e["record_ts"].timestamp(), e["identity"]))
        assert (latest[ip].topic, latest[ip].partition, latest[ip].offset) == best["identity"]


def test_offset_gaps_and_redeliveries(spark, odd):
    import pyarrow.parquet as pq

    rows = pq.read_table(f"{odd}/wire_records.parquet").to_pylist()
    counts = collections.Counter((r["topic"], r["partition"], r["offset"]) for r in rows)
    got = {(r.topic, r.partition, r.offset): r.copies for r in health.redelivered_records(spark, odd).collect()}
    assert got == {k: v for k, v in counts.items() if v > 1}
    per = collections.defaultdict(set)
    for t, p, o in counts:
        per[(t, p)].add(o)
    want = set()
    for (t, p), offs in per.items():
        s = sorted(offs)
        for a, b in zip(s, s[1:]):
            if b > a + 1:
                want.add((t, p, a + 1, b - 1, b - a - 1))
    got = {(r.topic, r.partition, r.gap_start, r.gap_end, r.missing) for r in health.offset_gaps(spark, odd).collect()}
    assert got == want


def test_offset_gaps_across_buckets(spark):
    from logsift.plans.health import offset_gaps

    df = spark.createDataFrame(
        [("t", 0, o) for o in [0, 1, 5, 9, 10, 11, 30]], "topic string, partition int, offset long"
    )
    got = sorted((r.gap_start, r.gap_end) for r in offset_gaps(df, bucket=4).collect())
    assert got == [(2, 4), (6, 8), (12, 29)]


def test_reject_summary_shares(spark, odd):
    per = collections.Counter()
    rej = collections.Counter()
    for ident, ts, line, reason, _ in MD.parsed(odd):
        per[_day(ts)] += 1
        if reason:
            rej[(_day(ts), reason)] += 1
    got = {(r.day, r.reason): (r.rejects, r.records) for r in health.reject_summary(spark, odd).collect()}
    assert got == {k: (v, per[k[0]]) for k, v in rej.items()}
