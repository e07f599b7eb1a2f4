"""Saved summaries, heavy networks and volume shifts against plain Python."""

from __future__ import annotations

import datetime as dt
import random

import model_data as MD
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from logsift.jobs import senders, traffic
from logsift.plans.approx import heavy_destinations
from logsift.plans.networks import address_number, heavy_networks
from logsift.plans.shifts import volume_shifts
from logsift.plans.summaries import daily_summaries, over_days, read_summaries, save_summaries

DAY = dt.timedelta(days=1)
START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
ENTRY = "topic string, partition int, offset bigint, record_ts timestamp, timestamp timestamp, appName string, sourceIp string, properties map<string,struct<str:string,num:double>>"


def entry(offset: int, arrival: dt.datetime, lag: float = 0.0, app: str = "fw", **texts: str) -> tuple:
    """A made-up entry."""
    return "syslog", 0, offset, arrival, arrival - dt.timedelta(seconds=lag), app, "10.0.0.1", {k: (v, None) for k, v in texts.items()}


def check_period(row, found: list[tuple[str | None, float]]) -> None:
    sources, lags = len({s for s, _ in found if s is not None}), sorted(lag for _, lag in found)
    assert row.entries == len(found) and abs(row.sources - sources) <= 0.05 * sources
    for lag, share in ((row.lag_p50, 0.5), (row.lag_p95, 0.95)):
        ranks = [k for k, x in enumerate(lags, 1) if x == lag]
        assert ranks and min(abs(k - share * len(lags)) for k in ranks) <= max(1, 0.01 * len(lags))


def test_given_periods_equal_plain_counts(spark, odd):
    by_day = {}
    for e in MD.entries(odd):
        lag = (e["record_ts"] - e["timestamp"]).total_seconds()
        by_day.setdefault(e["record_ts"].date(), []).append((e["appName"], MD.prop_str(e, "srcip"), lag))
    want = {}
    for last in by_day:
        for k in range(7):
            for app, source, lag in by_day.get(last - k * DAY, []):
                want.setdefault((last, app), []).append((source, lag))
    got = {(r.last_day, r.appName): r for r in senders.rolling_summaries(spark, odd).collect()}
    assert got.keys() == want.keys()
    for key, found in want.items():
        check_period(got[key], found)


def test_a_day_is_added_to_large_summaries(spark, scratch):
    path, found = f"{scratch}/summaries", []
    for day in (0, 1, 4):
        rows = spark.range(day * 30_000, day * 30_000 + 40_000).select(
            F.lit("syslog").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit("fw").alias("appName"),
            F.lit(START + day * DAY).alias("record_ts"), F.lit(START + day * DAY).alias("at"),
            F.create_map(F.lit("srcip"), F.struct(F.col("id").cast("string").alias("str"), F.lit(None).cast("double").alias("num"))).alias("properties"),
        )
        rows = rows.withColumn("timestamp", F.timestamp_micros(F.unix_micros("at") - F.pmod(F.xxhash64("offset"), F.lit(10_000)) * 1_000_000))
        save_summaries(daily_summaries(rows.unionByName(rows.limit(100))), path)
        found.append([(str(r.offset), r.lag) for r in rows.select("offset", (F.unix_seconds("record_ts") - F.unix_seconds("timestamp")).cast("double").alias("lag")).collect()])
    rows = {r.last_day: r for r in over_days(read_summaries(spark, path), 4).collect()}
    first = START.date()
    assert set(rows) == {first, first + DAY, first + 4 * DAY}
    check_period(rows[first + DAY], found[0] + found[1])
    check_period(rows[first + 4 * DAY], found[1] + found[2])


def networks_of(addresses: list[int]) -> set[tuple[str, int, int]]:
    """Heavy networks of one day, from the smallest up."""
    found, left = set(), list(addresses)
    for bits in range(32, -1, -1):
        for base in {a >> (32 - bits) for a in left}:
            own = sum(a >> (32 - bits) == base for a in left)
            if 100 * own >= len(addresses):
                start = base << (32 - bits)
                text = ".".join(str(start >> s & 255) for s in (24, 16, 8, 0))
                found.add((f"{text}/{bits}", sum(a >> (32 - bits) == base for a in addresses), own))
                left = [a for a in left if a >> (32 - bits) != base]
    return found


def test_heavy_networks_equal_a_count_of_every_size(spark, odd):
    draw = random.Random(8)
    addresses = [draw.choice([0x64400000, 0x64400100, 0x0A000000, 0xFFFFFF00]) + draw.randint(0, 255) // draw.choice([1, 4, 64]) for _ in range(700)]
    addresses += [draw.getrandbits(32) for _ in range(200)]
    texts = [".".join(f"{a >> s & 255:0{draw.choice([1, 3])}d}" for s in (24, 16, 8, 0)) for a in addresses]
    rows = [entry(k, START, action="Denied", srcip=t) for k, t in enumerate(texts)]
    others = [entry(5000 + k, START, action="Denied", srcip=t) for k, t in enumerate(["1.2.3", "1.2.3.256", "1.2.3.4\n", "1.2.3.0004", "::1", ""])]
    frame = spark.createDataFrame([*rows, rows[0], *others, entry(6000, START, action="Allowed", srcip="1.2.3.4")], ENTRY)
    assert {(r.network, r.requests, r.own) for r in heavy_networks(frame).collect()} == networks_of(addresses)
    by_day = {}
    for e in MD.entries(odd):
        if MD.prop_str(e, "action") == "Denied" and (MD.prop_str(e, "srcip") or "").count(".") == 3:
            by_day.setdefault(e["timestamp"].date(), []).append(int.from_bytes(bytes(map(int, MD.prop_str(e, "srcip").split(".")))))
    got = {}
    for r in traffic.heavy_networks(spark, odd).collect():
        got.setdefault(r.day, set()).add((r.network, r.requests, r.own))
    assert got == {day: networks_of(found) for day, found in by_day.items()}


def test_text_that_is_no_address_has_no_number(spark):
    frame = spark.createDataFrame([("1.2.3.4",), ("001.02.3.255",), ("1.2.3.999",), ("a.b.c.d",), (None,)], "t string")
    assert [r.n for r in frame.select(address_number(F.col("t")).alias("n")).collect()] == [0x01020304, 0x010203FF, None, None, None]


def test_heavy_destinations_among_many_rare_ones(spark):
    """Frequent addresses come last, after more rare ones than the list holds."""
    rare, n = 90_000, 100_000
    address = F.when(F.col("id") < rare, F.col("id").cast("string")).when(F.col("id") < rare + 1000, "one").when(F.col("id") < rare + 1880, "less").otherwise("most")
    rows = spark.range(0, n, 1, 3).select(
        F.lit("syslog").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit(START).alias("timestamp"),
        F.create_map(F.lit("dstIp"), F.struct(address.alias("str"))).alias("properties"),
    )
    got = {r.dstIp: r.requests for r in heavy_destinations(rows).collect()}
    assert got.keys() == {"one", "most"}
    assert abs(got["one"] - 1000) <= n / 1000 and abs(got["most"] - 8120) <= n / 1000


def shifts_of(hours: list[int]) -> list[tuple]:
    """(found, direction, since, before, after) by the definition, hours counted from 0."""
    found, at = [], 0
    while len(hours) - at > 24:
        mean = sum(hours[at : at + 24]) / 24
        spread, up, down, rose, fell = max(mean, 1) ** 0.5, 0.0, 0.0, at + 24, at + 24
        for k in range(at + 24, len(hours)):
            up, down = max(0, up + (hours[k] - mean) / spread - 0.75), max(0, down + (mean - hours[k]) / spread - 0.75)
            if max(up, down) > 8:
                way, since = ("up", rose) if up > 8 else ("down", fell)
                found.append((k, way, since, mean, sum(hours[since : k + 1]) / (k + 1 - since)))
                break
            rose, fell = (rose if up else k + 1), (fell if down else k + 1)
        else:
            break
        at = k + 1
    return found


def test_planted_shifts_are_found(spark):
    draw = random.Random(9)
    volumes = {"rises": [4] * 60 + [12] * 60, "falls": [9] * 50 + [0] * 70, "steady": [6] * 120, "new": [0] * 97 + [5] * 23, "twice": [2] * 40 + [9] * 40 + [2] * 40}
    rows, want = [], set()
    for sender, means in volumes.items():
        hours = [mean and max(1, round(draw.gauss(mean, mean**0.5))) for mean in means]
        begin = next(k for k, n in enumerate(hours) if n)
        rows += [("apps", 0, len(rows) + i, START + dt.timedelta(hours=k, minutes=i % 60), sender) for k, n in enumerate(hours) for i in range(n)]
        want |= {(sender, begin + k, way, begin + since, round(a, 9), round(b, 9)) for k, way, since, a, b in shifts_of(hours[begin:])}
    frame = spark.createDataFrame(rows + rows[:50], "topic string, partition int, offset bigint, record_ts timestamp, sourceIp string")
    found = volume_shifts(frame).withColumns({c: (F.unix_seconds(c) - int(START.timestamp())) / 3600 for c in ("found_at", "since")}).collect()
    assert {(r.sourceIp, r.found_at, r.direction, r.since, round(r.before, 9), round(r.after, 9)) for r in found} == want
    assert {(r.sourceIp, r.direction) for r in found} >= {("rises", "up"), ("falls", "down"), ("twice", "up"), ("twice", "down")}
    assert all(r.since >= 55 and r.found_at <= 66 for r in found if r.sourceIp == "rises" and r.direction == "up")


def test_given_senders_have_the_shifts_of_a_plain_count(spark, odd):
    import line_model as LM

    counts, seen = {}, set()
    for r in pq.read_table(f"{odd}/app_records.parquet").to_pylist():
        if r["topic"] == "apps" and (r["partition"], r["offset"]) not in seen and r["value"] is not None:
            seen.add((r["partition"], r["offset"]))
            reason, e = LM.parse(r["value"].decode("utf-8", "replace"))
            if reason is None:
                hour = int(r["timestamp"].timestamp()) // 3600
                counts.setdefault(e["sourceIp"], {}).setdefault(hour, 0)
                counts[e["sourceIp"]][hour] += 1
    last = max(max(hours) for hours in counts.values())
    want = set()
    for sender, hours in counts.items():
        first = min(hours)
        want |= {(sender, (first + k) * 3600, way, (first + since) * 3600) for k, way, since, _, _ in shifts_of([hours.get(h, 0) for h in range(first, last + 1)])}
    got = senders.sender_volume_shifts(spark, odd).select("sourceIp", F.unix_seconds("found_at"), "direction", F.unix_seconds("since")).collect()
    assert {tuple(r) for r in got} == want
