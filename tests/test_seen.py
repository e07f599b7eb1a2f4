"""Copies are dropped on a stream while its state stays a few ranges."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from logsift.schema import RECORD
from logsift.sources.streams import folder_stream
from logsift.streaming.seen import first_deliveries


def _run(spark, scratch, batches, **options):
    """Feeds the batches of (partition, offset) one by one; returns what passed in each and the ranges held in the end."""
    passed = []
    start = spark.sql("SELECT TIMESTAMP '2026-03-01 00:00:00.123456' AS t").first().t
    for rows in batches:
        made = spark.createDataFrame([(None, b"line", "syslog", p, o, start) for p, o in rows], RECORD)
        made.coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        stream = first_deliveries(folder_stream(spark, f"{scratch}/topic"), **options)

        def each(batch, _):
            got = batch.collect()
            assert all(r.timestamp == start and r.value == b"line" and r.key is None for r in got)
            passed[-1] += [(r.partition, r.offset) for r in got]

        passed.append([])
        stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    state = spark.read.format("statestore").load(f"{scratch}/checkpoint")
    ranges = state.select(F.explode("value.groupState.starts") if "groupState" in state.select("value.*").columns else F.explode("value.starts"))
    return passed, ranges.count()


def test_gapless_offsets_stay_one_range_per_lane(spark, scratch):
    batches = [[(0, o) for o in range(k * 500, k * 500 + 500)] for k in range(4)] + [[(0, 3), (0, 1999), (0, 2000)]]
    passed, ranges = _run(spark, scratch, batches, lanes=4, block=10)
    assert [sorted(p) for p in passed] == [*[sorted(b) for b in batches[:4]], [(0, 2000)]]
    assert ranges == 4


def test_copies_in_any_order_pass_once(spark, scratch):
    draw = random.Random(4)
    batches = [[(draw.randint(0, 1), draw.randint(0, 60)) for _ in range(40)] for _ in range(4)]
    passed, _ = _run(spark, scratch, batches, lanes=2, block=4)
    seen = set()
    for rows, got in zip(batches, passed, strict=True):
        assert sorted(got) == sorted(set(rows) - seen)
        seen |= set(rows)
