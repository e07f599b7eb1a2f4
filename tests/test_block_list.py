"""The block list against a plain pass over all requests, with late and repeated records."""

from __future__ import annotations

import datetime as dt
import random

import model_data as MD
from logsift.schema import RECORD
from logsift.sources.streams import folder_stream
from logsift.streaming.block_list import SECOND, BlockRule, read_block_list, start_block_list

HOUR, MINUTES = dt.timedelta(hours=1), dt.timedelta(minutes=5)


def blocks(requests, n=20, within=MINUTES, length=HOUR) -> set[tuple]:
    """(address, from, until, stopped) from (address, time) of each request."""
    found, by_address = [], {}
    for address, time in requests:
        by_address.setdefault(address, []).append(time)
    for address, times in by_address.items():
        counted, block = [], None
        for time in sorted(times):
            if block and time < block[2]:
                block[3] += 1
                continue
            counted.append(time)
            if len(counted) >= n and time - counted[-n] < within:
                found.append(block := [address, time, time + length, 0])
                counted = []
    return {tuple(block) for block in found}


def rows_of(df) -> set[tuple]:
    utc = lambda t: t.astimezone(dt.timezone.utc)
    return {(r.srcip, utc(r.blocked_from), utc(r.blocked_until), r.stopped) for r in df.collect()}


def test_list_is_right_after_every_batch(spark, scratch):
    draw = random.Random(3)
    midnight = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rule = BlockRule(requests=3, within=10 * SECOND, length=60 * SECOND)
    made = []
    for offset in range(600):  # made-up requests around two midnights, in no order
        time = midnight + dt.timedelta(days=draw.randint(0, 1), seconds=draw.randint(-200, 200))
        line = f'10.0.0.1|<132>1 2020-01-01T00:00:00Z fw app - - - srcip="10.0.0.{draw.randint(1, 4)}" action="Denied"'
        made.append((None, line.encode(), "syslog", 0, offset, time))
    arrived, states = {}, set()
    for k in range(4):
        rows = made[k * 150 : k * 150 + 150]
        if k == 1:  # a batch with the second midnight only, so that the first days are left as they are
            rows = [row for row in rows if row[5] > midnight + HOUR * 12]
        rows = rows + draw.sample(rows, 10)  # some delivered again
        arrived |= {row[4]: (row[1].decode().split('"')[1], row[5]) for row in rows}
        spark.createDataFrame(rows, RECORD).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        start_block_list(folder_stream(spark, f"{scratch}/topic"), f"{scratch}/out", f"{scratch}/checkpoint", rule, trigger={"availableNow": True}).awaitTermination()
        got = rows_of(read_block_list(spark, f"{scratch}/out", rule))
        assert got == blocks(arrived.values(), 3, dt.timedelta(seconds=10), dt.timedelta(seconds=60))
        states.add(frozenset(got))
    assert len(states) == 4
