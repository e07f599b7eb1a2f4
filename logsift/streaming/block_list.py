"""Addresses to block after many denied requests, kept current on the stream.

An address is blocked at the request that is one too many within a short time, and
released after a fixed time; requests in between are stopped and count for nothing.
Only arrival times matter, so a device with a wrong clock changes nothing.

Each batch adds its requests to a table of counts per address and moment, and then
follows the addresses anew from the earliest day it brought requests for.  What
reaches over midnight is kept with each day, so earlier days aren't read again, and a
late record corrects the list from its own day on.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logsift.functions.props import is_denied, prop_str
from logsift.operators.parse import entries_from_lines, parse_records
from logsift.schema import RECORD_ID
from logsift.sinks.store import make_folder
from logsift.streaming.ingest import run_name
from logsift.streaming.seen import first_deliveries

SECOND = 1_000_000
DAY = 86400 * SECOND
COUNTS = "srcip string, time bigint, n bigint, day bigint, batch string"
#: A block and the requests it stopped so far, or else requests that may still count after midnight.
FOLLOWED = "srcip string, blocked_from bigint, stopped bigint, times array<bigint>, counts array<bigint>, day bigint"


@dataclass(frozen=True)
class BlockRule:
    """Block an address for ``length`` at its ``requests``-th denied request within less than ``within`` (microseconds)."""

    requests: int = 20
    within: int = 300 * SECOND
    length: int = 3600 * SECOND

    def __post_init__(self):
        if not (self.requests > 0 and 0 < self.within <= DAY and 0 < self.length <= DAY):
            raise ValueError("a rule needs at least one request and spans of at most a day")


class _Address:
    """What counts for an address at the moment: its block, or else its latest requests."""

    def __init__(self, name: str, rule: BlockRule):
        self.name, self.rule = name, rule
        self.day: int | None = None  # of the last request that was followed; earlier days are written already
        self.since: int | None = None
        self.stopped, self.recent, self.total = 0, deque(), 0

    def resume(self, since: int | None, stopped: int | None, times: list | None, counts: list | None) -> None:
        """Go on from what the day before has left."""
        if since is not None:
            self.since, self.stopped = since, stopped
        else:
            self.recent, self.total = deque(zip(times, counts)), sum(counts)

    def status(self) -> Iterator[tuple]:
        """The block as it stands, or the requests that may count on the next day."""
        if self.day is None:
            return
        if self.since is not None:
            yield self.name, self.since, self.stopped, None, None, self.day
        elif self.recent and self.recent[-1][0] > (self.day + 1) * DAY - self.rule.within:
            yield self.name, None, None, [t for t, _ in self.recent], [n for _, n in self.recent], self.day

    def request(self, time: int, n: int) -> Iterator[tuple]:
        """Follow ``n`` requests at one moment; gives out what is final for the day or the block."""
        day = time // DAY
        over = self.since is not None and time >= self.since + self.rule.length
        if over or day != self.day:
            yield from self.status()
        if over:
            self.since = None
        self.day = day
        if self.since is not None:
            self.stopped += n
            return
        self.recent.append((time, n))
        self.total += n
        while self.recent[0][0] <= time - self.rule.within:
            self.total -= self.recent.popleft()[1]
        if self.total >= self.rule.requests:
            self.since, self.stopped = time, self.total - self.rule.requests
            self.recent.clear()
            self.total = 0


def follow(rows: Iterable[tuple], rule: BlockRule) -> Iterator[tuple]:
    """Blocks and remainders per day from rows in order of address and time; what was left comes before its address's requests."""
    address = None
    for name, time, n, *left in rows:
        if address is None or name != address.name:
            if address:
                yield from address.status()
            address = _Address(name, rule)
        if time is None:
            address.resume(*left)
        else:
            yield from address.request(time, n)
    if address:
        yield from address.status()


def denied_arrivals(records: DataFrame, topic: str = "syslog") -> DataFrame:
    """Address and arrival time (microseconds) of each denied request in a stream of records, copies dropped."""
    once = first_deliveries(records.where(F.col("topic") == topic).select(*RECORD_ID, "timestamp", "value"))
    denied = entries_from_lines(parse_records(once, keys=["action", "srcip"])).where(is_denied())
    return denied.select(prop_str("srcip").alias("srcip"), F.unix_micros("record_ts").alias("time")).dropna()


def _update(spark: SparkSession, path: str, first: int, rule: BlockRule) -> None:
    """Follow all addresses from day ``first`` on and replace these days of the list."""
    counts = spark.read.schema(COUNTS).parquet(f"{path}/counts").where(F.col("day") >= first)
    moments = counts.groupBy("srcip", "time").agg(F.sum("n").alias("n"))  # at most one row per address and clock tick
    before = spark.read.schema(FOLLOWED).parquet(f"{path}/list").where((F.col("day") == first - 1) & F.col("srcip").isNotNull())
    left = before.where(F.col("times").isNotNull() | (F.col("blocked_from") + rule.length > first * DAY)).drop("day")
    rows = moments.unionByName(left, allowMissingColumns=True).repartition("srcip").sortWithinPartitions("srcip", F.asc_nulls_first("time"))
    kinds = pa.schema([("srcip", pa.string()), ("blocked_from", pa.int64()), ("stopped", pa.int64()), ("times", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())), ("day", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told = follow((row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))), rule)
        held = []
        for row in told:
            held.append(dict(zip(kinds.names, row)))
            if len(held) == 10_000:
                yield pa.RecordBatch.from_pylist(held, kinds)
                held = []
        yield pa.RecordBatch.from_pylist(held, kinds)

    followed = rows.select("srcip", "time", "n", "blocked_from", "stopped", "times", "counts").mapInArrow(run, FOLLOWED)
    # A row without an address for each day, so that a day whose blocks have all gone is replaced, too.
    days = counts.select("day").distinct()
    out = followed.unionByName(days, allowMissingColumns=True)
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{path}/list")


def start_block_list(
    records: DataFrame, path: str, checkpoint: str, rule: BlockRule = BlockRule(), topic: str = "syslog", trigger: dict | None = None
) -> StreamingQuery:
    """Keep the block list below ``path`` current while records stream in; a replayed batch changes nothing."""
    run = run_name(checkpoint)
    for name in ("counts", "list"):
        make_folder(records.sparkSession, f"{path}/{name}")

    def each(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, f"{run}-{batch_id:06d}"
        counts = batch.groupBy("srcip", "time").agg(F.count(F.lit(1)).alias("n"))
        dated = counts.withColumns({"day": F.floor(F.col("time") / DAY), "batch": F.lit(name)})
        dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(f"{path}/counts")
        first = spark.read.schema(COUNTS).parquet(f"{path}/counts").where(F.col("batch") == name).agg(F.min("day")).first()[0]
        if first is not None:
            _update(spark, path, first, rule)

    writer = denied_arrivals(records, topic).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "30 seconds"})).start()


def read_block_list(spark: SparkSession, path: str, rule: BlockRule = BlockRule()) -> DataFrame:
    """All blocks so far: ``srcip``, ``blocked_from``, ``blocked_until`` and how many requests each ``stopped``."""
    blocks = spark.read.schema(FOLLOWED).parquet(f"{path}/list").where(F.col("blocked_from").isNotNull())
    return blocks.groupBy("srcip", "blocked_from").agg(F.max("stopped").alias("stopped")).select(
        "srcip", F.timestamp_micros("blocked_from").alias("blocked_from"),
        F.timestamp_micros(F.col("blocked_from") + rule.length).alias("blocked_until"), "stopped",
    )
