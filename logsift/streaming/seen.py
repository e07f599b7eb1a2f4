"""Redelivered records dropped on a stream, remembering ranges of offsets.

Offsets of a topic partition are handed out in turn, so what has been seen is a
few ranges, however many records they stand for: the state grows with the gaps
between offsets, not with the records.  No range is ever forgotten, so a copy is
dropped however late it comes.

A partition's offsets are dealt to lanes in short blocks, which lets several
tasks work on one busy partition.  Each lane counts its own offsets without the
blocks in between, so a partition without gaps stays one range per lane.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.schema import RECORD_ID

LANES, BLOCK = 16, 1024
RANGES = "starts array<bigint>, ends array<bigint>"


def first_deliveries(records: DataFrame, lanes: int = LANES, block: int = BLOCK) -> DataFrame:
    """Each record identity of a stream once, with the columns it came with.

    Of copies within one batch, one is kept.  The numbers of lanes and of offsets
    in a block belong to the checkpoint: a stream must go on with those it began with.
    """
    names = records.columns
    times = [f.name for f in records.schema if f.dataType.typeName() == "timestamp"]
    lane = (F.floor(F.col("offset") / block) % lanes).cast("int")
    # Whole microseconds pass through Python unchanged; times would not in every time zone.
    plain = records.withColumns({name: F.unix_micros(name) for name in times})
    dealt = plain.withColumns({"lane_of": lane, "place": F.floor(F.col("offset") / (block * lanes)) * block + F.col("offset") % block})

    def fresh(key: tuple, frames: Iterator, state) -> Iterator:
        import numpy as np

        starts, ends = (np.array(side, np.int64) for side in (state.get if state.exists else ([], [])))
        for frame in frames:
            places = frame["place"].to_numpy(np.int64)
            before = np.searchsorted(starts, places, "right") - 1
            known = (before >= 0) & (places < np.append(ends, 0)[before])
            first = np.zeros(len(places), bool)
            first[np.unique(places, return_index=True)[1]] = True
            new = first & ~known
            starts = np.concatenate([starts, places[new]])
            ends = np.concatenate([ends, places[new] + 1])
            order = np.argsort(starts)
            starts, ends = starts[order], ends[order]
            opens = np.append(True, starts[1:] > ends[:-1])[: len(starts)]  # ranges are disjoint, so ends rise with starts
            closes = np.append(opens[1:], True)[: len(ends)]
            starts, ends = starts[opens], ends[closes]
            yield frame.loc[new, names]
        state.update((starts.tolist(), ends.tolist()))

    grouped = dealt.groupBy(*RECORD_ID[:2], "lane_of")
    kept = grouped.applyInPandasWithState(fresh, plain.schema, RANGES, "append", "NoTimeout")
    return kept.withColumns({name: F.timestamp_micros(name) for name in times})
