"""Lasting changes of a sender's message volume, found hour by hour.

Each hour's count is compared with the mean of a first day.  Two sums collect how
far it lies above or below, less an allowance for chance; a sum that grows past a
limit reports a shift, and the next day gives the new mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.schema import RECORD_ID

SHIFTS = "sourceIp string, found_at timestamp, direction string, since timestamp, before double, after double"


def volume_shifts(entries: DataFrame, learn: int = 24, allowance: float = 0.75, limit: float = 8.0) -> DataFrame:
    """One row per shift: when it was found and began, and the mean per hour before and since.

    Counts are entries per UTC arrival hour, 0 where there are none, from the
    sender's first hour to the last one of any sender.  Copies count once.  A task
    holds one sender's hours, never its entries.
    """
    hour = F.floor(F.unix_seconds("record_ts") / 3600)
    hours = entries.select(*RECORD_ID, "sourceIp", hour.alias("hour")).distinct().groupBy("sourceIp", "hour").agg(F.count(F.lit(1)).alias("n"))
    last = hours.agg(F.max("hour")).first()[0]

    def find(counts):
        import numpy as np
        import pandas as pd

        first, found = int(counts["hour"].min()), []
        x = np.zeros(last - first + 1)
        x[counts["hour"].to_numpy() - first] = counts["n"]
        start = 0
        while start + learn < len(x):
            mean = x[start : start + learn].mean()
            spread, sums, zero = max(mean, 1.0) ** 0.5, {"up": 0.0, "down": 0.0}, {"up": start + learn - 1, "down": start + learn - 1}
            start += learn
            for at in range(start, len(x)):
                start = at + 1
                step = (x[at] - mean) / spread
                for way, off in (("up", step), ("down", -step)):
                    sums[way] = max(0.0, sums[way] + off - allowance)
                    if not sums[way]:
                        zero[way] = at
                over = [way for way in sums if sums[way] > limit]
                if over:
                    since = zero[over[0]] + 1
                    found.append((counts["sourceIp"].iloc[0], first + at, over[0], first + since, mean, x[since : at + 1].mean()))
                    break
        return pd.DataFrame(found, columns=["sourceIp", "found_at", "direction", "since", "before", "after"])

    shifts = hours.groupBy("sourceIp").applyInPandas(find, SHIFTS.replace("timestamp", "bigint"))
    return shifts.withColumns({name: F.timestamp_seconds(F.col(name) * 3600) for name in ("found_at", "since")})
