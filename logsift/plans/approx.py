"""Cheap whole-store summaries with bounded error.

Distinct counts use HyperLogLog++ sketches and quantiles use Spark's
percentile sketch; both merge map-side, so no group is ever gathered in one
task.  Heavy destinations come from a bounded list of frequent addresses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.props import prop_str
from logsift.plans.senders import seconds_between
from logsift.schema import RECORD_ID

# Relative standard deviation of the distinct-count sketch: 1%, so a 5%
# error bound is five standard deviations away.
DISTINCT_RSD = 0.01

# Addresses that a day's list of frequent ones holds, and by which share of the
# day's entries their counts may then be off.
ADDRESSES_TRACKED = 12_000
COUNT_ERROR = 0.00025

# Percentile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


SOURCE_KEYS = ("srcip",)
DESTINATION_KEYS = ("dstIp",)


def approx_distinct_sources_daily(entries: DataFrame, distinct: bool = True) -> DataFrame:
    """Entries (exact) and approximate distinct srcip texts per UTC event day."""
    r = entries.where(prop_str("srcip").isNotNull()).select(
        *RECORD_ID, F.to_date("timestamp").alias("day"), prop_str("srcip").alias("srcip")
    )
    if distinct:
        r = r.distinct()
    return r.groupBy("day").agg(
        F.count(F.lit(1)).alias("entries"),
        F.approx_count_distinct("srcip", DISTINCT_RSD).alias("sources"),
    )


def approx_arrival_lag_quantiles(entries: DataFrame, distinct: bool = True) -> DataFrame:
    """Median, 95th and 99th percentile of arrival lag per UTC arrival day."""
    r = entries.select(*RECORD_ID, "timestamp", "record_ts")
    if distinct:
        r = r.distinct()
    lag = r.select(
        F.to_date("record_ts").alias("day"),
        seconds_between(F.col("record_ts"), F.col("timestamp")).alias("lag"),
    )
    q = lag.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("lag", [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return q.select(
        "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")
    )


def heavy_destinations(entries: DataFrame, share: float = 0.01, distinct: bool = True) -> DataFrame:
    """dstIp texts that receive at least ``share`` of a UTC event day's entries.

    One pass keeps a bounded list of frequent addresses per day, which merges on the
    map side.  Counts are off by at most 0.025% of the day's entries, so addresses
    are taken from a share slightly below the wanted one: none that reaches it is missed.
    """
    r = entries.where(prop_str("dstIp").isNotNull()).select(
        *RECORD_ID, F.to_date("timestamp").alias("day"), prop_str("dstIp").alias("dstIp")
    )
    if distinct:
        r = r.distinct()
    frequent = F.call_function("approx_top_k", F.col("dstIp"), F.lit(int(2 / share)), F.lit(ADDRESSES_TRACKED))
    days = r.groupBy("day").agg(F.count(F.lit(1)).alias("total"), frequent.alias("top"))
    found = days.select("day", "total", F.inline("top")).where(F.col("count") >= F.col("total") * (share - COUNT_ERROR))
    return found.select("day", F.col("item").alias("dstIp"), F.col("count").alias("requests"))
