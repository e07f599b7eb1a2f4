"""Small daily summaries that answer questions about any run of days.

A day's entries of one application become a few kilobytes: their number, a sketch
of the source addresses and one of the arrival lags.  Sketches of several days
merge, so a month is read from thirty small rows, and an address seen on many
days still counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.props import prop_str
from logsift.plans.senders import seconds_between
from logsift.schema import RECORD_ID

SUMMARY = "appName string, entries bigint, sources binary, lags binary, day date"
#: Two to this power is the number of buckets that distinct addresses fall into; the error is about 0.6%.
ADDRESS_BITS = 14
#: Lags that a sketch keeps at least; ranks are off by about 0.2% of the entries.
LAGS_KEPT = 2000


def daily_summaries(entries: DataFrame) -> DataFrame:
    """One row per UTC arrival day and application; redelivered copies count once."""
    rows = entries.select(
        *RECORD_ID, "appName", F.to_date("record_ts").alias("day"), prop_str("srcip").alias("source"),
        seconds_between(F.col("record_ts"), F.col("timestamp")).cast("double").alias("lag"),
    )
    return rows.distinct().groupBy("day", "appName").agg(
        F.count(F.lit(1)).alias("entries"),
        F.hll_sketch_agg("source", ADDRESS_BITS).alias("sources"),
        F.kll_sketch_agg_double("lag", LAGS_KEPT).alias("lags"),
    )


def save_summaries(summaries: DataFrame, path: str) -> None:
    """Write summaries by day; days saved before stay as they are unless they are given again."""
    out = summaries.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    out.partitionBy("day").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY).parquet(path)


def over_days(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Per ``last_day`` with entries and application: what the ``days`` days up to it add up to.

    ``sources`` is the number of distinct addresses, ``lag_p50`` and ``lag_p95`` are
    lags in seconds that occurred.
    """
    last = summaries.select(F.col("day").alias("last_day")).distinct()
    reached = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("last_day")
    merged = summaries.select("appName", "entries", "sources", "lags", reached).join(last, "last_day").groupBy("last_day", "appName").agg(
        F.sum("entries").alias("entries"), F.hll_union_agg("sources").alias("sources"), F.kll_merge_agg_double("lags").alias("lags")
    )
    lag = [F.kll_sketch_get_quantile_double("lags", F.lit(share)).alias(name) for name, share in (("lag_p50", 0.5), ("lag_p95", 0.95))]
    return merged.select("last_day", "appName", "entries", F.hll_sketch_estimate("sources").alias("sources"), *lag)
