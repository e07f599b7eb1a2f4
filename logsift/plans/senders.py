"""Per-sender and fleet overview reports over parsed entries.

All of these are aggregations that combine map-side, so a sender that sends
a large share of all records costs no more than its rows.  Inputs may hold
redelivered copies (``distinct=True`` removes them on the narrow rows).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions.codes import SEVERE_NAMES
from logsift.schema import RECORD_ID


def _rows(entries: DataFrame, cols: list, distinct: bool) -> DataFrame:
    if not distinct:
        return entries.select(*cols)
    return entries.select(*RECORD_ID, *cols).distinct()


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def severity_facility_matrix(entries: DataFrame, distinct: bool = True) -> DataFrame:
    """Entries, distinct senders and distinct apps per (facility, severity)."""
    r = _rows(entries, ["facility", "severity", "sourceIp", "appName"], distinct)
    return r.groupBy("facility", "severity").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("sourceIp").alias("senders"),
        F.count_distinct("appName").alias("apps"),
    )


def sender_activity(classified: DataFrame, distinct: bool = True) -> DataFrame:
    """Per sender: volume, severe entries, hosts, first and last arrival, rejects.

    ``classified`` holds parsed records, entries and rejects alike (with
    ``reason``, ``line`` and the entry fields).  A reject belongs to a sender
    when its line starts with the sender's address and '|'.  Entries and
    rejects are counted in one aggregation keyed by that address, so the
    records are parsed once.
    """
    entry = F.col("reason").isNull()
    sender = F.when(entry, F.col("sourceIp")).when(
        F.col("line").contains("|"), F.substring_index("line", "|", 1)
    )
    rows = classified.select(
        *RECORD_ID,
        sender.alias("sourceIp"),
        entry.alias("is_entry"),
        F.when(entry, F.col("severity").isin(SEVERE_NAMES)).alias("severe"),
        F.when(entry, F.col("hostName")).alias("hostName"),
        F.when(entry, F.col("record_ts")).alias("record_ts"),
    ).where(F.col("sourceIp").isNotNull())
    if distinct:
        rows = rows.distinct()
    per = rows.groupBy("sourceIp").agg(
        F.count_if("is_entry").alias("entries"),
        F.count_if("severe").alias("severe"),
        F.count_distinct("hostName").alias("hosts"),
        F.min("record_ts").alias("first_seen"),
        F.max("record_ts").alias("last_seen"),
        F.count_if(~F.col("is_entry")).alias("rejects"),
    )
    return per.where(F.col("entries") > 0)


def silent_senders(
    entries: DataFrame,
    as_of: dt.datetime,
    quiet_seconds: int = 6 * 3600,
    distinct: bool = True,
) -> DataFrame:
    """Senders whose last arrival before ``as_of`` is more than ``quiet`` ago."""
    moment = F.lit(as_of).cast("timestamp")
    r = _rows(entries.where(F.col("record_ts") < moment), ["sourceIp", "record_ts"], distinct)
    per = r.groupBy("sourceIp").agg(
        F.max("record_ts").alias("last_seen"), F.count(F.lit(1)).alias("entries")
    )
    cutoff = moment - F.make_interval(secs=F.lit(quiet_seconds))
    return per.where(F.col("last_seen") < cutoff).select(
        "sourceIp",
        "last_seen",
        seconds_between(moment, F.col("last_seen")).alias("silent_for_s"),
        "entries",
    )


def late_arrivals(entries: DataFrame, distinct: bool = True) -> DataFrame:
    """Entries that arrive on a later UTC day than their event, per (event day, arrival day)."""
    r = _rows(entries, ["timestamp", "record_ts"], distinct)
    d = r.select(
        F.to_date("timestamp").alias("event_date"),
        F.to_date("record_ts").alias("ingest_date"),
        seconds_between(F.col("record_ts"), F.col("timestamp")).alias("late_s"),
    ).where(F.col("ingest_date") > F.col("event_date"))
    return d.groupBy("event_date", "ingest_date").agg(
        F.count(F.lit(1)).alias("n"), F.max("late_s").alias("max_late_s")
    )


def sender_clock_skew(entries: DataFrame, distinct: bool = True) -> DataFrame:
    """Per sender, arrival minus stated time: mean, extremes, ahead and late counts."""
    r = _rows(entries, ["sourceIp", "timestamp", "record_ts"], distinct)
    s = r.select("sourceIp", seconds_between(F.col("record_ts"), F.col("timestamp")).alias("skew"))
    return s.groupBy("sourceIp").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("skew").alias("avg_skew_s"),
        F.min("skew").alias("min_skew_s"),
        F.max("skew").alias("max_skew_s"),
        F.count_if(F.col("skew") < 0).alias("ahead"),
        F.count_if(F.col("skew") > 60).alias("late"),
    )


def latest_per_sender(entries: DataFrame) -> DataFrame:
    """Each sender's entry with the greatest stated time.

    Ties go to the later arrival, then the smallest record identity.  A
    minimum over a struct whose leading fields are negated times is an
    ordinary aggregate, so it combines map-side for hot senders, and
    redelivered copies cannot change it, so they need not be dropped first.
    """
    best = entries.groupBy("sourceIp").agg(
        F.min(
            F.struct(
                (-F.unix_micros("timestamp")).alias("neg_ts"),
                (-F.unix_micros("record_ts")).alias("neg_arrival"),
                *RECORD_ID,
                "timestamp",
                "severity",
                "message",
            )
        ).alias("b")
    )
    return best.select(
        "sourceIp",
        *[F.col(f"b.{c}").alias(c) for c in RECORD_ID],
        F.col("b.timestamp").alias("timestamp"),
        F.col("b.severity").alias("severity"),
        F.col("b.message").alias("message"),
    )
