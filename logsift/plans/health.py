"""Ingest validation: parse outcomes, rejects, redeliveries, offsets, lag.

These reports watch the transport and the senders rather than the traffic
itself.  All of them are aggregations with map-side combining; the ordered
offset scan works per bounded offset bucket so that no topic partition,
however large, is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.text import decode_utf8, invalid_utf8_bytes, is_valid_utf8
from logsift.schema import RECORD_ID

OFFSET_BUCKET = 1 << 20


def parse_outcomes(classified: DataFrame) -> DataFrame:
    """Rows per outcome: 'entry' or a reject reason, with n > 0."""
    return classified.groupBy(F.coalesce("reason", F.lit("entry")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("n")
    )


def reject_summary(classified: DataFrame) -> DataFrame:
    """Rejects per arrival day and reason with the share of that day's records.

    ``classified`` holds one row per distinct record with ``record_ts`` and
    ``reason``.  Counting per (day, outcome) first leaves a handful of rows
    per day for the per-day total.
    """
    per = classified.groupBy(
        F.to_date("record_ts").alias("day"), F.col("reason")
    ).agg(F.count(F.lit(1)).alias("n"))
    day = Window.partitionBy("day")
    return (
        per.withColumn("records", F.sum("n").over(day))
        .where(F.col("reason").isNotNull())
        .select(
            "day",
            "reason",
            F.col("n").alias("rejects"),
            "records",
            (F.col("n") / F.col("records")).alias("share"),
        )
    )


def redelivered_records(records: DataFrame) -> DataFrame:
    """Record identities delivered more than once, with their number of copies."""
    return (
        records.groupBy(*RECORD_ID)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def offset_gaps(records: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Missing offsets between consecutive present offsets of each topic partition.

    Offsets are ordered within buckets of ``bucket`` consecutive offsets, so
    each ordered group is bounded; gaps that span buckets are found from
    each bucket's smallest and largest offset, of which there are few.
    """
    present = records.select(
        "topic", "partition", "offset", F.floor(F.col("offset") / bucket).alias("_bucket")
    ).distinct()
    inner = Window.partitionBy("topic", "partition", "_bucket").orderBy("offset")
    within = present.select(
        "topic", "partition", F.lag("offset").over(inner).alias("a"), F.col("offset").alias("b")
    )
    spans = present.groupBy("topic", "partition", "_bucket").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi")
    )
    outer = Window.partitionBy("topic", "partition").orderBy("_bucket")
    across = spans.select(
        "topic", "partition", F.lag("hi").over(outer).alias("a"), F.col("lo").alias("b")
    )
    pairs = within.unionByName(across).where(
        F.col("a").isNotNull() & (F.col("b") > F.col("a") + 1)
    )
    return pairs.select(
        "topic",
        "partition",
        (F.col("a") + 1).alias("gap_start"),
        (F.col("b") - 1).alias("gap_end"),
        (F.col("b") - F.col("a") - 1).alias("missing"),
    )


def committed_positions(offsets: DataFrame, group: str | None = None) -> DataFrame:
    """Latest commit per (group_id, topic, partition); ties by the larger offset."""
    df = offsets if group is None else offsets.where(F.col("group_id") == group)
    return df.groupBy("group_id", "topic", "partition").agg(
        F.max_by("committed_offset", F.struct("committed_at", "committed_offset")).alias("committed")
    )


def partition_ends(records: DataFrame) -> DataFrame:
    """One past the largest offset of each topic partition."""
    return records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def consumer_lag(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """How far each group's committed position trails the partition end."""
    committed = committed_positions(offsets)
    return committed.join(partition_ends(records), ["topic", "partition"], "left").select(
        "group_id",
        "topic",
        "partition",
        "committed",
        "end_offset",
        (F.col("end_offset") - F.col("committed")).alias("lag"),
    )


def invalid_utf8_records(records: DataFrame) -> DataFrame:
    """Records whose value is not valid UTF-8, with the repaired text and bad byte count.

    The bad bytes are counted only in the invalid records, which are selected first.
    """
    bad = records.where(F.col("value").isNotNull() & ~is_valid_utf8(F.col("value")))
    return bad.select(
        *RECORD_ID,
        decode_utf8(F.col("value")).alias("decoded"),
        invalid_utf8_bytes(F.col("value")).alias("bad_bytes"),
    )


def partition_throughput(records: DataFrame) -> DataFrame:
    """Records, bytes and offset range per topic partition and arrival hour.

    ``records`` holds one row per record with the size of its value in ``bytes``.
    """
    return records.groupBy(
        "topic", "partition", F.date_trunc("hour", "timestamp").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.coalesce("bytes", F.lit(0))).cast("long").alias("bytes"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )


def repeated_lines(records: DataFrame) -> DataFrame:
    """Decoded lines found at two or more distinct record identities."""
    return (
        records.where(F.col("value").isNotNull())
        .groupBy(decode_utf8(F.col("value")).alias("line"))
        .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_offset_ts"))
        .where(F.col("copies") >= 2)
    )


def backfill_overlap(archive: DataFrame, records: DataFrame) -> DataFrame:
    """Texts present both in the relay archive and on the stream, with counts.

    ``archive`` holds distinct archive lines, ``records`` distinct stream
    records.  Archive texts lose one trailing CR, stream texts one trailing
    CR LF or LF; both sides are counted per text before the join.
    """
    a = archive.groupBy(F.regexp_replace("value", r"\r\z", "").alias("line")).agg(
        F.count(F.lit(1)).alias("archive_n")
    )
    s = (
        records.where(F.col("value").isNotNull())
        .groupBy(F.regexp_replace(decode_utf8(F.col("value")), r"\r?\n\z", "").alias("line"))
        .agg(F.count(F.lit(1)).alias("stream_n"))
    )
    return a.join(s, "line")


def sender_reject_reasons(classified: DataFrame, distinct: bool = True) -> DataFrame:
    """Rejected lines per sender prefix and reason, with the smallest line as a sample.

    The sender is the text before the first '|' of a rejected line (null when
    the line has none), so a misconfigured device shows up by its address
    without reading the quarantine row by row.
    """
    rows = classified.where(F.col("reason").isNotNull()).select(
        *RECORD_ID,
        F.when(F.col("line").contains("|"), F.substring_index("line", "|", 1)).alias("sender"),
        "reason",
        F.col("line"),
    )
    if distinct:
        rows = rows.distinct()
    return rows.groupBy("sender", "reason").agg(
        F.count(F.lit(1)).alias("rejects"), F.min("line").alias("sample_line")
    )
