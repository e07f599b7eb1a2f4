"""The parse job: lines to typed entries, or to rejects with a reason.

A line gives an entry exactly when no reject reason applies.  The reasons,
first match wins:

``empty``          null or zero-length line
``no_header``      the header pattern does not match at the start
``bad_priority``   priority 192 or more, so the facility has no name
``no_payload``     the line ends exactly where the header match ends
``bad_timestamp``  the header time names no real instant (30 February, hour 24)

The parse is one narrow stage.  The header pattern runs once per line; its
match is split into fields.  The pair pattern runs once per payload, and the
key list once per line, each in its own projection (Catalyst keeps
them apart rather than copy a regular expression).  All parsed columns come
out of a single generator, so filters on them stay above it and Catalyst
cannot copy the regular expressions into pushed-down predicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions import codes, header, pairs, text
from logsift.schema import ENTRY_FIELDS, RECORD_ID

_HEAD = "_header_match"
_TOKENS = "_header_tokens"
_PRIORITY = "_header_priority"
_TIME = "_header_time"
_PAIRS = "_pair_matches"
_KEYS = "_pair_keys"
_PROPS = "_pair_properties"


def _reason(line: Column, head: Column, priority: Column, ts: Column) -> Column:
    return (
        F.when(line.isNull() | (F.length(line) == 0), F.lit("empty"))
        .when(head == "", F.lit("no_header"))
        .when(priority > codes.MAX_PRIORITY, F.lit("bad_priority"))
        .when(F.length(line) == F.length(head), F.lit("no_payload"))
        .when(ts.isNull(), F.lit("bad_timestamp"))
    )


def classify_lines(
    df: DataFrame,
    line: str = "line",
    properties: bool = True,
    payload: bool = False,
    keys: list[str] | None = None,
) -> DataFrame:
    """Add the parse outcome and the entry fields to every row.

    Adds ``reason`` (null for an entry) and the entry fields ``sourceIp``,
    ``facility``, ``severity``, ``message``, ``timestamp``, ``hostName``,
    ``appName``, ``procId``, ``msgId``; ``properties`` when asked for, and
    ``payload`` (the text after the header and one more character) when
    asked for.  With ``keys``, the property map holds only those keys (with
    the same values as the full map): pairs of other keys are dropped before
    they are typed, which saves most of the work when a report needs few.
    Fields of a reject are meaningless.  Other columns pass through.  Works
    on batch and streaming frames alike.
    """
    staged = df.withColumn(_HEAD, header.header_match(F.col(line)))
    ln, head, tokens = F.col(line), F.col(_HEAD), F.col(_TOKENS)
    staged = staged.withColumn(_TOKENS, header.header_tokens(head))
    staged = staged.withColumns({_PRIORITY: header.priority_of(tokens), _TIME: header.time_of(tokens)})
    if properties:
        matches = pairs.pair_matches(header.payload_after(ln, head))
        if keys is not None:
            wanted = F.array(*[F.lit(k) for k in sorted(set(keys))]).cast("array<string>")
            matches = F.filter(matches, lambda m: F.array_contains(wanted, pairs.pair_key(m)))
        staged = staged.withColumn(_PAIRS, matches)
        staged = staged.withColumn(_KEYS, pairs.pair_keys(F.col(_PAIRS)))
        staged = staged.withColumn(_PROPS, pairs.properties_from_matches(F.col(_PAIRS), F.col(_KEYS)))
    priority, ts = F.col(_PRIORITY), F.col(_TIME)
    body = header.payload_after(ln, head)
    fields = [
        _reason(ln, head, priority, ts).alias("reason"),
        header.sender_of(tokens).alias("sourceIp"),
        codes.facility_name(priority).alias("facility"),
        codes.severity_name(priority).alias("severity"),
        ln.alias("message"),
        ts.alias("timestamp"),
        header.token(tokens, 2).alias("hostName"),
        header.token(tokens, 3).alias("appName"),
        header.token(tokens, 4).alias("procId"),
        header.token(tokens, 5).alias("msgId"),
    ]
    if properties:
        fields.append(F.col(_PROPS).alias("properties"))
    if payload:
        fields.append(body.alias("payload"))
    keep = [F.col(c) for c in df.columns if c != line] + [ln]
    return staged.select(*keep, F.inline(F.array(F.struct(*fields))))


def entries_from_lines(classified: DataFrame, line: str = "line") -> DataFrame:
    """Rows of :func:`classify_lines` that gave an entry, without ``reason``.

    The raw line stays as ``message``.
    """
    return classified.where(F.col("reason").isNull()).drop("reason", line)


def rejects_from_lines(classified: DataFrame, line: str = "line") -> DataFrame:
    """Rows of :func:`classify_lines` that gave no entry: other columns, value and reason."""
    drop = set(ENTRY_FIELDS) | {"payload", "reason", line}
    keep = [c for c in classified.columns if c not in drop]
    return classified.where(F.col("reason").isNotNull()).select(
        *keep, F.col(line).alias("value"), "reason"
    )


def decode_records(records: DataFrame, line: str = "line") -> DataFrame:
    """Transport records to (identity, record_ts, line); value decoded as UTF-8."""
    return records.select(
        *RECORD_ID,
        F.col("timestamp").alias("record_ts"),
        text.decode_utf8(F.col("value")).alias(line),
    )


def parse_records(
    records: DataFrame, properties: bool = True, payload: bool = False, keys: list[str] | None = None
) -> DataFrame:
    """Decode and classify transport records.

    Output: ``topic, partition, offset, record_ts``, the entry fields and
    ``reason``.  Deduplication by record identity is left to the caller, who
    knows which columns it needs and can shuffle only those.
    """
    return classify_lines(decode_records(records), properties=properties, payload=payload, keys=keys)


def entry_columns(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Select identity, arrival time and the entry fields in their usual order."""
    cols = RECORD_ID + ["record_ts"] + ENTRY_FIELDS + (extra or [])
    return df.select(*cols)
