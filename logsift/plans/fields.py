"""Search and field-browser queries over parsed entries.

What a store's search box and field browser offer, as DataFrame plans:
property catalogues and value counts, typed flattening, exact filters,
token search, grouped metrics, histograms and the newest entries.

Aggregations over properties explode the map into one row per key.  Given
one entry per record and ``distinct=False`` they count on the map side; else
they drop redelivered copies of every exploded row first.  Row-returning
queries filter and narrow the entries; copies among the few rows left are the
caller's to drop.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.pairs import bind
from logsift.functions.props import prop, prop_num, prop_str
from logsift.functions.text import search_tokens
from logsift.operators.topk import top_k_per_group
from logsift.schema import ENTRY_FIELDS, RECORD_ID

HEADER_FIELDS = [f for f in ENTRY_FIELDS if f != "properties"]


def exploded_properties(entries: DataFrame, distinct: bool = True) -> DataFrame:
    """One row per (record, property key) with the key's ``str`` and ``num``."""
    rows = entries.select(*RECORD_ID, F.explode("properties").alias("key", "v")).select(
        *RECORD_ID, "key", F.col("v.str").alias("str"), F.col("v.num").alias("num")
    )
    return rows.distinct() if distinct else rows


def field_catalog(entries: DataFrame, distinct: bool = True) -> DataFrame:
    """Property keys with how many entries hold them as number and as text."""
    p = exploded_properties(entries, distinct)
    return (
        p.groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count("num").alias("num_count"),
            F.count("str").alias("str_count"),
        )
        .withColumn("mixed", (F.col("num_count") > 0) & (F.col("str_count") > 0))
    )


def plain_number(num: Column) -> Column:
    """A double as decimal text in full: no exponent, no trailing '.0' on whole numbers."""
    text = num.cast("string")
    return (
        F.when((F.abs(num) < 2**53) & (num % 1 == 0), num.cast("bigint").cast("string"))
        .when(~text.contains("E"), text)
        .otherwise(bind(text, _without_exponent))
    )


def _without_exponent(text: Column) -> Column:
    """The shortest digits that name a double, with their point moved to its place."""
    digits = F.regexp_extract(text, r"^-?(\d+)", 1)
    fraction = F.regexp_extract(text, r"\.(\d+)", 1)
    moved = F.regexp_extract(text, r"E(-?\d+)", 1).cast("int")
    whole = F.length(digits) + moved  # digits before the point
    shifted = F.concat(F.repeat(F.lit("0"), F.greatest(-whole, F.lit(0))), digits, fraction, F.repeat(F.lit("0"), F.greatest(whole, F.lit(0))))
    at = F.greatest(whole, F.lit(0))
    number = F.concat(F.ltrim(F.substring(shifted, F.lit(1), at), F.lit("0")), F.lit("."), F.rtrim(F.substring(shifted, at + 1, F.length(shifted)), F.lit("0")))
    number = F.regexp_replace(F.regexp_replace(number, r"\.$", ""), r"^(\.|$)", "0$1")
    return F.concat(F.when(text.startswith("-"), "-").otherwise(""), number)


def property_value_top(entries: DataFrame, k: int = 5, distinct: bool = True) -> DataFrame:
    """Per property key, its k most frequent (kind, value) pairs."""
    values = exploded_properties(entries, distinct).groupBy("key", "str", "num").agg(F.count(F.lit(1)).alias("entries"))
    counted = values.select(  # numbers are written out once per value, not once per entry
        "key",
        F.when(F.col("num").isNotNull(), F.lit("num")).otherwise(F.lit("str")).alias("kind"),
        F.coalesce(F.col("str"), plain_number(F.col("num"))).alias("value"),
        "entries",
    )
    ranked = top_k_per_group(
        counted,
        ["key"],
        [F.col("entries").desc(), F.col("kind").asc(), F.col("value").asc()],
        k,
        identity=["kind", "value"],
    )
    return ranked.select("key", F.col("rank").cast("int").alias("rank"), "kind", "value", "entries")


def numeric_property_stats(entries: DataFrame, distinct: bool = True) -> DataFrame:
    """Count, min, max, sum and mean of every numeric property key."""
    p = exploded_properties(entries, distinct).where(F.col("num").isNotNull())
    return p.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("num").alias("min_v"),
        F.max("num").alias("max_v"),
        F.sum("num").alias("sum_v"),
        (F.sum("num") / F.count(F.lit(1))).alias("mean_v"),
    )


def key_case_clashes(entries: DataFrame, distinct: bool = True) -> DataFrame:
    """Property keys that differ only in ASCII letter case, with entry counts."""
    keys = entries.select(*RECORD_ID, F.explode(F.map_keys("properties")).alias("key"))
    if distinct:
        keys = keys.distinct()
    per_key = keys.groupBy("key").agg(F.count(F.lit(1)).alias("entries"))
    folded = per_key.withColumn("folded", F.lower("key"))
    group = Window.partitionBy("folded")
    return (
        folded.withColumn("_keys", F.count(F.lit(1)).over(group))
        .where(F.col("_keys") >= 2)
        .select("folded", "key", "entries")
    )


DEFAULT_FLATTEN_KEYS = ["srcip", "srcport", "dstIp", "dstPort", "action"]


def flatten_fields(entries: DataFrame, keys: list[str] = DEFAULT_FLATTEN_KEYS) -> DataFrame:
    """Header fields plus ``<key>_str`` and ``<key>_num`` columns per property key.

    Column names ignore case while keys do not, so two requested keys that
    differ only in case are refused.
    """
    seen: dict[str, str] = {}
    for k in keys:
        other = seen.get(k.lower())
        if other is not None and other != k:
            raise ValueError(f"property keys {other!r} and {k!r} differ only in case")
        seen[k.lower()] = k
    cols = []
    for k in dict.fromkeys(keys):
        cols += [prop_str(k).alias(f"{k}_str"), prop_num(k).alias(f"{k}_num")]
    return entries.select(*RECORD_ID, "timestamp", "sourceIp", "hostName", *cols)


@dataclass(frozen=True)
class Condition:
    """A filter on a header field or a property key.

    ``op`` is one of 'eq', 'in', 'between', 'exists', 'not_exists'.  On a
    property, a text value compares with the property's text and a number
    with its number, so '80' never equals 80.
    """

    field: str
    op: str
    value: Any = None
    hi: Any = None

    def column(self) -> Column:
        header = self.field in HEADER_FIELDS
        target = F.col(self.field) if header else prop(self.field)
        if self.op == "exists":
            return target.isNotNull()
        if self.op == "not_exists":
            return target.isNull()
        values = list(self.value) if self.op == "in" else [self.value]
        if self.op == "between":
            values = [self.value, self.hi]
        if not header:
            numeric = all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in values)
            texts = all(isinstance(v, str) for v in values)
            if not (numeric or texts):
                raise ValueError(f"values for {self.field!r} must be all numbers or all texts")
            if self.op == "between" and not numeric:
                raise ValueError("between takes numbers")
            target = target["num"] if numeric else target["str"]
        if self.op == "eq":
            return target == F.lit(self.value)
        if self.op == "in":
            return target.isin(values)
        if self.op == "between":
            return target.between(F.lit(self.value), F.lit(self.hi))
        raise ValueError(f"unknown operator {self.op!r}")


DEFAULT_CONDITIONS = (
    Condition("action", "eq", "Denied"),
    Condition("dstPort", "between", 1, 1023),
    Condition("hostName", "eq", "fw-core-01"),
)


def condition_keys(conditions) -> list[str]:
    """Property keys that a list of conditions reads."""
    return sorted({c.field for c in conditions if c.field not in HEADER_FIELDS})


def filter_fields(entries: DataFrame, conditions=DEFAULT_CONDITIONS) -> DataFrame:
    """Entries meeting every condition (AND)."""
    cond = F.lit(True)
    for c in conditions:
        cond = cond & F.coalesce(c.column(), F.lit(False))
    return entries.where(cond).select(*RECORD_ID, "timestamp", "message")


def search_text(
    entries: DataFrame, terms=("denied", "10.50.0.62"), mode: str = "all", field: str = "message"
) -> DataFrame:
    """Entries whose field holds all (or any) of the terms as search tokens.

    Only texts that contain the terms at all are split into tokens.
    """
    wanted = sorted({t.lower() for t in terms})
    tokens = search_tokens(F.col(field))
    held = [F.contains(F.lower(field), F.lit(term)) for term in wanted]
    if mode == "all":
        hit = F.size(F.array_intersect(tokens, F.array(*[F.lit(t) for t in wanted]).cast("array<string>"))) == len(wanted)
    elif mode == "any":
        hit = F.arrays_overlap(tokens, F.array(*[F.lit(t) for t in wanted]))
    else:
        raise ValueError("mode is 'all' or 'any'")
    near = reduce(and_ if mode == "all" else or_, held, F.lit(mode == "all"))
    return entries.where(F.when(near, hit).otherwise(False)).select(*RECORD_ID, field)


def field_value(name: str, kind: str = "str") -> Column:
    """A header field by name, else a property's text (kind 'str') or number."""
    if name in HEADER_FIELDS:
        return F.col(name)
    return prop_num(name) if kind == "num" else prop_str(name)


def aggregate_by_field(
    entries: DataFrame,
    by: tuple[str, ...] = ("hostName", "action"),
    metric: str = "dstPort",
    metric_name: str = "port",
    k: int = 20,
    distinct: bool = True,
) -> DataFrame:
    """Count, distinct senders and min/max/sum/avg of a numeric field per group; top k.

    Groups rank by entry count descending, then the group fields ascending
    with nulls first; ranks start at 1.
    """
    cols = [field_value(b).alias(b) for b in by] + [
        "sourceIp",
        field_value(metric, "num").alias("_m"),
    ]
    rows = entries.select(*RECORD_ID, *cols)
    if distinct:
        rows = rows.distinct()
    grouped = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("sourceIp").alias("sources"),
        F.min("_m").alias(f"min_{metric_name}"),
        F.max("_m").alias(f"max_{metric_name}"),
        F.sum("_m").alias(f"sum_{metric_name}"),
        F.avg("_m").alias(f"avg_{metric_name}"),
    )
    order = [F.col("n").desc()] + [F.col(b).asc_nulls_first() for b in by]
    top = grouped.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def time_histogram(
    entries: DataFrame, interval: str = "1 hour", by: str | None = "severity", distinct: bool = True
) -> DataFrame:
    """Entries per epoch-aligned UTC time bucket, optionally split by a field."""
    cols = [F.window("timestamp", interval).start.alias("bucket_start")]
    if by:
        cols.append(field_value(by).alias(by))
    rows = entries.select(*RECORD_ID, *cols)
    if distinct:
        rows = rows.distinct()
    keys = ["bucket_start"] + ([by] if by else [])
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def latest_entries(entries: DataFrame, n: int = 100, where: Column | None = None) -> DataFrame:
    """The newest n entries by stated time, then message, then record identity.

    Redelivered copies count once.  The time of the n-th newest entry is found
    without the messages, so only those from that second on are compared whole.
    """
    df = entries if where is None else entries.where(where)
    order = [F.col("timestamp").desc(), F.col("message").asc(), *[F.col(c).asc() for c in RECORD_ID]]
    newest = df.select(*RECORD_ID, "timestamp").distinct().orderBy(F.col("timestamp").desc()).limit(n)
    since = newest.agg(F.min("timestamp")).scalar()
    late = df.where(F.col("timestamp") >= since).select(*RECORD_ID, "timestamp", "message").distinct()
    top = late.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        *RECORD_ID,
        "timestamp",
        "message",
    )
