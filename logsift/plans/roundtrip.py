"""Rendering firewall events to lines and checking that they parse back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions import codes, render
from logsift.functions.props import prop
from logsift.operators.parse import classify_lines


def render_lines(events: DataFrame) -> DataFrame:
    """One wire line per distinct event (identical exported copies count once)."""
    return events.distinct().select("event_id", render.event_line().alias("line"))


def _same(parsed: Column, expected: Column) -> Column:
    return parsed.eqNullSafe(expected)


def _prop_same(key: str, column: str, quoted_text: bool) -> Column:
    value = F.col(column)
    got = prop(key)
    if quoted_text:
        return value.isNull() | _same(got["str"], value.cast("string"))
    if column in ("srcip", "dstip"):
        return value.isNull() | _same(got["str"], value)
    return value.isNull() | _same(got["num"], value.cast("double"))


def roundtrip_mismatches(events: DataFrame) -> DataFrame:
    """Events whose rendered line does not parse back to the event's own fields.

    The reason is the reject reason when the line gives no entry, else
    'field_mismatch'.
    """
    lines = events.distinct().withColumn("line", render.event_line())
    parsed = classify_lines(lines, line="line")
    same = (
        _same(F.col("sourceIp"), F.col("sender_ip"))
        & _same(F.col("facility"), codes.facility_of_code(F.col("facility_code")))
        & _same(F.col("severity"), codes.severity_of_code(F.col("severity_code")))
        & _same(F.col("timestamp"), F.date_trunc("second", F.col("event_ts")))
        & _same(F.col("hostName"), F.col("host_name"))
        & _same(F.col("appName"), render.nil(F.col("app_name")))
        & _same(F.col("procId"), render.nil(F.col("proc_id")))
        & _same(F.col("msgId"), render.nil(F.col("msg_id")))
    )
    for key, column, quoted in render.FIREWALL_PAIRS:
        same = same & _prop_same(key, column, quoted)
    reason = F.when(F.col("reason").isNotNull(), F.col("reason")).when(
        ~F.coalesce(same, F.lit(False)), F.lit("field_mismatch")
    )
    return parsed.select("event_id", reason.alias("reason")).where(F.col("reason").isNotNull())
