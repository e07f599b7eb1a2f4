"""Rendering structured firewall events as syslog wire lines.

The inverse of parsing:

    sender_ip|<PRI>1 TIME HOST APP PROCID MSGID - key=value ...

PRI packs facility * 8 + severity; TIME is the event time cut to whole
seconds in UTC; a missing app, process id or message id is written as '-'.
Pairs follow in a fixed order, numbers and addresses bare, other text in
double quotes, written as is; a pair whose value is null is left out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

# The pairs of a firewall event line, in line order: (key in the line,
# source column, quoted).
FIREWALL_PAIRS = [
    ("eventtime", "eventtime", False),
    ("logid", "logid", True),
    ("type", "type", True),
    ("subtype", "subtype", True),
    ("level", "level", True),
    ("srcip", "srcip", False),
    ("srcport", "srcport", False),
    ("dstIp", "dstip", False),
    ("dstPort", "dstport", False),
    ("action", "action", True),
]


def nil(value: Column) -> Column:
    """A header token, or the syslog nil value '-' when it is null."""
    return F.coalesce(value, F.lit("-"))


def pair_text(key: str, value: Column, quoted: bool) -> Column:
    """``key=value`` or ``key="value"``; null when the value is null."""
    v = value.cast("string")
    if quoted:
        return F.concat(F.lit(f'{key}="'), v, F.lit('"'))
    return F.concat(F.lit(f"{key}="), v)


def header_text(
    sender: Column,
    priority: Column,
    ts: Column,
    host: Column,
    app: Column,
    proc: Column,
    msg: Column,
) -> Column:
    """The header up to and including the nil structured-data token."""
    return F.concat(
        sender,
        F.lit("|<"),
        priority.cast("string"),
        F.lit(">1 "),
        F.date_format(ts, LINE_TIME_FORMAT),
        F.lit(" "),
        host,
        F.lit(" "),
        nil(app),
        F.lit(" "),
        nil(proc),
        F.lit(" "),
        nil(msg),
        F.lit(" -"),
    )


def firewall_line(pairs: list[tuple[str, Column, bool]], **header: Column) -> Column:
    """Header, one space, then the non-null pairs joined by single spaces."""
    body = F.concat_ws(" ", *[pair_text(k, v, q) for k, v, q in pairs])
    return F.concat(header_text(**header), F.lit(" "), body)


def event_line() -> Column:
    """The wire line of a row shaped like the traffic_events table."""
    return firewall_line(
        [(k, F.col(c), q) for k, c, q in FIREWALL_PAIRS],
        sender=F.col("sender_ip"),
        priority=F.col("facility_code") * 8 + F.col("severity_code"),
        ts=F.col("event_ts"),
        host=F.col("host_name"),
        app=F.col("app_name"),
        proc=F.col("proc_id"),
        msg=F.col("msg_id"),
    )
