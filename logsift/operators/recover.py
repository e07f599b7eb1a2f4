"""Rejected lines that are valid syslog in a form the parser doesn't know.

Two forms are recovered, each with an optional ``sender|`` before it: any
message that RFC 5424 allows, and the older ``<PRI>Mmm dd hh:mm:ss host tag[pid]:
text``, whose time lacks a year and a zone.  It is read as UTC in the year that
brings it nearest to the record's arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions import codes, pairs
from logsift.schema import ENTRY_FIELDS, RECORD_ID

_SENDER = r"(?s)^(?:([^ |]+)\|)?<(\d{1,3})>"
_CLOCK = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_NAME = r'[!-~&&[^=\]"]]{1,32}'
#: One element of structured data; quotes, backslashes and brackets in values are escaped.
SD_ELEMENT = rf'\[({_NAME})(?: {_NAME}="(?:[^"\\\]]++|\\[\s\S])*+")*\]'
# Groups: 1 sender, 2 priority, 3 time, 4 its date and clock, 5 its zone, 6 host, 7 app, 8 process id, 9 message id, 10 the rest.
RFC5424 = (
    _SENDER + rf"1 (-|(\d{{4}}-\d\d-\d\dT{_CLOCK}(?:\.\d{{1,6}})?)(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d))"
    r" ([!-~]{1,255}) ([!-~]{1,48}) ([!-~]{1,128}) ([!-~]{1,32})"
    rf"( (?:-|(?:{SD_ELEMENT.replace('(' + _NAME + ')', _NAME)})+)(?: .*)?)$(?!\n)"
)
# Groups: 1 sender, 2 priority, 3 month, 4 day, 5 clock, 6 host, 7 tag, 8 process id, 9 text.
RFC3164 = (
    _SENDER + r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ( [1-9]|[12]\d|3[01])"
    rf" ({_CLOCK}) ([^ ]+) ([^ \[:]+)(?:\[([^\]]+)\])?: (.*)$(?!\n)"
)
MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"


def _zoned_time(local: Column, zone: Column) -> Column:
    """An instant from a local time and its zone, which may be up to a day off; null if the date doesn't exist."""
    minutes = zone.substr(2, 2).try_cast("int") * 60 + zone.substr(5, 2).try_cast("int")
    shift = F.when(zone == "Z", 0).when(zone.startswith("-"), -minutes).otherwise(minutes)
    return F.timestamp_micros(F.unix_micros(F.concat(local, F.lit("Z")).try_cast("timestamp")) - shift.cast("bigint") * 60_000_000)


def _nearest_time(month: Column, day: Column, clock: Column, arrival: Column) -> Column:
    """The instant nearest to ``arrival`` with this date and clock; 29 February only counts in leap years."""
    number = F.call_function("instr", F.lit(MONTHS), month) / 3 + 1  # names begin at places 1, 4, 7
    date = F.concat(F.lit("-"), F.lpad(number.cast("int").cast("string"), 2, "0"), F.lit("-"), F.lpad(F.trim(day), 2, "0"), F.lit("T"), clock, F.lit("Z"))
    years = F.sequence(F.year(arrival) - 8, F.year(arrival) + 8)
    times = F.filter(F.transform(years, lambda y: F.concat(y.cast("string"), date).try_cast("timestamp")), lambda t: t.isNotNull())
    distances = F.transform(times, lambda t: F.struct(F.abs(F.unix_micros(t) - F.unix_micros(arrival)).alias("off"), t.alias("time")))
    return F.array_min(distances)["time"]


def recover(rejects: DataFrame) -> DataFrame:
    """Entries of the rejects that hold valid syslog, with their ``format`` and ``record_ts``.

    ``rejects`` has the record's identity, ``record_ts`` and ``value`` (text).  All
    of a line must fit its form, its priority be at most 191, and its date exist.
    """
    line = F.col("value")

    def groups(pattern: str, n: int) -> Column:
        return F.when(line.rlike(pattern), F.array(*[F.regexp_extract(line, pattern, k) for k in range(1, n + 1)]))

    # A generator keeps the patterns from being run again for every column below.
    matched = rejects.where(line.contains("<")).select(
        *RECORD_ID, "record_ts", "value", F.inline(F.array(F.struct(groups(RFC5424, 10).alias("new"), groups(RFC3164, 9).alias("old"))))
    )
    new, old = (lambda k: F.col("new")[k - 1]), (lambda k: F.col("old")[k - 1])
    elements = F.regexp_extract_all(F.regexp_extract(new(10), rf"^ ((?:{SD_ELEMENT})+)", 1), F.lit(SD_ELEMENT), F.lit(1))
    once = F.size(F.array_distinct(elements)) == F.size(elements)  # a message names no element twice
    is_new = F.col("new").isNotNull()

    def either(a: Column, b: Column) -> Column:
        return F.when(is_new, a).otherwise(b)

    priority = either(new(2), old(2)).cast("int")
    fields = {
        "format": either(F.lit("rfc5424"), F.lit("rfc3164")),
        "sourceIp": F.nullif(either(new(1), old(1)), F.lit("")),
        "facility": codes.facility_name(priority),
        "severity": codes.severity_name(priority),
        "properties": pairs.properties_of(either(new(10), old(9))),
        "message": line,
        "timestamp": either(_zoned_time(new(4), new(5)), _nearest_time(old(3), old(4), old(5), F.col("record_ts"))),
        "hostName": either(new(6), old(6)),
        "appName": either(new(7), old(7)),
        "procId": either(new(8), F.coalesce(F.nullif(old(8), F.lit("")), F.lit("-"))),
        "msgId": either(new(9), F.lit("-")),
    }
    valid = matched.where((priority <= codes.MAX_PRIORITY) & F.when(is_new, once).otherwise(F.col("old").isNotNull()))
    entries = valid.select(*RECORD_ID, "record_ts", (is_new & (new(3) == "-")).alias("timeless"), *[c.alias(n) for n, c in fields.items()])
    return entries.where("timestamp IS NOT NULL OR timeless").select(*RECORD_ID, "record_ts", "format", *ENTRY_FIELDS)
