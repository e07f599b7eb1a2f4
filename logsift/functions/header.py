"""The syslog line header: sender prefix and an RFC 5424 subset.

A line reads ``sender-ip|<PRI>1 TIME HOST APP PROCID MSGID TOKEN8`` followed
by one separator character and the payload.  The pattern is searched at the
start of the line only; ``\\w`` and ``\\d`` are ASCII classes.  It rejects
fractional seconds, numeric zone offsets, dotted host names, bracketed
structured data and IPv6 senders, and does not range-check address octets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Groups: 1 sender, 2 priority, 3 time, 4 host, 5 app, 6 process id,
# 7 message id, 8 structured-data token (matched, then dropped).
HEADER_PATTERN = (
    r"^(\d{1,3}(?:\.\d{1,3}){3})\|<(\d{1,3})>1 (\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ)"
    r" ([\w-]++) ([\w-]++) ([\w-]++) ([\w-]++) ([\w-]++)"
)

# Header time: whole seconds, UTC designator.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"


def header_match(line: Column) -> Column:
    """The text the header pattern matches at the start; '' when none."""
    return F.regexp_extract(line, HEADER_PATTERN, 0)


def header_tokens(head: Column) -> Column:
    """Split a matched header into its seven space-separated tokens.

    Token 1 holds ``ip|<pri>1``; tokens 2 to 7 are time, host, app, process
    id, message id and the dropped structured-data token.  A header match
    contains exactly six spaces, so one regex run serves all fields.
    """
    return F.split(head, " ")


def sender_of(tokens: Column) -> Column:
    return F.substring_index(F.get(tokens, 0), "|", 1)


def priority_of(tokens: Column) -> Column:
    first = F.get(tokens, 0)
    return F.substring_index(F.substring_index(first, ">", 1), "<", -1).try_cast("int")


def time_of(tokens: Column) -> Column:
    """Header time as an instant; null for a date or time that does not exist."""
    return F.try_to_timestamp(F.get(tokens, 1), F.lit(TIME_FORMAT))


def day_text(line: Column) -> Column:
    """The header's UTC date as text; '' when the header doesn't match."""
    return F.regexp_extract(line, HEADER_PATTERN, 3).substr(1, 10)


def token(tokens: Column, index: int) -> Column:
    return F.get(tokens, index)


def payload_after(line: Column, head: Column) -> Column:
    """Text after the header and one more character, whatever it is."""
    return line.substr(F.length(head) + 2, F.greatest(F.length(line), F.lit(1)))
