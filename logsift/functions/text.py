"""Text helpers: UTF-8 decoding and search tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A search token: a run of ASCII word characters, or several such runs joined
# by single dots, so that an address or a dotted host name stays one token.
TOKEN_PATTERN = r"[A-Za-z0-9_]+(?:\.[A-Za-z0-9_]+)*"


def decode_utf8(value: Column) -> Column:
    """Bytes to text; each maximal invalid byte sequence becomes U+FFFD.

    Null stays null.  Plain casting keeps invalid bytes and ``decode`` throws
    on them, so the cast is followed by a repair.
    """
    return F.make_valid_utf8(value.cast("string"))


def is_valid_utf8(value: Column) -> Column:
    """True when the bytes are valid UTF-8."""
    return F.is_valid_utf8(value.cast("string"))


def invalid_utf8_bytes(value: Column) -> Column:
    """Number of bytes that belong to no valid UTF-8 sequence.

    What repair keeps are the valid bytes, so the rest is invalid.  U+FFFD
    written out in the input is valid too; read byte by byte, its three bytes
    look like one fixed string.
    """
    kept = F.octet_length(F.replace(decode_utf8(value), F.lit("\ufffd"), F.lit("")))
    written = F.regexp_count(F.decode(value, "ISO-8859-1"), F.lit("\u00ef\u00bf\u00bd"))
    return (F.octet_length(value) - kept - 3 * written).cast("int")


def search_tokens(text: Column) -> Column:
    """Lower-cased search tokens of a text, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def utf8_length(text: Column) -> Column:
    """Length of a text in UTF-8 bytes."""
    return F.octet_length(text)
