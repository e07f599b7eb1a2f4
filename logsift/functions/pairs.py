"""Key/value pairs in a syslog payload.

Pairs are searched for, not anchored, left to right without overlap:

* a key is the last run of ASCII word characters before ``=``
  (``src-ip=1.2.3.4`` gives ``ip``);
* a quoted value of word characters, spaces, dots, colons and dashes is text;
* a bare value of digits, dots and colons is a number when it has digits and
  at most one dot, else text (``17:33:05``, ``1.2.3``); it stops at any other
  character, so ``size=10kb`` is 10.0;
* negatives, bare words, empty quotes and quoted text with other characters
  give no pair, but a pair inside such quotes is still found.

Keys are case-sensitive.  A repeated key keeps its last value and type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What follows a run can't be part of it, so no run (``++``) is tried again at a shorter length.
PAIR_PATTERN = r'\w++=(?:"[\w .:-]++"|[\d.:]++)'
#: Bare values that are numbers.  Casting any other text to a number is very slow.
NUMBER_PATTERN = r"^(?:\d+\.?\d*|\.\d+)$"


def pair_matches(payload: Column) -> Column:
    """Every whole pair match, in order."""
    return F.regexp_extract_all(payload, F.lit(PAIR_PATTERN), 0)


def bind(value: Column, fn) -> Column:
    """Evaluate ``value`` once and return ``fn`` of it.

    A lambda variable holds the value, so ``fn`` may refer to it many times
    without Catalyst copying (and re-running) the expression behind it.
    """
    return F.get(F.transform(F.array(value), fn), 0)


def pair_key(match: Column) -> Column:
    """The key of a whole pair match: the text before its first '='."""
    return F.substring_index(match, "=", 1)


def _pair_value(match: Column) -> Column:
    return F.substring_index(match, "=", -1)


def _typed(match: Column, *before: Column) -> Column:
    """struct(*before, str, num) of one whole pair match.

    A match is key=value with no '=' inside the key; the value is either
    "quoted text" or a bare run of digits, dots and colons.  Choosing between
    whole structs tests each value once, not once per field.
    """
    raw = _pair_value(match)

    def value(text: Column, num: Column) -> Column:
        return F.struct(*before, text.cast("string").alias("str"), num.cast("double").alias("num"))

    number = value(F.lit(None), raw.try_cast("double"))
    bare = F.call_function("if", raw.rlike(NUMBER_PATTERN), number, value(raw, F.lit(None)))
    return F.call_function("if", match.endswith('"'), value(F.replace(raw, F.lit('"'), F.lit("")), F.lit(None)), bare)


def typed_value(match: Column) -> Column:
    """struct(str, num) of one whole pair match."""
    return _typed(match)


def typed_pair(match: Column) -> Column:
    """struct(key, str, num) of one whole pair match."""
    return _typed(match, pair_key(match).alias("key"))


def typed_pairs(payload: Column) -> Column:
    """Array of struct(key, str, num) for each pair, duplicates kept."""
    return F.transform(pair_matches(payload), typed_pair)


def pair_keys(matches: Column) -> Column:
    """The keys of the matches, in order."""
    return F.transform(matches, pair_key)


def properties_from_matches(matches: Column, keys: Column) -> Column:
    """The property map from pair matches and their keys; last one wins.

    ``matches`` and ``keys`` should be columns computed beforehand: the
    lambdas here refer to them, and an expression in their place would be
    evaluated again for every pair.
    """
    last = F.filter(
        matches,
        lambda m, i: F.array_position(F.reverse(keys), pair_key(m)) == F.size(keys) - i,
    )
    # Few lines repeat a key; only they need each pair compared with the others.
    return F.call_function(
        "if",
        F.size(F.array_distinct(keys)) == F.size(keys),
        F.map_from_arrays(keys, F.transform(matches, typed_value)),
        F.map_from_entries(F.transform(last, lambda m: F.struct(pair_key(m).alias("key"), typed_value(m).alias("value")))),
    )


def properties_of(payload: Column) -> Column:
    """The property map of a payload: key to struct(str, num), last one wins.

    A self-contained form for single expressions; the parse operator computes
    the matches and keys in earlier projections instead, which is cheaper.
    """
    return bind(
        pair_matches(payload),
        lambda m: bind(pair_keys(m), lambda keys: properties_from_matches(m, keys)),
    )


def residual_of(payload: Column) -> Column:
    """The payload with every pair match removed, space runs collapsed, ends trimmed."""
    stripped = F.regexp_replace(payload, PAIR_PATTERN, "")
    return F.btrim(F.regexp_replace(stripped, " {2,}", " "), F.lit(" "))
