"""Properties in payloads that are a JSON object or hold ``[key value]`` elements.

``json``: the payload, white space around it aside, is one valid JSON object.
Every string, number, true and false in it is a property, at any depth; its key
joins member names and array positions with dots (``user.name``,
``items.0.sku``).  Nulls give nothing.

``brackets``: any other payload with at least one ``[key value]`` element.  The
key has letters, digits, ``_`` and ``-``; the value has no brackets, and spaces
around it don't count.  Digits with at most one dot are a number.

Of properties with equal keys the last in the text counts.  An object nested
deeper than Python's JSON reader goes (thousands of levels) counts as plain text.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.schema import PROPERTIES

ELEMENT = r"\[([\p{L}\p{Nd}_-]++) ++([^\[\] ][^\[\]]*+)\]"
NUMBER = r"^(?:[0-9]+\.?[0-9]*|\.[0-9]+)\z"
LONE_SURROGATE = re.compile("[\ud800-\udfff]")


class _Members(list):
    """An object's members in their order, repeated names kept."""


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def json_properties(text: str | None) -> dict[str, tuple[str | None, float | None]] | None:
    """The properties of a JSON object; None for any other text."""
    if text is None:
        return None
    try:
        root = json.loads(text.strip(), object_pairs_hook=_Members, parse_int=float, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return None
    if not isinstance(root, _Members):
        return None
    found = {}
    waiting = [(None, root)]
    while waiting:
        key, value = waiting.pop()
        if isinstance(value, list):
            inner = value if isinstance(value, _Members) else enumerate(value)
            waiting += reversed([(str(k) if key is None else f"{key}.{k}", v) for k, v in inner])
        elif value is not None:
            key = LONE_SURROGATE.sub("�", key)
            if isinstance(value, bool):
                value = str(value).lower()
            found[key] = (LONE_SURROGATE.sub("�", value), None) if isinstance(value, str) else (None, value)
    return found


# Called not deterministic so that filters on its result don't run it a second time.
_json_properties = F.udf(json_properties, PROPERTIES, useArrow=True).asNondeterministic()


def _element(match: Column) -> Column:
    """struct(key, value) of one whole ``[key value]`` match."""
    inner = match.substr(F.lit(2), F.length(match) - 2)
    value = F.btrim(inner.substr(F.instr(inner, " "), F.length(inner)), F.lit(" "))
    number = value.rlike(NUMBER)
    return F.struct(
        F.substring_index(inner, " ", 1).alias("key"),
        F.struct(F.when(~number, value).alias("str"), F.when(number, value.try_cast("double")).alias("num")).alias("value"),
    )


def with_form(entries: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``form`` ('json', 'brackets' or null) and ``properties`` (null where ``form`` is) to every row."""
    text = F.col(payload)
    staged = entries.withColumns({
        "_json": _json_properties(F.when(text.rlike(r"(?U)^\s*\{"), text)),
        "_elements": F.transform(F.regexp_extract_all(text, F.lit(ELEMENT), 0), _element),
    }).withColumn("_keys", F.reverse(F.col("_elements.key")))
    last = F.filter("_elements", lambda e, i: F.array_position("_keys", e.key) == F.size("_keys") - i)
    brackets = F.size("_elements") > 0
    return staged.withColumns({
        "form": F.when(F.col("_json").isNotNull(), "json").when(brackets, "brackets"),
        "properties": F.coalesce("_json", F.when(brackets, F.map_from_entries(last))),
    }).drop("_json", "_elements", "_keys")
