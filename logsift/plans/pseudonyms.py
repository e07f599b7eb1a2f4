"""Entries for analysts: personal properties replaced by pseudonyms, without the raw line."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERSONAL = ("user", "srcip", "clientip", "lease", "mac")


def pseudonymized(entries: DataFrame, secret: str, personal: tuple[str, ...] = PERSONAL) -> DataFrame:
    """``entries`` without ``message``; ``pseudonyms`` takes the personal properties' place.

    A pseudonym is a keyed hash (HMAC-SHA-256) of the value, so equal values keep
    equal pseudonyms under every key, and nobody without the secret can test a
    guess.  Texts and numbers are different values.  The secret travels inside the
    function and not as a literal, which query plans and event logs would show.
    """
    if not secret:
        raise ValueError("a secret is required")
    key = secret.encode()

    @F.pandas_udf("array<string>")
    def hidden(values: pd.Series) -> pd.Series:
        return values.map(lambda row: [hmac.new(key, value.encode(), hashlib.sha256).hexdigest() for value in row])

    names = F.array(*[F.lit(name.lower()) for name in personal]).cast("array<string>")
    own = F.map_filter("properties", lambda name, _: F.array_contains(names, F.lower(name)))
    rest = F.map_filter("properties", lambda name, _: ~F.array_contains(names, F.lower(name)))
    plain = F.transform(F.map_values(own), lambda v: F.coalesce(F.concat(F.lit("text "), v["str"]), F.concat(F.lit("number "), (v["num"] + 0.0).cast("string"))))
    columns = [rest.alias("properties") if c == "properties" else F.col(c) for c in entries.columns if c != "message"]
    return entries.select(*columns, F.map_from_arrays(F.map_keys(own), hidden(plain)).alias("pseudonyms"))
