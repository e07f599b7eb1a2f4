"""Numbers written in full, and counts of bytes that are no text."""

from __future__ import annotations

from pyspark.sql import functions as F

from logsift.functions.text import invalid_utf8_bytes
from logsift.plans.fields import plain_number


def test_numbers_have_no_exponent(spark):
    cases = {1e40: "1" + "0" * 40, 1e-19: "0." + "0" * 18 + "1", 0.1: "0.1", -2.50: "-2.5", 380.0: "380", 0.0: "0", -0.0: "0", 1234567.891: "1234567.891", 1.5e7: "15000000", 100.0: "100"}
    df = spark.createDataFrame([(k,) for k in cases], "x double")
    assert {r.x: r.t for r in df.select("x", plain_number(F.col("x")).alias("t")).collect()} == cases


def test_invalid_bytes_are_counted(spark):
    # Made-up values, some of them damaged on purpose.
    cases = [(b"abc", 0), (b"\xff\xfea", 2), ("é�x".encode(), 0), (b"\xe2\x82", 2), ("�".encode() + b"\xc3(", 1), (b"", 0), (None, None)]
    df = spark.createDataFrame([(bytearray(v) if v is not None else None, n) for v, n in cases], "v binary, n int")
    assert all(r.n == r.got for r in df.select("n", invalid_utf8_bytes(F.col("v")).alias("got")).collect())
