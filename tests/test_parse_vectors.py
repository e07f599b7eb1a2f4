"""The parse rules on hand-made lines: the documented sample and edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logsift.operators.parse import classify_lines

# All lines in this file are made up for the test, including the damaged ones.
H = "10.0.0.1|<52>1 2024-04-03T17:33:05Z h app - - -"
A = H + " a=1"

GOLDEN = (
    '10.9.8.7|<52>1 2025-11-20T06:07:08Z edge-gw-17 fwd - - - eventtime=1763618828123 '
    'logid="0000004711" type="traffic" subtype="forward" level="notice" srcip=10.1.2.3 srcport=40001 '
    'dstIp=10.4.5.6 dstPort=8443 action="Denied"'
)

HEADER_CASES = [
    (None, "empty"),
    ("", "empty"),
    (" ", "no_header"),
    (A.split("|", 1)[1], "no_header"),
    (" " + A, "no_header"),
    ("999.0.0.1" + A[len("10.0.0.1"):], None),
    ("::1" + A[len("10.0.0.1"):], "no_header"),
    (A.replace(">1 ", ">2 "), "no_header"),
    (A.replace("17:33:05Z", "17:33:05.123Z"), "no_header"),
    (A.replace("17:33:05Z", "17:33:05+02:00"), "no_header"),
    (A.replace(" h app", " h.example.org app"), "no_header"),
    (H[:-1] + '[x@1 a="b"] c=1', "no_header"),
    ("10.0.0.1|<34>Oct 11 22:14:15 h su: a=1", "no_header"),
    (A.replace("<52>", "<192>"), "bad_priority"),
    (A.replace("<52>", "<1000>"), "no_header"),
    (H, "no_payload"),
    (A.replace("2024-04-03T17:33:05Z", "2024-02-30T00:00:00Z"), "bad_timestamp"),
    (A.replace("2024-04-03T17:33:05Z", "2024-04-03T24:00:00Z"), "bad_timestamp"),
    (A.replace("2024-04-03T17:33:05Z", "2016-12-31T23:59:60Z"), "bad_timestamp"),
    (A.replace("2024-04-03T17:33:05Z", "2024-02-29T00:00:00Z"), None),
    (A.replace("2024-04-03T17:33:05Z", "0000-01-01T00:00:00Z"), None),
]

PRIORITY_CASES = [("0", "Kernel", "Emergency"), ("007", "Kernel", "Debug"), ("191", "Local7", "Debug")]

PAYLOAD_CASES = [
    ("", {}),
    ('a="007" b=007', {"a": ("007", None), "b": (None, 7.0)}),
    (
        "a=1. b=.5 c=. d=1.2.3 e=17:33:05",
        {"a": (None, 1.0), "b": (None, 0.5), "c": (".", None), "d": ("1.2.3", None), "e": ("17:33:05", None)},
    ),
    ('a=tcp b=-5 c="" d="/x" e="ü"', {}),
    ("a=10kb b=1e5 c=2024-04-03 d=2001:db8::1", {"a": (None, 10.0), "b": (None, 1.0), "c": (None, 2024.0), "d": ("2001:", None)}),
    ("src-ip=1.2.3.4 x.y=2", {"ip": ("1.2.3.4", None), "y": (None, 2.0)}),
    ('a=1 a="x" b="y" b=2', {"a": ("x", None), "b": (None, 2.0)}),
    ("k=1 K=2", {"k": (None, 1.0), "K": (None, 2.0)}),
    ('m="n=1 z"', {"n": (None, 1.0)}),
    ('m="a b-c_d.e:f"', {"m": ("a b-c_d.e:f", None)}),
    ("a=9007199254740993", {"a": (None, 9007199254740992.0)}),
    ('{"a":1} [b 2]', {}),
    ("a=1\nb=2", {"a": (None, 1.0), "b": (None, 2.0)}),
]


def _classify(spark, lines, cols=None):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    out = classify_lines(df).orderBy("i")
    # Python datetimes have no year 0, so such rows are read without their time.
    return (out.select(*cols) if cols else out).collect()


def test_golden_line(spark):
    (r,) = _classify(spark, [GOLDEN])
    assert r.reason is None
    assert (r.sourceIp, r.facility, r.severity) == ("10.9.8.7", "Printer", "Warning")
    assert r.timestamp.replace(tzinfo=None) == dt.datetime(2025, 11, 20, 6, 7, 8)
    assert (r.hostName, r.appName, r.procId, r.msgId) == ("edge-gw-17", "fwd", "-", "-")
    assert r.message == GOLDEN
    props = {k: (v.str, v.num) for k, v in r.properties.items()}
    assert props == {
        "eventtime": (None, 1763618828123.0),
        "srcport": (None, 40001.0),
        "dstPort": (None, 8443.0),
        "logid": ("0000004711", None),
        "type": ("traffic", None),
        "subtype": ("forward", None),
        "level": ("notice", None),
        "srcip": ("10.1.2.3", None),
        "dstIp": ("10.4.5.6", None),
        "action": ("Denied", None),
    }


def test_header_rules(spark):
    rows = _classify(spark, [c[0] for c in HEADER_CASES], cols=["i", "reason"])
    assert [r.reason for r in rows] == [c[1] for c in HEADER_CASES]


def test_year_zero_is_an_entry(spark):
    df = spark.createDataFrame([(A.replace("2024-04-03T17:33:05Z", "0000-01-01T00:00:00Z"),)], "line string")
    out = classify_lines(df).select(F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss").alias("t")).first()
    assert out.t == "0000-01-01 00:00:00"


@pytest.mark.parametrize("pri,facility,severity", PRIORITY_CASES)
def test_priorities(spark, pri, facility, severity):
    (r,) = _classify(spark, [A.replace("<52>", f"<{pri}>")])
    assert (r.reason, r.facility, r.severity) == (None, facility, severity)


def test_all_priorities(spark):
    from line_model import FACILITIES, SEVERITIES

    rows = _classify(spark, [A.replace("<52>", f"<{p}>") for p in range(192)])
    assert [(r.facility, r.severity) for r in rows] == [(FACILITIES[p >> 3], SEVERITIES[p & 7]) for p in range(192)]


def test_payload_rules(spark):
    rows = _classify(spark, [H + " " + p for p, _ in PAYLOAD_CASES])
    for r, (_, expected) in zip(rows, PAYLOAD_CASES):
        assert r.reason is None
        assert {k: (v.str, v.num) for k, v in r.properties.items()} == expected


def test_token_eight_swallows_first_pair(spark):
    (r,) = _classify(spark, [H[:-1] + "a=1 b=2"])
    assert {k: (v.str, v.num) for k, v in r.properties.items()} == {"b": (None, 2.0)}


def test_invalid_bytes_become_replacement(spark):
    from logsift.functions.text import decode_utf8

    # Deliberately invalid bytes, made up for the test.
    df = spark.createDataFrame([(bytearray(b"a\xffb"),)], "value binary")
    assert df.select(decode_utf8(F.col("value")).alias("s")).first().s == "a�b"
