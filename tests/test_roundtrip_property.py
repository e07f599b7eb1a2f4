"""Property: any well-formed firewall event renders to a line that parses back to it."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from logsift.plans.roundtrip import roundtrip_mismatches

WORD = st.text(alphabet="abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_-", min_size=1, max_size=12)
QUOTED = st.text(alphabet="abcdefghijklmnopqrstuvwxyz0123456789_ .:-", min_size=1, max_size=16)
OCTET = st.integers(0, 255).map(str)
IP = st.tuples(OCTET, OCTET, OCTET, OCTET).map(".".join)

SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("sender_ip", T.StringType()),
        T.StructField("facility_code", T.IntegerType()),
        T.StructField("severity_code", T.IntegerType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("host_name", T.StringType()),
        T.StructField("app_name", T.StringType()),
        T.StructField("proc_id", T.StringType()),
        T.StructField("msg_id", T.StringType()),
        T.StructField("eventtime", T.LongType()),
        T.StructField("logid", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("subtype", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("srcip", T.StringType()),
        T.StructField("srcport", T.IntegerType()),
        T.StructField("dstip", T.StringType()),
        T.StructField("dstport", T.IntegerType()),
        T.StructField("action", T.StringType()),
    ]
)

EVENT = st.tuples(
    IP,
    st.integers(0, 23),
    st.integers(0, 7),
    st.datetimes(dt.datetime(1971, 1, 1), dt.datetime(2100, 1, 1), timezones=st.just(dt.timezone.utc)),
    WORD,
    st.none() | WORD,
    st.none() | WORD,
    st.none() | WORD,
    st.none() | st.integers(0, 2**53),
    st.none() | QUOTED,
    st.none() | QUOTED,
    st.none() | QUOTED,
    st.none() | QUOTED,
    st.none() | IP,
    st.none() | st.integers(0, 65535),
    st.none() | IP,
    st.none() | st.integers(0, 65535),
    st.none() | QUOTED,
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(EVENT, min_size=1, max_size=40))
def test_events_round_trip(spark, events):
    # Randomly generated events, made up for the test.
    rows = [(i, *e) for i, e in enumerate(events)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert roundtrip_mismatches(df).collect() == []
