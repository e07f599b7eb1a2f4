"""Schemas of the records, entries and rejects that the jobs exchange."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A property value: exactly one of str and num is set, so the text "007"
# and the number 7.0 stay apart.
PROPERTY_VALUE = StructType(
    [StructField("str", StringType()), StructField("num", DoubleType())]
)
PROPERTIES = MapType(StringType(), PROPERTY_VALUE)

# A transport record as a topic source delivers it.
RECORD = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)

RECORD_ID = ["topic", "partition", "offset"]
ARCHIVE_ID = ["file_path", "line_no"]

# The parsed entry, with the field names a store user searches by.
ENTRY_FIELDS = [
    "sourceIp",
    "facility",
    "severity",
    "properties",
    "message",
    "timestamp",
    "hostName",
    "appName",
    "procId",
    "msgId",
]

ENTRY = StructType(
    [
        StructField("sourceIp", StringType()),
        StructField("facility", StringType()),
        StructField("severity", StringType()),
        StructField("properties", PROPERTIES),
        StructField("message", StringType()),
        StructField("timestamp", TimestampType()),
        StructField("hostName", StringType()),
        StructField("appName", StringType()),
        StructField("procId", StringType()),
        StructField("msgId", StringType()),
    ]
)

# Columns of a parsed record: identity, arrival time, then the entry.
RECORD_ENTRY_COLUMNS = RECORD_ID + ["record_ts"] + ENTRY_FIELDS

# Columns added when an entry is stored.
STORE_COLUMNS = ["ingest_ts", "index_date", "index_name"]

REJECT_REASONS = ["empty", "no_header", "bad_priority", "no_payload", "bad_timestamp"]
