"""The parse, step by step, as jobs over a data folder's syslog records.

Each job stops the parse after one step and shows what that step produces,
for every distinct syslog record: useful to see why a line was dropped or
how a value was typed.  The full parse is :func:`logsift.jobs.parsing.parse_entries`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions import codes, header
from logsift.functions import pairs as P
from logsift.functions.text import decode_utf8, is_valid_utf8
from logsift.jobs.common import wire_records
from logsift.schema import RECORD_ID
from logsift.session import new_work_dir
from logsift.sources.streams import folder_stream, land_records
from logsift.sources.tables import distinct_records, read_table, topic_records


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_records(topic_records(wire_records(spark, folder)).select(*RECORD_ID, "timestamp", "value"))


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return _records(spark, folder).select(*RECORD_ID, decode_utf8(F.col("value")).alias("line"))


def _headed(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose header matches, with the match and its tokens."""
    lines = _lines(spark, folder).withColumn("_head", header.header_match(F.col("line")))
    return lines.where(F.col("_head") != "").withColumn("_tokens", header.header_tokens(F.col("_head")))


def decode_value(spark: SparkSession, folder: str) -> DataFrame:
    """Record values decoded as UTF-8 (invalid bytes as U+FFFD), with a validity flag."""
    return _records(spark, folder).select(
        *RECORD_ID, decode_utf8(F.col("value")).alias("line"), is_valid_utf8(F.col("value")).alias("valid_utf8")
    )


def drop_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that are neither null nor empty."""
    return _lines(spark, folder).where(F.col("line").isNotNull() & (F.length("line") > 0))


def filter_header(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that start with a valid header; the rest are left out."""
    return _headed(spark, folder).select(*RECORD_ID, "line")


def extract_header(spark: SparkSession, folder: str) -> DataFrame:
    """Header fields of every line with a valid header."""
    h = _headed(spark, folder)
    t = F.col("_tokens")
    return h.select(
        *RECORD_ID,
        header.sender_of(t).alias("sourceIp"),
        header.priority_of(t).alias("priority"),
        F.get(t, 1).alias("time_text"),
        header.token(t, 2).alias("hostName"),
        header.token(t, 3).alias("appName"),
        header.token(t, 4).alias("procId"),
        header.token(t, 5).alias("msgId"),
    )


def decode_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Priority and the name of its low three bits."""
    pri = header.priority_of(F.col("_tokens"))
    return _headed(spark, folder).select(*RECORD_ID, pri.alias("priority"), codes.severity_name(pri).alias("severity"))


def decode_facility(spark: SparkSession, folder: str) -> DataFrame:
    """Priority and the name of its facility bits; null past the last facility."""
    pri = header.priority_of(F.col("_tokens"))
    return _headed(spark, folder).select(*RECORD_ID, pri.alias("priority"), codes.facility_name(pri).alias("facility"))


def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Header time text and the instant it names; null when no such instant exists."""
    t = F.col("_tokens")
    return _headed(spark, folder).select(
        *RECORD_ID, F.get(t, 1).alias("time_text"), header.time_of(t).alias("timestamp")
    )


def slice_payload(spark: SparkSession, folder: str) -> DataFrame:
    """The text after the header and one more character, for lines that have one."""
    h = _headed(spark, folder).where(F.length("line") > F.length("_head"))
    return h.select(*RECORD_ID, header.payload_after(F.col("line"), F.col("_head")).alias("payload"))


def extract_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every key=value pair match of each payload, left to right, untyped."""
    p = slice_payload(spark, folder)
    m = p.select(*RECORD_ID, F.posexplode(P.pair_matches(F.col("payload"))).alias("_pos", "pair"))
    return m.select(
        *RECORD_ID,
        (F.col("_pos") + 1).cast("int").alias("pos"),
        P.pair_key(F.col("pair")).alias("key"),
        F.col("pair").substr(F.instr(F.col("pair"), "=") + 1, F.length("pair")).alias("raw_value"),
    )


def type_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each pair typed: quoted values as text, bare values as numbers when they parse."""
    p = slice_payload(spark, folder)
    t = p.select(*RECORD_ID, F.posexplode(P.typed_pairs(F.col("payload"))).alias("_pos", "p"))
    return t.select(
        *RECORD_ID,
        (F.col("_pos") + 1).cast("int").alias("pos"),
        F.col("p.key").alias("key"),
        F.col("p.str").alias("str"),
        F.col("p.num").alias("num"),
    )


def build_properties(spark: SparkSession, folder: str) -> DataFrame:
    """The property map of each payload, the last value of a repeated key winning."""
    p = slice_payload(spark, folder)
    return p.select(*RECORD_ID, P.properties_of(F.col("payload")).alias("properties"))


def route_daily_index(spark: SparkSession, folder: str, prefix: str = "syslog") -> DataFrame:
    """Target daily index of each entry, by arrival date, as the ingest job names it."""
    from logsift.jobs.store import ingested_rows

    return ingested_rows(spark, folder, prefix).select(*RECORD_ID, "ingest_ts", "index_date", "index_name")


def stream_source(spark: SparkSession, folder: str) -> DataFrame:
    """Syslog records as a stream reads them from the topic folder, read to the end."""
    work = new_work_dir(spark, "source")
    topic = f"{work}/topic"
    land_records(read_table(spark, folder, "wire_records"), topic)
    stream = folder_stream(spark, topic).where(F.col("topic") == "syslog")
    q = (
        stream.writeStream.format("parquet")
        .option("path", f"{work}/out")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(f"{work}/out")
