"""Entries as the JSON documents a search store indexes.

A document has exactly ten keys: the header fields, the raw line as
``message``, ``timestamp`` as ISO-8601 UTC text and ``properties`` as an
object whose values are JSON strings (text) or JSON numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.schema import RECORD_ID

DOCUMENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def properties_variant(properties: Column) -> Column:
    """The property map with each value as a variant: text stays a string,
    numbers stay numbers, so JSON output writes them as such."""
    return F.transform_values(
        properties, lambda k, v: F.coalesce(v["str"].cast("variant"), v["num"].cast("variant"))
    )


def document() -> Column:
    """The JSON document of an entry row."""
    return F.to_json(
        F.struct(
            "sourceIp",
            "facility",
            "severity",
            "message",
            "hostName",
            "procId",
            "msgId",
            "appName",
            properties_variant(F.col("properties")).alias("properties"),
            F.date_format("timestamp", DOCUMENT_TIME_FORMAT).alias("timestamp"),
        )
    )


def documents(stored: DataFrame) -> DataFrame:
    """(identity, index_name, document) for stored entries."""
    return stored.select(*RECORD_ID, "index_name", document().alias("document"))


def write_documents(docs: DataFrame, path: str) -> None:
    """Documents with their record identity, one folder per daily index name."""
    docs.write.mode("errorifexists").partitionBy("index_name").parquet(path)


def read_documents(spark, path: str) -> DataFrame:
    """Documents written by :func:`write_documents`."""
    return spark.read.parquet(path).select(*RECORD_ID, "index_name", "document")
