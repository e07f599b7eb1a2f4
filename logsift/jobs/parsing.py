"""Parse jobs over a data folder: entries, rejects, pairs and residual text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions import pairs as P
from logsift.jobs.common import distinct_entries, distinct_rejects
from logsift.session import new_work_dir
from logsift.sinks.store import read_quarantine, write_quarantine


def parse_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct syslog record that gives an entry, parsed, raw line kept."""
    return distinct_entries(spark, folder)


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine of a folder's syslog records: all that give no entry, with the first reason."""
    path = new_work_dir(spark, "rejects")
    write_quarantine(distinct_rejects(spark, folder), path, "b000000")
    return read_quarantine(spark, path)


def property_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per key=value pair in each entry's payload, in order, before last-wins."""
    e = distinct_entries(spark, folder, properties=False, payload=True)
    return e.select(
        "topic",
        "partition",
        "offset",
        F.posexplode(P.typed_pairs(F.col("payload"))).alias("_pos", "p"),
    ).select(
        "topic",
        "partition",
        "offset",
        (F.col("_pos") + 1).cast("int").alias("pos"),
        F.col("p.key").alias("key"),
        F.col("p.str").alias("str"),
        F.col("p.num").alias("num"),
    )


def residual_payload(spark: SparkSession, folder: str) -> DataFrame:
    """What of each payload no pair consumed, so the raw line could be dropped."""
    e = distinct_entries(spark, folder, properties=False, payload=True)
    return e.select(
        "topic",
        "partition",
        "offset",
        F.size(P.pair_matches(F.col("payload"))).cast("int").alias("pairs"),
        P.residual_of(F.col("payload")).alias("residual"),
    )
