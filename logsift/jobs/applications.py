"""Jobs over the records of applications: structured payloads and kinds of free-text messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.structured import with_form
from logsift.operators.parse import entries_from_lines, parse_records
from logsift.plans import templates
from logsift.schema import ENTRY_FIELDS, RECORD_ID
from logsift.session import new_work_dir
from logsift.sinks import store as S
from logsift.sources.tables import distinct_records, read_lines_table, topic_records


def application_entries(spark: SparkSession, folder: str) -> DataFrame:
    """One entry per distinct application record, with its payload, ``form`` and the properties of that form."""
    records = topic_records(read_lines_table(spark, folder, "app_records"), "apps").select(*RECORD_ID, "timestamp", "value")
    return with_form(entries_from_lines(parse_records(distinct_records(records), properties=False, payload=True)))


def structured_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Application entries whose payload is JSON or has [key value] elements, as added to the daily store."""
    path = new_work_dir(spark, "applications") + "/store"
    S.mark_store(spark, path)
    entries = application_entries(spark, folder).where("form IS NOT NULL").withColumn("ingest_ts", F.col("record_ts"))
    S.write_batch(S.route(entries.select(*RECORD_ID, "form", "ingest_ts", *ENTRY_FIELDS), "apps"), path, "b000000")
    return S.read_store(spark, path).select(*RECORD_ID, "form", "properties")


def line_templates(spark: SparkSession, folder: str) -> DataFrame:
    """The pattern that each free-text message of an application was written from, by saved patterns."""
    work = new_work_dir(spark, "templates")
    texts = application_entries(spark, folder).where("form IS NULL").select(*RECORD_ID, "appName", "payload")
    texts.write.parquet(f"{work}/messages")
    messages = spark.read.schema(texts.schema).parquet(f"{work}/messages")
    templates.save_patterns(templates.learn_patterns(messages, f"{work}/learning"), f"{work}/patterns")
    return templates.with_template(messages, templates.read_patterns(spark, f"{work}/patterns")).drop("payload")
