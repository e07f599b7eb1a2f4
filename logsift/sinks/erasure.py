"""People erased from the store and the quarantine, at their own request.

A person's name is replaced wherever it stands as a whole word: in the raw line and
in all fields read from it.  Files that hold such a name are written anew, those that
compaction has replaced but not yet removed included; all others stay as they are.  A
text index of the store still holds the names, so index the changed days again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from logsift.schema import ARCHIVE_ID, RECORD_ID
from logsift.session import new_work_dir, passing_work_dir

#: A word is a run of letters, digits and ``_`` in any script.
WORD = r"[\p{L}\p{Nd}_]+"
PIECE = WORD + r"|[^\p{L}\p{Nd}_]+"
ERASED = "erased"
TEXT_FIELDS = ("message", "value", "hostName", "appName", "procId", "msgId")


@dataclass(frozen=True)
class Table:
    """A stored table: its folder, the columns it is partitioned by and the column with the raw line."""

    path: str
    partitions: tuple[str, ...]
    line: str


def store_table(path: str) -> Table:
    return Table(path, ("index_date", "batch"), "message")


def quarantine_table(path: str) -> Table:
    return Table(path, ("batch",), "value")


def _rows(spark: SparkSession, table: Table) -> DataFrame:
    """All rows in the table's files, with what tells a line and its arrival apart."""
    schema = spark.read.parquet(table.path).schema
    plain = StructType([StructField("batch", StringType()) if f.name == "batch" else f for f in schema])
    rows = spark.read.schema(plain).parquet(table.path)
    arrived = F.coalesce(F.unix_micros("record_ts"), F.lit(-1)) if "record_ts" in rows.columns else F.lit(-1)
    return rows.withColumns({"_text": F.xxhash64(table.line), "_arrived": arrived.cast("bigint")})


def _named(rows: DataFrame, table: Table, requests: DataFrame, latest: int) -> DataFrame:
    """Rows that arrived before a request and hold its name, one per row and name.

    Rows that arrived after the ``latest`` request aren't searched.
    """
    ids = [c for c in (*RECORD_ID, *ARCHIVE_ID) if c in rows.columns]
    words = F.array_distinct(F.regexp_extract_all(table.line, F.lit(WORD), F.lit(0)))
    said = rows.where(F.col("_arrived") < latest).select(*table.partitions, F.struct(*ids).alias("id"), "_text", "_arrived", F.explode(words).alias("name"))
    return said.join(requests, "name").where("_arrived < asked").drop("asked")


def _without(text: Column, names: Column) -> Column:
    pieces = F.regexp_extract_all(text, F.lit(PIECE), F.lit(0))
    return F.array_join(F.transform(pieces, lambda piece: F.when(F.array_contains(names, piece), ERASED).otherwise(piece)), "")


def _without_names(rows: DataFrame) -> DataFrame:
    """Rows with ``_names`` replaced in every text field, property name and property text."""
    names = F.col("_names")
    held = names.isNotNull()
    fields = {c: F.when(held, _without(F.col(c), names)).otherwise(F.col(c)) for c in TEXT_FIELDS if c in rows.columns}
    if "properties" not in rows.columns:
        return rows.withColumns(fields)
    keys = F.transform(F.map_keys("properties"), lambda key: _without(key, names))
    values = F.transform(F.map_values("properties"), lambda v: F.struct(_without(v["str"], names).alias("str"), v["num"].alias("num")))
    staged = rows.withColumns(fields | {"_keys": F.when(held, keys), "_values": F.when(held, values)})
    # Of names that become equal, the last one's value stays, as with any repeated key.
    last = lambda key, i: i == F.size("_keys") - F.array_position(F.reverse("_keys"), key["key"])
    pairs = F.transform("_keys", lambda key, i: F.struct(key.alias("key"), F.get("_values", i).alias("value")))
    return staged.withColumn("properties", F.when(held, F.map_from_entries(F.filter(pairs, last))).otherwise(F.col("properties"))).drop("_keys", "_values")


def _rewrite(spark: SparkSession, table: Table, found: DataFrame) -> DataFrame:
    """Write the files anew that hold names; returns the changed rows as they are now."""
    rows = _rows(spark, table)
    names = found.groupBy("_text", "_arrived").agg(F.collect_set("name").alias("_names"))
    touched = rows.join(found.select(*table.partitions).distinct(), list(table.partitions), "left_semi")
    marked = touched.join(names, ["_text", "_arrived"], "left").withColumn("_people", F.coalesce(F.size("_names"), F.lit(0)))
    # A full copy first: the old files may go only once all new rows exist.
    copy = new_work_dir(spark, "erased")
    _without_names(marked).drop("_text", "_arrived", "_names").write.parquet(copy)
    clean = spark.read.schema(marked.drop("_text", "_arrived", "_names").schema).parquet(copy)
    out = clean.drop("_people").hint("rebalance", *table.partitions).sortWithinPartitions(*table.partitions)
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*table.partitions).parquet(table.path)
    return clean.where("_people > 0").select(*RECORD_ID, F.col(table.line).alias("value"), F.col("_people").cast("bigint").alias("people"))


def erase_people(requests: DataFrame, store: str, quarantine: str, report: str) -> DataFrame:
    """Erase people from records that arrived before they asked for it.

    ``requests`` has ``name``, one word that starts with a letter, and ``requested_at``.
    Names are compared exactly.  Records without an arrival time count as earlier.
    ``report`` is a new folder that gets ``name`` and ``records``, the number of records
    changed for each person who asked.  Returns the changed records with their new line,
    the number of ``people`` in each and whether it was ``rejected``.  A second run finds
    no name and changes nothing.
    """
    spark = requests.sparkSession
    asked = requests.groupBy("name").agg(F.max(F.unix_micros("requested_at")).alias("asked"))
    tables = {"entries": store_table(store), "rejects": quarantine_table(quarantine)}
    with passing_work_dir(spark, "people") as work:  # says who stands where, so it mustn't stay
        asked.write.parquet(f"{work}/asked")  # finding out who asked may take a whole search of the store
        asked = spark.read.schema(asked.schema).parquet(f"{work}/asked")
        latest = asked.agg(F.coalesce(F.max("asked"), F.lit(-1))).first()[0]
        found = {}
        for kind, table in tables.items():
            named = _named(_rows(spark, table), table, asked, latest)
            named.write.parquet(f"{work}/{kind}")
            found[kind] = spark.read.schema(named.schema).parquet(f"{work}/{kind}")
        ids = [f.select("name", F.to_json("id").alias("id")) for f in found.values()]
        counts = ids[0].unionByName(ids[1]).groupBy("name").agg(F.count_distinct("id").alias("records"))
        asked.join(counts, "name", "left").select("name", F.coalesce("records", F.lit(0)).alias("records")).write.parquet(report)
        changed = [_rewrite(spark, table, found[kind]).withColumn("rejected", F.lit(kind == "rejects")) for kind, table in tables.items()]
    return changed[0].unionByName(changed[1]).distinct()
