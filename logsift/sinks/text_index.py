"""A full-text index beside the store: for each day and token, the records that hold it.

Layout::

    <index>/index_date=YYYY-MM-DD/part-*.parquet

A row holds the offsets of one token within one block of a topic partition, so the
row of a token that every line has is no longer than that of a rare one.  Files are
ordered by token, so a search reads only the parts of a file that can hold its terms.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.text import search_tokens
from logsift.schema import RECORD_ID
from logsift.sinks.store import make_folder

#: Offsets of a topic partition whose records share a row of each token.
BLOCK = 65536
POSTINGS = "token string, topic string, partition int, block bigint, offsets array<bigint>, occurrences bigint, index_date date"


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a saved index; none if no day was indexed yet."""
    make_folder(spark, path)
    return spark.read.schema(POSTINGS).parquet(path)


def index_days(store: DataFrame, path: str, days: list[dt.date] | None = None) -> None:
    """Index the given days of the store, by default those that the index lacks; other days stay as they are.

    A day's rows are replaced as a whole.  Name a day again if records were added to it
    or changed after it was indexed.
    """
    spark = store.sparkSession
    if days is None:
        known = read_index(spark, path).select("index_date").distinct()
        chosen = store.join(F.broadcast(known), "index_date", "left_anti")  # one row a day
    else:
        chosen = store.where(F.col("index_date").isin(days))
    tokens = chosen.select("index_date", *RECORD_ID, F.explode(search_tokens(F.col("message"))).alias("token"))
    postings = tokens.groupBy("index_date", "token", "topic", "partition", F.floor(F.col("offset") / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_set("offset")).alias("offsets"), F.count(F.lit(1)).alias("occurrences")
    )
    postings.sortWithinPartitions("index_date", "token").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("index_date").parquet(path)


def token_counts(index: DataFrame) -> DataFrame:
    """Per day and token, how many entries hold it and how often it occurs in them."""
    return index.groupBy("index_date", "token").agg(
        F.sum(F.size("offsets")).cast("bigint").alias("entries"), F.sum("occurrences").alias("occurrences")
    )


def search_index(store: DataFrame, index: DataFrame, terms: list[str], mode: str = "all") -> DataFrame:
    """Entries whose line holds all (or any) of the terms: the identity and ``message``.

    The index names the records, and only the days they lie in are read from the store.
    Without terms, ``all`` finds every entry and ``any`` none.
    """
    if mode not in ("all", "any"):
        raise ValueError("mode is 'all' or 'any'")
    wanted = sorted({term.lower() for term in terms})
    if not wanted:
        return store.where(F.lit(mode == "all")).select(*RECORD_ID, "message")
    rows = index.where(F.col("token").isin(wanted)).groupBy("index_date", "topic", "partition", "block").agg(F.collect_list("offsets").alias("lists"))
    if mode == "all":
        rows = rows.where(F.size("lists") == len(wanted))
        offsets = F.aggregate("lists", F.get("lists", F.lit(0)), F.array_intersect)
    else:
        offsets = F.array_distinct(F.flatten("lists"))
    found = rows.select("index_date", "topic", "partition", F.explode(offsets).alias("offset"))
    days = [row.index_date for row in found.select("index_date").distinct().collect()]
    return store.where(F.col("index_date").isin(days)).join(found, ["index_date", *RECORD_ID], "left_semi").select(*RECORD_ID, "message")
