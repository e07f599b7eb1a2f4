"""Patterns that free-text messages were written from, learned from the messages.

Words with a digit are variable everywhere.  The others are told apart by how
they are distributed: where a program writes one of a few fixed words, these few
cover nearly all messages, while names, paths and the like have a long tail.

Messages of one program with equally many words start as one group.  Each round
splits every group at the place whose few frequent words cover it best; rare
words go to a group of their own and are looked at again there.  When no group
can be split, the words that all messages of a group share are its pattern and
the rest is variable.  A round moves only counts of words and one small row per
group, and there are about as many rounds as places at which patterns differ.

Patterns are a table to save.  A message gets the pattern with the most fixed
words that fits it, so new messages need no learning, and neither order nor
repeated delivery matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VARIABLE = "<*>"
#: A frequent word has this share of its group's messages and this many of them;
#: a place is one of fixed words if its frequent words cover this share of the group.
FREQUENT_SHARE, FREQUENT_MESSAGES, COVERED = 0.02, 20, 0.95


def words_of(payload: Column) -> Column:
    """The words between white space, those with a digit replaced by the variable sign."""
    words = F.filter(F.split(payload, r"(?U)\s+"), lambda w: w != "")
    return F.transform(words, lambda w: F.when(w.rlike(r"\p{Nd}"), VARIABLE).otherwise(w))


def _splits(groups: DataFrame) -> DataFrame:
    """The place to split each group at and its frequent words; no row for a group that is done."""
    totals = groups.groupBy("node").agg(F.sum("messages").alias("total"))
    words = groups.select("node", "messages", F.posexplode("words").alias("place", "word")).where(F.col("word") != VARIABLE)
    counts = words.groupBy("node", "place", "word").agg(F.sum("messages").alias("n"))
    frequent = counts.join(totals, "node").where(
        (F.col("n") >= FREQUENT_MESSAGES) & (F.col("n") >= FREQUENT_SHARE * F.col("total"))
    )
    places = frequent.groupBy("node", "place").agg(
        F.sum("n").alias("n"), F.max("total").alias("total"), F.collect_list("word").alias("frequent")
    )
    kinds = F.size("frequent")
    fixed = places.where((F.col("n") >= COVERED * F.col("total")) & ((F.col("n") < F.col("total")) | (kinds > 1)))
    best = F.min_by(F.struct("place", "frequent"), F.struct(kinds, F.col("place")))
    return fixed.groupBy("node").agg(best.alias("at"))


def learn_patterns(messages: DataFrame, work: str) -> DataFrame:
    """Patterns (``appName``, ``pattern`` as an array of words) of messages with ``appName`` and ``payload``.

    Each round is written below the new folder ``work``, so a lost executor costs one round at most.
    """
    spark = messages.sparkSession
    groups = messages.select("appName", words_of(F.col("payload")).alias("words")).where(F.size("words") > 0)
    groups = groups.groupBy("appName", "words").agg(F.count("*").alias("messages")).select(
        "*", F.concat_ws("\t", "appName", F.size("words")).alias("node"), F.lit(True).alias("open")
    )
    turn = 0
    while True:
        groups.write.parquet(f"{work}/groups-{turn}")
        groups = spark.read.parquet(f"{work}/groups-{turn}")
        if groups.where("open").isEmpty():
            return _patterns(groups)
        word = F.get("words", F.col("at.place"))
        # No word is empty or has a tab, so the parts of a group's name can't be confused.
        child = F.concat_ws("\t", "node", "at.place", F.when(F.array_contains("at.frequent", word), word).otherwise(""))
        groups = groups.join(_splits(groups.where("open")), "node", "left").select(
            "appName", "words", "messages", F.coalesce(F.when(F.col("at").isNotNull(), child), "node").alias("node"),
            F.col("at").isNotNull().alias("open"),
        )
        turn += 1


def _patterns(groups: DataFrame) -> DataFrame:
    places = groups.select("appName", "node", F.posexplode("words").alias("place", "word")).groupBy("appName", "node", "place")
    shared = F.when(F.min("word") == F.max("word"), F.min("word")).otherwise(VARIABLE)
    rows = places.agg(shared.alias("word")).groupBy("appName", "node")
    ordered = F.array_sort(F.collect_list(F.struct("place", "word")))
    return rows.agg(ordered["word"].alias("pattern")).select("appName", "pattern").distinct()


def save_patterns(patterns: DataFrame, path: str) -> None:
    patterns.write.mode("overwrite").parquet(path)


def read_patterns(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("appName string, pattern array<string>").parquet(path)


def with_template(messages: DataFrame, patterns: DataFrame) -> DataFrame:
    """Add ``template``: the saved pattern with the most fixed words that fits the message.

    Equally good patterns are taken in the order of their words.  Where none fits, only
    words with a digit are variable; a payload of white space has the template ''.
    """
    variable = F.size(F.filter("pattern", lambda w: w == VARIABLE))
    known = patterns.groupBy("appName", F.size("pattern").alias("_length")).agg(
        F.array_sort(F.collect_list(F.struct(variable.alias("variable"), "pattern")))["pattern"].alias("_patterns")
    )
    worded = messages.withColumn("_words", words_of(F.col("payload"))).withColumn("_length", F.size("_words"))

    def fits(pattern: Column) -> Column:
        return F.forall(F.zip_with(pattern, "_words", lambda p, w: (p == VARIABLE) | (p == w)), lambda same: same)

    template = F.coalesce(F.get(F.filter("_patterns", fits), 0), "_words")
    joined = worded.join(known, ["appName", "_length"], "left")
    return joined.select(*[F.col(c) for c in messages.columns], F.array_join(template, " ").alias("template"))
