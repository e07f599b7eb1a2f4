"""Mixing sources to target weights by pivotal rounding.

A source's target divided by its size is the number of copies each of its
documents should give, seldom a whole number.  The fractions are rounded in
pairs: one document hands words to the other at random until one of the two
has a whole number of copies, so the words taken stay the same in every step
and each document keeps its chance.  What is left of each small group of
documents meets the rests of other groups, until one document a source is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.stored import stored

#: Documents, or rests of groups, rounded together.
GROUP = 128
_HELD = "struct<doc_id:bigint,size:double,part:double,settled:array<struct<doc_id:bigint,more:int>>>"


def word_count(text: Column) -> Column:
    """The number of words parted by white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sized: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """``source``, ``source_size``, ``documents``, ``target`` for each source of ``sized``.

    Sources in order of code points, null last, weigh ``weights`` in turn and
    divide ``share`` times the total size.  No target exceeds ``most`` times its
    source's size; what that cuts off goes to the others by weight.  ``share``
    may not exceed ``most``.
    """
    if share > most:
        raise ValueError("the mix asks for more than the sources may give")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(rank, F.lit(len(weights))))
    everything = Window.partitionBy()
    ranked = totals.withColumn("weight", weight).withColumn("most", F.col("source_size") * most)
    # A source is full if its limit is reached before all limits and shares at its level use up the whole.
    until = Window.orderBy(F.col("most") / F.col("weight")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    level = F.sum("most").over(until) + F.col("most") / F.col("weight") * (F.sum("weight").over(everything) - F.sum("weight").over(until))
    filled = ranked.withColumn("wanted", F.sum("source_size").over(everything) * share).withColumn("full", level <= F.col("wanted"))
    rest = F.col("wanted") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("most")).otherwise(rest * F.col("weight") / open_weight)
    return filled.select("source", "source_size", "documents", target.alias("target"))


def _pair(held: Column, item: Column, seed: int) -> Column:
    """One step of the rounding: of ``held`` and ``item`` one gets a whole number, the other is held on."""
    a, x, b, y = held["size"], held["part"], item["size"], item["part"]
    up, down = F.least(a * (1 - x), b * y), F.least(a * x, b * (1 - y))
    chance = F.pmod(F.xxhash64(F.lit(seed), held["doc_id"], item["doc_id"]), F.lit(1 << 40)) / float(1 << 40)

    def step(done: Column, whole: int, kept: Column, part: Column) -> Column:
        settled = F.struct(done["doc_id"].alias("doc_id"), F.lit(whole).alias("more"))
        return F.struct(
            kept["doc_id"].alias("doc_id"), kept["size"].alias("size"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), part)).alias("part"),
            F.array_append(held["settled"], settled).alias("settled"),
        )

    first_gains = F.when(a * (1 - x) <= b * y, step(held, 1, item, y - a * (1 - x) / b)).otherwise(step(item, 0, held, x + b * y / a))
    first_gives = F.when(a * x <= b * (1 - y), step(held, 0, item, y + a * x / b)).otherwise(step(item, 1, held, x - b * (1 - y) / a))
    begun = F.struct(item["doc_id"].alias("doc_id"), item["size"].alias("size"), item["part"].alias("part"), held["settled"].alias("settled"))
    return F.when(a.isNull(), begun).when(chance * (up + down) < down, first_gains).otherwise(first_gives)


def copies(sized: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """``doc_id``, ``source``, ``copies``: how often the mix takes each document.

    Rows with the same id and source are taken equally often.  Documents of size
    0 are taken as often as the whole part of their source's share.
    """
    once = sized.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    known = targets.select(F.col("source").alias("of"), "documents", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("share"))
    items = stored(
        once.join(known, once["source"].eqNullSafe(known["of"])).select(
            "doc_id", "source", F.col("size").cast("double").alias("size"), "documents", F.floor("share").cast("int").alias("whole"), (F.col("share") - F.floor("share")).alias("part")
        ),
        "shares",
    )
    left = items.where("size > 0 and part > 0")
    most = left.agg(F.max("documents")).first()[0] or 0
    nothing = F.lit(None)
    start = F.struct(nothing.alias("doc_id"), nothing.alias("size"), nothing.alias("part"), F.array().alias("settled")).cast(_HELD)
    settled, reach = [], GROUP
    while most:
        group = F.pmod(F.xxhash64(F.lit(seed + reach), "doc_id", "source"), F.ceil(F.col("documents") / reach))
        rounded = stored(
            left.groupBy("source", "documents", group.alias("group"))
            .agg(F.sort_array(F.collect_list(F.struct("doc_id", "size", "part"))).alias("items"))
            .select("source", "documents", F.aggregate("items", start, lambda held, item: _pair(held, item, seed)).alias("held")),
            "rounded",
        )
        settled.append(rounded.select("source", F.explode("held.settled").alias("s")).select("s.doc_id", "source", "s.more"))
        left = rounded.select("held.doc_id", "source", "held.size", "documents", "held.part")
        if reach >= most:
            settled.append(left.select("doc_id", "source", F.when(F.col("part") >= 0.5, 1).otherwise(0).alias("more")))
            break
        reach *= GROUP
    whole = items.select("doc_id", "source", "whole")
    if not settled:
        return whole.withColumnRenamed("whole", "copies")
    more = settled[0]
    for part in settled[1:]:
        more = more.unionByName(part)
    return whole.unionByName(more.withColumnRenamed("more", "whole")).groupBy("doc_id", "source").agg(F.sum("whole").cast("int").alias("copies"))


def mix_plan(docs: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[float, ...] = (5, 2, 1), seed: int = 0) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` for every row of ``docs``.

    ``size`` counts words, ``taken`` those that the mix takes, repeats counted.
    Each source's ``taken`` adds up to its target but for part of one document.
    The same rows and seed give the same mix.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = stored(source_targets(sized, share, most, weights), "targets")
    taken = copies(sized, targets, seed).select(F.col("doc_id").alias("_id"), F.col("source").alias("_of"), "copies")
    known = targets.select(F.col("source").alias("_source"), "source_size", "target")
    return (
        sized.join(known, sized["source"].eqNullSafe(F.col("_source")))
        .join(taken, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_of")))
        .select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
    )


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it; options as for ``mix_plan``."""
    plan = mix_plan(docs, **options).groupBy("doc_id", "source").agg(F.first("copies").alias("copies")).where("copies > 0")
    # The input's columns stay inside ``row``, where no name of ours can clash with them.
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & F.col("row.source").eqNullSafe(F.col("source"))
    return rows.join(plan, same).withColumn("turn", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
