"""How text filters interact: what each removes, in any order, and what only it removes.

Every document becomes a word of 32 bits, one for each subset of the five
filters; a bit is set if the document survives that subset.  Counting how often
each bit is set, per part of the corpus and label, answers every question about
every order without looking at the documents again.  Bits are counted by
carry-save addition: three words become a word of sums and one of carries,
so most of the counting is a few operations on whole columns of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.binding import let
from logsift.llm.stored import stored

FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
#: For each set of filters that a document fails, the subsets that it survives.
SURVIVED = [sum(1 << subset for subset in range(SUBSETS) if not subset & failed) for failed in range(SUBSETS)]


def text_failures(text: Column) -> Column:
    """Bits 0 to 3: the text is short, repetitive, shouting or full of symbols.

    A: under 100 words; B: distinct words under 80%; C: over 10% capitals; D: any of ``#$%&*|``.
    """
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    counts = let(words, lambda w: F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("distinct")))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return let(
        counts,
        lambda c: F.when(c["n"] < 100, 1).otherwise(0)
        + F.when(100 * c["distinct"] < 80 * c["n"], 2).otherwise(0)
        + F.when(100 * capitals > 10 * F.length(text), 4).otherwise(0)
        + F.when(text.rlike("[#$%&*|]"), 8).otherwise(0),
    )


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set, lowest bit first."""
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third : 2 * third], words[2 * third : 3 * third]
            odd = a ^ b
            carries.append(a & b | odd & c)
            words = np.concatenate([odd ^ c, words[3 * third :]])
        counts += weight * (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def survival_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``good``, ``toxic`` and ``word`` of every row of ``docs``.

    ``part`` is the language, empty for null; null text counts as empty.  Filter E
    fails a text that a row with a smaller id has, too; rows without an id neither
    fail it nor make others fail.  A document is good or toxic if any of its labels
    says so, and neither without one.
    """
    text = F.coalesce("text", F.lit(""))
    judged = stored(
        docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_failures(text).alias("failed"), F.sha2(text, 256).alias("digest")),
        "failures",
    )
    first = judged.groupBy(F.col("digest").alias("of")).agg(F.min("doc_id").alias("first")).where("first IS NOT NULL")
    told = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    copied = F.col("first").isNull() & F.col("doc_id").isNotNull()
    failed = F.col("failed") + F.when(copied, 16).otherwise(0)
    return (
        judged.join(first, (F.col("doc_id") == F.col("first")) & (F.col("digest") == F.col("of")), "left")
        .join(told, F.col("doc_id") == F.col("labelled"), "left")
        .select(
            "part",
            F.coalesce("good", F.lit(False)).alias("good"),
            F.coalesce("toxic", F.lit(False)).alias("toxic"),
            F.get(F.array(*[F.lit(word).cast("bigint") for word in SURVIVED]), failed).alias("word"),
        )
    )


def subset_survivors(words: DataFrame) -> DataFrame:
    """``part``, ``subset``, and how many ``documents``, ``good`` and ``toxic`` ones survive that subset of filters."""
    names = ["part", "subset", "documents", "good", "toxic"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column(0).dictionary_encode()
            which, word = parts.indices.to_numpy(), batch.column(3).to_numpy().astype(np.uint32)
            labels = [batch.column(k).to_numpy(zero_copy_only=False) for k in (1, 2)]
            for k, part in enumerate(parts.dictionary):
                here = which == k
                counts = [positional_counts(word[chosen]) for chosen in (here, here & labels[0], here & labels[1])]
                yield pa.RecordBatch.from_arrays([pa.array([part.as_py()] * SUBSETS), pa.array(range(SUBSETS), pa.int32()), *map(pa.array, counts)], names=names)

    counted = words.select("part", "good", "toxic", "word").mapInArrow(count, "part string, subset int, documents bigint, good bigint, toxic bigint")
    return counted.groupBy("part", "subset").agg(*[F.sum(name).alias(name) for name in names[2:]])


def order_effects(survivors: DataFrame) -> DataFrame:
    """What each filter does at each place of each order, from the survivors of all subsets.

    One row per ``part``, ``filter_order`` and ``step``.  ``kept`` documents are left
    after the step and ``removed`` ones go in it; ``redundant`` ones fail its filter
    but were gone before; ``unique_fails`` fail no other filter; ``good_lost`` and
    ``toxic_lost`` are labelled ones among the removed; ``shapley`` adds up the
    filter's removals over all orders.  A part without documents has no rows.
    """
    left = F.map_from_entries(F.collect_list(F.struct("subset", F.struct("documents", "good", "toxic"))))
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    steps = survivors.groupBy("part").agg(left.alias("left")).select("part", "left", F.explode(orders).alias("filter_order"))
    steps = steps.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))

    def subset(letters: Column) -> Column:
        return sum((F.when(F.contains(letters, F.lit(name)), 1 << bit).otherwise(0) for bit, name in enumerate(FILTERS)), F.lit(0))

    steps = steps.select(
        "*",
        F.col("filter_order").substr(F.col("step"), F.lit(1)).alias("filter"),
        subset(F.col("filter_order").substr(F.lit(1), F.col("step") - 1)).alias("before"),
        subset(F.col("filter_order").substr(F.lit(1), F.col("step"))).alias("after"),
    )

    def of(chosen: Column | str, what: str = "documents") -> Column:
        return F.element_at("left", F.col(chosen) if isinstance(chosen, str) else chosen)[what]

    this, every = F.col("after") - F.col("before"), F.lit(SUBSETS - 1)
    removed = of("before") - of("after")
    return steps.select(
        "part", "filter_order", F.col("step").cast("int").alias("step"), "filter", of("after").alias("kept"), removed.alias("removed"),
        (of(F.lit(0)) - of(this) - removed).alias("redundant"), (of(every - this) - of(every)).alias("unique_fails"),
        (of("before", "good") - of("after", "good")).alias("good_lost"), (of("before", "toxic") - of("after", "toxic")).alias("toxic_lost"),
    ).withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")
