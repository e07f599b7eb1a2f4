"""A hash tree over a data set, so that any row can be checked against one root.

Rows of a source are numbered by id.  The digits of a row's number say where it
hangs in the tree: rows that differ only in the last digit are hashed together,
then those hashes that differ only in the next digit, and so on.  Each block of
rows with equal leading digits is put together by itself, one digit after the
other, with the hashed rows nested in it; only the block's hash goes on to the
level above.  On the way back, each block opens into its rows with their proofs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.binding import let
from logsift.llm.stored import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Nodes hashed together, and how many digits a block spans.
RUN, DIGITS = 16, 2
PATH = "array<struct<left:string,right:string>>"


def leaf_hash(values: list[Column]) -> Column:
    """Digest of a row's values: ``-`` for null, else the length in UTF-8 bytes, ``:`` and the value."""
    texts = [value.cast("string") for value in values]
    told = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*told), 256)


def proof_text(path: Column) -> Column:
    """The hashes that a row's proof consists of, from the row's level to the root."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the hashes beside its way up lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def ranked(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``rank``, from 0 within each ``tree`` by ``order``, and ``nodes``, the tree's number of nodes.

    Rows are sorted across tasks and written with their places; a row's rank is its
    place in its task's part of the tree, plus the sizes of the earlier parts.
    """
    sorted_ = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(sorted_.withColumn("at", F.monotonically_increasing_id()), "places")
    slot = F.shiftright("at", 33)
    tree = Window.partitionBy("of")
    starts = placed.groupBy(F.col("tree").alias("of"), slot.alias("slot")).agg(F.min("at").alias("start"), F.count("at").alias("n"))
    earlier = F.coalesce(F.sum("n").over(tree.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = starts.select("of", "slot", (earlier - F.col("start")).alias("shift"), F.sum("n").over(tree).alias("nodes"))
    told = placed.join(starts, placed["tree"].eqNullSafe(starts["of"]) & (slot == starts["slot"]))
    return told.select(*nodes.columns, (F.col("at") + F.col("shift")).alias("rank"), "nodes")


def _rolled(nodes: DataFrame) -> DataFrame:
    """One node per block, with its hashed nodes nested in ``inside``, a level for each digit."""
    level = nodes.select("tree", "nodes", "rank", "hash", "inside", F.floor(F.col("rank") / RUN**DIGITS).alias("block")).repartition("tree", "block")
    for digit in range(DIGITS):
        run = F.sort_array(F.collect_list(F.struct("rank", "hash", "inside")))
        level = level.groupBy("tree", "nodes", "block", F.floor(F.col("rank") / RUN).alias("run")).agg(run.alias("inside"))
        hashes = F.transform("inside", lambda node: node["hash"])
        joined = F.when(F.col("nodes") > RUN**digit, F.sha2(F.array_join(hashes, ""), 256)).otherwise(F.get(hashes, 0))
        level = level.select("tree", "nodes", "block", F.col("run").alias("rank"), joined.alias("hash"), "inside")
    return level.drop("block")


def _opened(run: Column, above: Column, digit: int = DIGITS - 1) -> Column:
    """The innermost nodes of a block, each with its path from its own level upwards."""
    hashes = F.transform(run, lambda node: node["hash"])

    def one(node: Column, k: Column) -> Column:
        step = F.struct(F.array_join(F.slice(hashes, 1, k), "").alias("left"), F.array_join(F.slice(hashes, k + 2, RUN), "").alias("right"))
        path = F.when(F.col("nodes") > RUN**digit, F.concat(F.array(step), above)).otherwise(above)
        if not digit:
            return F.struct(node["inside"].alias("inside"), path.alias("path"))
        return let(path, lambda known: _opened(node["inside"], known, digit - 1))

    return F.transform(run, one) if not digit else F.flatten(F.transform(run, one))


def _climbed(nodes: DataFrame, top: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``tree``, ``inside``, ``path``, ``subroot`` and ``root`` of every node.

    ``top`` tells the last three once all trees have come down to one node.
    """
    blocks = stored(_rolled(nodes), "blocks")
    smaller = blocks.select("tree", "rank", "hash", F.ceil(F.col("nodes") / RUN**DIGITS).alias("nodes"), F.col("rank").alias("inside"))
    one_left = (smaller.agg(F.max("nodes")).first()[0] or 0) <= 1
    above = top(smaller) if one_left else _climbed(smaller, top).withColumnRenamed("inside", "rank")
    both = blocks.drop("hash").unionByName(above.select("tree", "rank", "path", "subroot", "root"), allowMissingColumns=True)
    met = both.groupBy("tree", "rank").agg(*[F.first(name, ignorenulls=True).alias(name) for name in ("nodes", "inside", "path", "subroot", "root")])
    opened = F.explode(_opened(F.col("inside"), F.col("path")))
    return met.select("tree", opened.alias("node"), "subroot", "root").select("tree", "node.inside", "node.path", "subroot", "root")


def _sources_joined(sources: DataFrame) -> DataFrame:
    """Hangs the sources' own roots into one tree; one row per source comes in and goes out."""
    named = ranked(sources.select(F.lit(0).alias("tree"), F.col("tree").alias("source"), "hash"), ["source"])
    nodes = named.select("tree", "rank", "nodes", "hash", F.struct("source", "hash").alias("inside"))
    end = [F.array().cast(PATH).alias("path"), F.lit(None).cast("string").alias("subroot"), F.col("hash").alias("root")]
    found = _climbed(nodes, lambda last: last.select("tree", "rank", *end))
    return found.select(F.col("inside.source").alias("tree"), F.lit(0).cast("bigint").alias("rank"), "path", F.col("inside.hash").alias("subroot"), "root")


def manifest(docs: DataFrame, carried: dict[str, Column] | None = None) -> DataFrame:
    """``doc_id``, ``source``, ``leaf``, ``path``, ``subroot`` and ``root`` for every row of ``docs``.

    ``leaf`` covers the row's ``FIELDS``; ``path`` holds, level by level, the hashes to
    the left and right of the row's own.  Within a source, null ids come first and
    rows with equal ids follow in order of their leaves, so repeated rows and reruns
    give the same root.  Rows without a source are a source of their own.  Further
    columns are ignored, except those ``carried`` along, by name.
    """
    carried = carried or {}
    told = F.struct("doc_id", F.col("hash").alias("leaf"), *carried)
    leaves = stored(docs.select(F.col("source").alias("tree"), "doc_id", leaf_hash([F.col(name) for name in FIELDS]).alias("hash"), *[c.alias(n) for n, c in carried.items()]), "leaves")
    nodes = ranked(leaves, ["doc_id", "hash"]).select("tree", "rank", "nodes", "hash", told.alias("inside"))
    found = _climbed(nodes, _sources_joined)
    return found.select("inside.doc_id", F.col("tree").alias("source"), *[f"inside.{name}" for name in ("leaf", *carried)], "path", "subroot", "root")
