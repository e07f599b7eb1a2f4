"""Groups of near-copies among documents, by weighted runs of words.

Each document becomes a weighted set of runs of five words.  Every element of
the set arrives again and again at random times, the sooner the heavier it is,
each time in one of the signature's places; a place keeps its first arrival.
Two signatures then agree in a place with the probability that their weighted
sets are alike, and arrivals that come too late for all places are not drawn.
A text that repeats itself has a second signature with equal weights, so pairs
that differ only in how often they say something are candidates as well.

Equal bands of signatures tie documents into families of candidates.  Within a
family all pairs are compared exactly, in blocks of documents, so a family of
any size is spread over many tasks and no pair is written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.components import components
from logsift.llm.stored import stored
from logsift.llm.words import chain, mix, shingles, word_hashes

#: With 48 bands of 9 places, a pair whose sets are 0.8 alike shares a band in 99.9 of 100 cases.
BANDS, PLACES = 48, 9
#: Documents of a family compared at a time; also the columns of one matrix product.
BLOCK, COLUMNS = 256, 8192


def signature(keys: np.ndarray, weight: np.ndarray, size: int = BANDS * PLACES) -> np.ndarray:
    """For each place the element that arrives there first; empty for an empty set."""
    best, owner = np.full(size, np.inf), np.zeros(size, np.uint64)
    if not len(keys):
        return owner[:0]
    clock = np.zeros(len(keys))
    drawn, width = 0, max(1, 2 * size // len(keys))
    while len(keys):
        turn = np.arange(drawn + 1, drawn + width + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        random = mix(keys[:, None] + turn)
        gaps = -np.log(((random >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)) / weight[:, None]
        arrival = clock[:, None] + np.cumsum(gaps, axis=1)
        place = ((mix(random) >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)
        row, column = np.nonzero(arrival < best.max())
        when, where = arrival[row, column], place[row, column].astype(np.int64)
        np.minimum.at(best, where, when)
        won = when == best[where]
        owner[where[won]] = keys[row[won]]
        waiting = arrival[:, -1] < best.max()
        keys, weight, clock = keys[waiting], weight[waiting], arrival[waiting, -1]
        drawn, width = drawn + width, min(2 * width, 4096)
    return owner


def band_keys(found: np.ndarray) -> np.ndarray:
    """One number for each band of a signature."""
    if not len(found):
        return np.zeros(0, np.int64)
    bands = found.reshape(BANDS, PLACES)
    return chain(np.arange(BANDS, dtype=np.uint64), *bands.T).view(np.int64)


def text_bands(text: str) -> np.ndarray:
    """Band keys of a text's weighted runs and of the same runs with equal weights.

    Both kinds are drawn alike, so a text without repeats needs only one.
    """
    keys, counts = np.unique(shingles(word_hashes(text)), return_counts=True)
    equal = band_keys(signature(keys, np.ones(len(keys))))
    if not (counts > 1).any():
        return equal
    return np.union1d(equal, band_keys(signature(keys, 1 + np.log(counts))))


def _node(text: Column) -> Column:
    """Equal texts have equal numbers."""
    return F.xxhash64(F.md5(text), F.octet_length(text))


def _signed(texts: DataFrame) -> DataFrame:
    """``node``, ``first_id`` and ``bands`` of every different text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = [text_bands(text.as_py()) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(bands, pa.list_(pa.int64()))], names=["node", "doc_id", "bands"])

    signed = texts.select("node", "doc_id", "text").mapInArrow(run, "node bigint, doc_id bigint, bands array<bigint>")
    return signed.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))


def _families(signed: DataFrame) -> DataFrame:
    """Components of the documents that share a band with another."""
    members = signed.select("node", F.explode("bands").alias("band"))
    leaders = members.groupBy("band").agg(F.min("node").alias("leader"), F.count("node").alias("n")).where("n > 1")
    return components(members.join(leaders, "band").select(F.col("node").alias("a"), F.col("leader").alias("b")))


def alike(sets: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Jaccard likeness of every set of the first list to every one of the second."""
    together = sets + others
    owner = np.repeat(np.arange(len(together)), [len(s) for s in together])
    _, column, count = np.unique(np.concatenate([*together, np.zeros(0, np.uint64)]), return_inverse=True, return_counts=True)
    shared = count > 1
    kept = shared[column]
    owner, column = owner[kept], (np.cumsum(shared) - 1)[column[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(others)))
    for at in range(0, int(shared.sum()), COLUMNS):
        low, high = np.searchsorted(column, [at, at + COLUMNS])
        held = np.zeros((len(together), COLUMNS), np.float32)
        held[owner[low:high], column[low:high] - at] = 1
        common += held[: len(sets)] @ held[len(sets) :].T
    sizes = np.array([len(s) for s in together], float)
    return common / (sizes[: len(sets), None] + sizes[None, len(sets) :] - common)


def _spanning(near: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that join the same rows and columns as all links of the matrix."""
    rows, columns = set(range(near.shape[0])), set(range(near.shape[1]))
    while rows:
        reach = [(rows.pop(), True)]
        while reach:
            at, is_row = reach.pop()
            found = np.flatnonzero(near[at] if is_row else near[:, at])
            rest = columns if is_row else rows
            for other in rest.intersection(found.tolist()):
                rest.discard(other)
                reach.append((other, not is_row))
                yield (at, other) if is_row else (other, at)


def _verified(members: DataFrame, at_least: float) -> DataFrame:
    """Links between documents of a family that are alike enough, as many as connect them.

    ``members``: ``family``, ``node``, ``text``.
    """
    sizes = members.groupBy("family").agg(F.ceil(F.count("node") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    spread = (
        members.join(sizes, "family")
        .select("family", "node", "text", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "text")
    )

    def compare(group: pa.Table) -> pa.Table:
        nodes, place = np.unique(group["node"].to_numpy(), return_index=True)
        texts = group["text"].take(pa.array(place))
        sets = [np.unique(shingles(word_hashes(text.as_py()))) for text in texts]
        own, low, high = group["own"].to_numpy()[place], group["low"][0].as_py(), group["high"][0].as_py()
        first, second = np.flatnonzero(own == low), np.flatnonzero(own == high)
        if not len(first) or not len(second):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        near = alike([sets[k] for k in first], [sets[k] for k in second]) >= at_least
        links = list(_spanning(near))
        return pa.table({"a": nodes[first[[a for a, _ in links]]], "b": nodes[second[[b for _, b in links]]]} if links else {"a": nodes[:0], "b": nodes[:0]})

    return spread.groupBy("family", "low", "high").applyInArrow(compare, "a bigint, b bigint")


def _classes(docs: DataFrame, at_least: float) -> tuple[DataFrame, DataFrame]:
    """The texts with their ``node``; for each node its class's smallest id and node."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("node", _node(F.col("text")))
    signed = stored(_signed(texts), "signatures")
    families = _families(signed).withColumnRenamed("component", "family")
    firsts = signed.select("node", "first_id")
    chosen = firsts.join(families, "node")
    same_id = texts["doc_id"].eqNullSafe(chosen["first_id"])
    members = texts.join(chosen, (texts["node"] == chosen["node"]) & same_id).select("family", texts["node"], "text")
    groups = components(_verified(members, at_least))
    placed = firsts.join(groups, "node", "left").select("node", "first_id", F.coalesce("component", "node").alias("component"))
    heads = placed.groupBy("component").agg(F.min(F.struct("first_id", "node")).alias("head"))
    return texts, placed.join(heads, "component").select("node", F.col("head.first_id").alias("class_id"), F.col("head.node").alias("head"))


def near_copy_classes(docs: DataFrame, at_least: float = 0.8) -> DataFrame:
    """``doc_id``, ``class_id`` for every row: near-copies share the smallest id of their class.

    Two documents are near-copies if the Jaccard likeness of their sets of
    five-word runs reaches ``at_least`` (A-Z read as a-z, words parted by white
    space; fewer than five words are one run), and classes are closed under
    it.  Null counts as empty; texts without words are near-copies only of equal
    texts.
    """
    texts, classes = _classes(docs, at_least)
    return texts.select("doc_id", "node").join(classes, "node").select("doc_id", "class_id")


def drop_near_copies(docs: DataFrame, at_least: float = 0.8) -> DataFrame:
    """The rows of ``docs`` without near-copies: of each class, one with the smallest id stays."""
    _, classes = _classes(docs, at_least)
    heads = classes.where("node = head").select("class_id", "head")
    # The input's columns stay inside ``row``, where no name of ours can clash with them.
    marked = docs.select(F.struct("*").alias("row"), _node(F.coalesce("text", F.lit(""))).alias("node"))
    kept = marked.join(heads, (F.col("node") == F.col("head")) & F.col("row.doc_id").eqNullSafe(F.col("class_id")))
    turn = F.row_number().over(Window.partitionBy("node").orderBy("node"))
    return kept.withColumn("turn", turn).where("turn = 1").select("row.*")
