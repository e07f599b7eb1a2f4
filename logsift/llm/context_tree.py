"""Code length of texts under a context-tree weighted byte model.

A byte is predicted bit by bit.  Every bit has a tree of contexts: no byte
before it, the last byte, the last two, up to ``depth``.  Each node estimates
its next bit from its own counts (Krichevsky-Trofimov), and a node's weight
against the deeper ones follows from how well each would have coded the
training texts.  A text's score is the log10 probability of all its bytes and
its end.

Everything that a prediction needs is a function of the last ``depth`` bytes
and the byte itself, a window.  So the corpus is reduced to distinct windows
with their training counts, the trees are weighted in groups of windows that
share their last two context bytes, and texts are scored in blocks that are
sent only the windows they contain.  No task holds the whole model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.words import LOWER, PIECE, SPACED, word_hashes
from logsift.session import new_work_dir

#: Bytes of text scored together.
BLOCK_BYTES = 32 << 20
#: Context bytes that groups of windows share; above them, nodes are at most 65,536 times 255.
ROOT = 2
#: Stands for the end of a text: as a byte (never part of UTF-8) and as a token.
END_BYTE = 255
END_TOKEN = -1
_WORD = 1 << 63


def windows(text: str, depth: int) -> Iterator[np.ndarray]:
    """A number for each byte of the text and its end, made of ``depth`` bytes before it and itself."""
    raw = np.frombuffer(text.encode(), np.uint8)
    framed = np.concatenate([np.zeros(depth, np.uint8), LOWER[raw], np.array([END_BYTE], np.uint8)])
    for at in range(0, len(raw) + 1, PIECE):
        part = framed[at : at + PIECE + depth].astype(np.int64)
        keys = part[: len(part) - depth]
        for k in range(1, depth + 1):
            keys = (keys << 8) | part[k : len(part) - depth + k]
        yield keys


def tokens(text: str) -> np.ndarray:
    """Negative numbers, one for each word and the last for the end of the text."""
    found = (word_hashes(text) | np.uint64(_WORD)).view(np.int64)
    return np.append(np.where(found == END_TOKEN, END_TOKEN - 1, found), END_TOKEN)


class Tally:
    """Distinct numbers and their counts, merged whenever many have gathered."""

    def __init__(self, room: int = 1 << 20):
        self.keys, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.waiting: list[np.ndarray] = []
        self.size, self.room = 0, room

    def add(self, keys: np.ndarray) -> None:
        self.waiting.append(keys)
        self.size += len(keys)
        if self.size > self.room:
            self.merge()

    def merge(self) -> None:
        if not self.waiting:
            return
        keys, counts = np.unique(np.concatenate(self.waiting), return_counts=True)
        self.waiting, self.size = [], 0
        both = np.concatenate([self.keys, keys])
        order = np.argsort(both, kind="stable")
        both, n = both[order], np.concatenate([self.counts, counts])[order]
        first = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]])) if len(both) else np.zeros(0, int)
        self.keys, self.counts = both[first], np.add.reduceat(n, first) if len(first) else n


def corpus_counts(texts: DataFrame, depth: int) -> DataFrame:
    """``item``, ``n``: all windows and words of the texts and how often training texts hold them.

    ``texts`` has the columns ``text`` and ``trained``.  What only other texts
    hold is listed with 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = {True: Tally(), False: Tally()}

        def out(trained: bool) -> pa.RecordBatch:
            tally = tallies[trained]
            tally.merge()
            tallies[trained] = Tally()
            counts = tally.counts if trained else np.zeros(len(tally.keys), np.int64)
            return pa.RecordBatch.from_arrays([pa.array(tally.keys), pa.array(counts)], names=["item", "n"])

        for batch in batches:
            for text, trained in zip(batch.column(0), batch.column(1), strict=True):
                tally = tallies[trained.as_py()]
                text = text.as_py()
                for keys in windows(text, depth):
                    tally.add(keys)
                tally.add(tokens(text))
                if len(tally.keys) > tally.room:
                    yield out(trained.as_py())
        for trained in tallies:
            yield out(trained)

    return texts.select("text", "trained").mapInArrow(run, "item bigint, n bigint").groupBy("item").agg(F.sum("n").alias("n"))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, from x + 8 on exact to 13 digits."""
    low = np.ones_like(x)
    for k in range(8):
        low = low * (x + k)
    z = x + 8
    return (z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - np.log(low)


def _estimated(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that a node's own estimator gives to its bits."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - math.log(math.pi)


@dataclass
class Nodes:
    """Nodes of one depth: context and bits read so far in ``ids``, counts, log weight, share of the own estimate."""

    ids: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    weight: np.ndarray
    share: np.ndarray

    @property
    def chance(self) -> np.ndarray:
        """The own estimate that the next bit is 1."""
        return (self.ones + 0.5) / (self.zeros + self.ones + 1)


def _above(below: Nodes, depth: int) -> tuple[Nodes, np.ndarray]:
    """The nodes of ``depth`` over the next deeper ones, and each of those's place among them."""
    shorter = (((below.ids >> 8) & ((1 << 8 * depth) - 1)) << 8) | (below.ids & 255)
    ids, place = np.unique(shorter, return_inverse=True)
    zeros, ones, deeper = (np.bincount(place, x, len(ids)) for x in (below.zeros, below.ones, below.weight))
    own = _estimated(zeros, ones)
    weight = np.logaddexp(own, deeper) - math.log(2)
    return Nodes(ids, zeros, ones, weight, np.exp(own - math.log(2) - weight)), place


def _bits(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window and each of its byte's 8 bits: the node id at full depth, and the bit."""
    byte, context = keys & 255, keys >> 8
    at = np.arange(8)
    read = (1 << at) | (byte[:, None] >> (8 - at))
    return (context[:, None] << 8) | read, (byte[:, None] >> (7 - at)) & 1


def _subtree(keys: np.ndarray, counts: np.ndarray, depth: int, top: int) -> tuple[Nodes, np.ndarray, np.ndarray, np.ndarray]:
    """Weights the nodes from ``depth`` up to ``top``.

    Returns the top nodes and, for each window's 8 bits, the top node's place,
    the chance of a 1 mixed over these depths, and the bit.
    """
    ids, bit = _bits(keys)
    flat, place = np.unique(ids.ravel(), return_inverse=True)
    n = np.repeat(counts.astype(float), 8)
    ones = np.bincount(place, n * bit.ravel(), len(flat))
    zeros = np.bincount(place, n, len(flat)) - ones
    own = _estimated(zeros, ones)
    level, chance = Nodes(flat, zeros, ones, own, np.ones(len(flat))), None
    for d in range(depth, top - 1, -1):
        if d < depth:
            level, up = _above(level, d)
            place = up[place]
        share, here = level.share[place], level.chance[place]
        chance = here if chance is None else share * here + (1 - share) * chance
    return level, place.reshape(-1, 8), chance.reshape(-1, 8), bit


def _top_mix(top: Nodes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each top node: its id, and a and b so that a + b * (chance there) mixes in all shorter contexts."""
    a, b = np.zeros(len(top.ids)), np.ones(len(top.ids))
    level, place = top, np.arange(len(top.ids))
    for depth in range(ROOT - 1, -1, -1):
        level, up = _above(level, depth)
        place = up[place]
        share = level.share[place]
        a, b = share * level.chance[place] + (1 - share) * a, (1 - share) * b
    return top.ids, a, b


def window_scores(counts: DataFrame, depth: int) -> DataFrame:
    """``item``, ``value``: the log10 probability of each window's byte after its context.

    ``counts`` holds every window to be scored, with its training count; it is
    read twice, so it should be a stored table.  Between the two passes, the
    driver weighs the contexts of at most two bytes, whose number is bounded by
    the alphabet and not by the corpus.
    """
    grouped = counts.withColumn("root", F.shiftright("item", 8).bitwiseAND((1 << 8 * ROOT) - 1)).groupBy("root")

    def tops(group: pa.Table) -> pa.Table:
        level = _subtree(group["item"].to_numpy(), group["n"].to_numpy(), depth, ROOT)[0]
        return pa.table({"ids": level.ids, "zeros": level.zeros, "ones": level.ones, "weight": level.weight})

    rows = grouped.applyInArrow(tops, "ids bigint, zeros double, ones double, weight double").toArrow()
    level = [rows[name].to_numpy() for name in ("ids", "zeros", "ones", "weight")]
    order = np.argsort(level[0])
    ids, a, b = _top_mix(Nodes(*(x[order] for x in level), np.ones(len(order))))

    def score(group: pa.Table) -> pa.Table:
        keys = group["item"].to_numpy()
        level, place, chance, bit = _subtree(keys, group["n"].to_numpy(), depth, ROOT)
        at = np.searchsorted(ids, level.ids)
        chance = a[at][place] + b[at][place] * chance
        value = np.log10(np.where(bit == 1, chance, 1 - chance)).sum(axis=1)
        return pa.table({"item": keys, "value": value})

    return grouped.applyInArrow(score, "item bigint, value double")


SCORES = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, token_logs double, score double, n_bytes bigint"


def score_texts(docs: DataFrame, trained: Column, depth: int = 5) -> DataFrame:
    """Scores every row's whole text with a model of the rows where ``trained`` holds.

    Returns ``doc_id``, ``held_out`` (not trained on), ``n_tokens`` (words and
    the text's end), ``n_known`` (those that training texts hold),
    ``train_tokens``, ``base_score`` (log10 probability under single-token
    counts plus one), ``score`` (log10 probability under the context trees) and
    ``bits_per_byte``.  A-Z are read as a-z, null text as empty.  Repeated rows
    are scored each; without any training text all bits have the chance 1/2.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(trained, F.lit(False)).alias("trained"))
    stored = new_work_dir(spark, "context-tree")
    corpus_counts(texts, depth).write.parquet(stored)
    counts = spark.read.parquet(stored)
    known = counts.where("item < 0 and n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("n").alias("distinct")).first()
    values = window_scores(counts.where("item >= 0"), depth).unionByName(
        counts.where("item < 0").select("item", F.col("n").cast("double").alias("value"))
    )
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(size // BLOCK_BYTES + 1)))

    def contents(group: pa.Table) -> pa.Table:
        tally = Tally()
        for text in group["text"]:
            text = text.as_py()
            for keys in windows(text, depth):
                tally.add(keys)
            tally.add(tokens(text))
        tally.merge()
        return pa.table({"block": pa.repeat(group["block"][0], len(tally.keys)), "item": tally.keys})

    def score(group: pa.Table, lookup: pa.Table) -> pa.Table:
        items, value = lookup["item"].to_numpy(), lookup["value"].to_numpy()
        order = np.argsort(items)
        items, value = items[order], value[order]
        split = np.searchsorted(items, 0)
        logs = np.log10(value[:split] + 1)

        def looked_up(keys: np.ndarray) -> np.ndarray:
            return np.searchsorted(items, np.sort(keys))  # sorted keys find their places faster

        rows = []
        for key, text, was in zip(group["doc_id"], group["text"], group["trained"], strict=True):
            text = text.as_py()
            at = looked_up(tokens(text))
            total = sum(float(value[looked_up(keys)].sum()) for keys in windows(text, depth))
            rows.append((key.as_py(), not was.as_py(), len(at), int((value[at] > 0).sum()), float(logs[at].sum()), total, len(text.encode())))
        names = [part.split()[0] for part in SCORES.split(", ")]
        kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64()]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    contained = blocks.groupBy("block").applyInArrow(contents, "block bigint, item bigint").join(values, "item").select("block", "item", "value")
    scored = blocks.groupBy("block").cogroup(contained.groupBy("block")).applyInArrow(score, SCORES)
    start = math.log10(known["tokens"] + known["distinct"] + 1)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(known["tokens"]).cast("bigint").alias("train_tokens"),
        (F.col("token_logs") - F.col("n_tokens") * start).alias("base_score"), "score",
        (-F.col("score") / math.log10(2) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )
