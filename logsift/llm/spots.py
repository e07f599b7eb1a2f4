"""Fingerprints from content words that follow common words.

Each common word in a text (an anchor) starts a chain with the next content
words; the chains' hashes form the text's set of spots.  Prose keeps most of
its spots when passages are cut, added or reordered, while menus within it add
few.  A text that has hardly any common words, such as a list or one in another
language, starts a chain at every content word instead, so all of it counts.
Two sets are compared by their Jaccard likeness, and sizes alone rule out most
pairs.
"""

from __future__ import annotations

import binascii
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.words import LETTERS, SPACED, chain, word_hashes

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in a is that for it was on with as by at from are "
    "der die das und in den von zu mit ist für auf im nicht als ein eine dem des auch "
    "de la le et les des en un une du que est pour dans qui par pas au sur "
    "el los las y del se por con no para su al lo como más"
).split()
CHAIN = 2
#: Up to this share of common words, every content word starts a chain; from twice the share on, none does.
FEW = 0.08
_SLOT = 1024


def _sorted_hashes(words: list[str]) -> np.ndarray:
    return np.unique(word_hashes(" ".join(words)))


_ANCHORS = _sorted_hashes(COMMON_WORDS)


def spots(text: str, anchors: np.ndarray = _ANCHORS, length: int = CHAIN) -> np.ndarray:
    """The sorted set of 32-bit spot hashes of a whole text.

    The start of the text counts as an anchor, so a text with one content word
    has a spot.  With few common words, the chains of all content words are
    added; between ``FEW`` and twice that share they fade out by hash, so one
    common word more or less changes few spots.  A text without content words is
    described by its separate words, one of only white space by the empty set.
    """
    words = word_hashes(text, LETTERS)
    common = np.isin(words, anchors) if len(words) else np.zeros(0, bool)
    content = np.flatnonzero(~common)
    if not len(content):
        return np.unique((word_hashes(text, SPACED) >> np.uint64(32)).astype(np.uint32))
    at = np.flatnonzero(common)
    first = np.concatenate([[0], np.searchsorted(content, at)])
    lead = np.concatenate([np.zeros(1, np.uint64), words[at]])
    follow = np.concatenate([words[content], np.zeros(length, np.uint64)])  # chains may run past the end
    kept = (first < len(content))
    first, lead = first[kept], lead[kept]
    hashes = chain(lead, *[follow[first + k] for k in range(length)]) >> np.uint64(32)
    added = min(1.0, max(0.0, 2 - len(at) / (FEW * len(words))) ** 2)
    if added:
        every = chain(np.zeros(len(content), np.uint64), *[follow[k : k + len(content)] for k in range(length)]) >> np.uint64(32)
        hashes = np.concatenate([hashes, every[every < added * (1 << 32)]])
    return np.unique(hashes.astype(np.uint32))


def likeness(a: np.ndarray, b: np.ndarray, at_least: float = 0.0) -> float:
    """Jaccard likeness of two spot sets; two empty sets are alike.

    Sets whose sizes alone keep them below ``at_least`` give 0 unread.
    """
    small, large = sorted((len(a), len(b)))
    if not large:
        return 1.0
    if not small or small < at_least * large:
        return 0.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    found = shared / (small + large - shared)
    return found if found >= at_least else 0.0


def as_text(found: np.ndarray) -> str:
    """The set as a printable fingerprint: base64 of its hashes in order."""
    return binascii.b2a_base64(found.astype("<u4").tobytes(), newline=False).decode()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(binascii.a2b_base64(fingerprint), "<u4")


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` and ``spots`` (array of bigint) of every row; null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [spots(value.as_py() or "") for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([as_text(s) for s in sets], pa.string()), pa.array([s.astype(np.int64) for s in sets], pa.list_(pa.int64()))],
                names=[key, "fingerprint", "spots"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, fingerprint string, spots array<bigint>")


def matches(queries: DataFrame, prints: DataFrame, at_least: float = 0.8, key: str = "doc_id") -> DataFrame:
    """All rows of ``prints`` whose likeness to a row of ``queries`` reaches ``at_least``.

    Sizes are cut into ranges with the ratio ``at_least``, so a match lies in
    the query's range or one beside it.  Within them, two sets that alike share
    one of the first few spots of each; only such pairs are compared.  Both
    inputs come from ``fingerprints``; returns ``query``, ``match``, ``likeness``.
    """
    size = F.size("spots")
    span = F.floor(F.log(size) / -math.log(at_least) + 1e-9)
    leading = F.slice("spots", 1, (size - F.ceil(size * at_least - 1e-9) + 1).cast("int"))
    some = size > 0
    left = queries.where(some).select(
        F.col(key).alias("query"), F.col("spots").alias("a"), F.explode(leading).alias("spot"), F.sequence(span - 1, span + 1).alias("spans")
    ).select("query", "a", "spot", F.explode("spans").alias("span"))
    right = prints.where(some).select(F.col(key).alias("match"), F.col("spots").alias("b"), span.alias("span"), F.explode(leading).alias("spot"))
    shared = F.size(F.array_intersect("a", "b"))
    alike = shared / (F.size("a") + F.size("b") - shared)
    empty = queries.where(~some).select(F.col(key).alias("query"), F.lit(0).alias("n")).join(
        prints.where(~some).select(F.col(key).alias("match"), F.lit(0).alias("n")), "n"
    )
    return (
        left.join(right, ["span", "spot"])
        .where(F.least(F.size("a"), F.size("b")) >= at_least * F.greatest(F.size("a"), F.size("b")))
        .select("query", "match", alike.alias("likeness"))
        .where(F.col("likeness") >= at_least)
        .distinct()
        .unionByName(empty.select("query", "match", F.lit(1.0).alias("likeness")))
    )


def _slots_before(rows: DataFrame) -> DataFrame:
    """For each occupied slot the one before it, and for the first the last."""
    slots = rows.select("slot").distinct().withColumn("region", F.floor(F.col("slot") / _SLOT))
    near = slots.withColumn("near", F.lag("slot").over(Window.partitionBy("region").orderBy("slot")))
    regions = slots.groupBy("region").agg(F.max("slot").alias("top"))
    far = F.coalesce(F.lag("top").over(Window.orderBy("region")), F.max("top").over(Window.partitionBy()))
    return near.join(regions.select("region", far.alias("far")), "region").select("slot", F.coalesce("near", "far").alias("before"))


def with_next(docs: DataFrame) -> DataFrame:
    """Rows laid out so that each document is followed by the next by ``doc_id``.

    Ids fall into slots of 1,024 neighbours; each slot also gets the first
    document of the next slot (``borrowed``), so a reader of one partition sees
    every document's successor.  Equal ids are ordered by text, null ids come
    first, and the first document follows the last.
    """
    slot = F.coalesce(F.floor(F.col("doc_id") / _SLOT), F.lit(-(1 << 54)))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), slot.alias("slot"))
    heads = rows.groupBy("slot").agg(F.min(F.struct("doc_id", "text")).alias("head"))
    borrowed = heads.join(_slots_before(rows), "slot").select("head.doc_id", "head.text", F.col("before").alias("slot"), F.lit(True).alias("borrowed"))
    return rows.withColumn("borrowed", F.lit(False)).unionByName(borrowed).repartition("slot").sortWithinPartitions("slot", "borrowed", "doc_id", "text")


EDIT_SCHEMA = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)


def edit_likeness(docs: DataFrame) -> DataFrame:
    """How far fingerprints follow an edit: each document against itself with its last quarter replaced.

    The last quarter of the characters gives way to the beginning of the next
    document by ``doc_id``.  Returns the document's length, the edited text's
    SHA-256, both fingerprints, and the likeness of the document's fingerprint
    to the edited text's (``near_edited``) and to the next document's
    (``near_next``).  Null text counts as empty; every input row gives one row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = []
            for key, text, borrowed in zip(*(batch.column(k) for k in range(3)), strict=True):
                text = text.as_py()
                found = spots(text)
                if held:
                    one, own, mine = held
                    cut = len(own) // 4
                    edited = own[: len(own) - cut] + text[:cut]
                    changed = spots(edited) if cut else mine
                    rows.append((one, len(own), hashlib.sha256(edited.encode()).hexdigest(), as_text(mine), as_text(changed), likeness(mine, changed), likeness(mine, found)))
                held = None if borrowed.as_py() else (key.as_py(), text, found)
            columns = list(zip(*rows, strict=True)) or [()] * 7
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            names = [part.split()[0] for part in EDIT_SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return with_next(docs).select("doc_id", "text", "borrowed").mapInArrow(run, EDIT_SCHEMA)
