"""Exact histogram of encoded document lengths, and what it answers.

Documents are counted by their number of tokens.  From the counts per length
alone, sums over all longer documents give, for any context limit, how many
documents fit, how many tokens remain after cutting each document at the
limit, and every quantile of the length.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.stored import stored

#: How the rank file's vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters encoded at a time, so that memory doesn't follow a document's length.
PIECE = 1 << 16
_BORDER = re.compile(r"(?<=\S)\s")


@lru_cache(maxsize=1)
def _encoder(rank_file: bytes):
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _pieces(text: str) -> Iterator[str]:
    """The text in parts that end before white space that follows other text.

    No token reaches across such a place, so the parts' token counts add up.
    """
    at = 0
    while len(text) - at > PIECE:
        border = _BORDER.search(text, at + PIECE)
        if not border:
            break
        yield text[at : border.start()]
        at = border.start()
    yield text[at:]


def encoded_lengths(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """``length``: the number of tokens of each row's whole text (null and empty: 0)."""
    with open(rank_file, "rb") as file:
        ranks = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(ranks).encode_ordinary
        for batch in batches:
            lengths = [sum(len(encode(part)) for part in _pieces(value.as_py() or "")) for value in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], names=["length"])

    return docs.select(F.col(text)).mapInArrow(count, "length bigint")


def length_histogram(lengths: DataFrame, width: int = 1024) -> DataFrame:
    """One row per length that occurs, with sums over the longer documents.

    ``context_limit`` is the length; ``documents`` and ``tokens`` belong to the
    documents of exactly that length; ``documents_cut`` are longer;
    ``tokens_kept`` remain when every document is cut at the limit and
    ``tokens_lost`` don't; ``share_fitting`` is the share of documents that fit
    whole.  An empty input gives no rows.

    Sums run within ranges of ``width`` lengths and then over the ranges'
    totals, so no task sorts all lengths.
    """
    counts = stored(lengths.groupBy("length").agg(F.count(F.lit(1)).alias("documents")), "lengths")  # read twice below
    counted = counts.select("length", "documents", (F.col("length") * F.col("documents")).alias("tokens"), F.floor(F.col("length") / width).alias("span"))
    longer = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    spans = counted.groupBy("span").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).select(
        "span",
        F.coalesce(F.sum("d").over(longer), F.lit(0)).alias("d_above"),
        F.coalesce(F.sum("t").over(longer), F.lit(0)).alias("t_above"),
        F.sum("d").over(everything).alias("all_documents"),
        F.sum("t").over(everything).alias("all_tokens"),
    )
    inside = Window.partitionBy("span").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    cut = F.coalesce(F.sum("documents").over(inside), F.lit(0)) + F.col("d_above")
    above = F.coalesce(F.sum("tokens").over(inside), F.lit(0)) + F.col("t_above")
    lost = F.col("tokens_above") - F.col("length") * F.col("documents_cut")
    return (
        counted.join(spans, "span")
        .select("length", "documents", "tokens", cut.alias("documents_cut"), above.alias("tokens_above"), "all_documents", "all_tokens")
        .select(
            F.col("length").alias("context_limit"),
            "documents",
            "tokens",
            "documents_cut",
            (F.col("all_tokens") - lost).alias("tokens_kept"),
            lost.alias("tokens_lost"),
            (1 - F.col("documents_cut") / F.col("all_documents")).alias("share_fitting"),
        )
    )


def at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """Documents cut and tokens kept at any context limits, also between lengths that occur."""
    wanted = F.explode(F.array(*[F.lit(int(x)).cast("bigint") for x in limits]))
    over = F.col("context_limit") > F.col("limit")
    kept = F.col("documents") * F.least("context_limit", "limit")
    return (
        histogram.select("context_limit", "documents", wanted.alias("limit"))
        .groupBy("limit")
        .agg(F.sum(F.when(over, F.col("documents")).otherwise(0)).alias("documents_cut"), F.sum(kept).alias("tokens_kept"))
    )


def quantiles(histogram: DataFrame, shares: list[float]) -> DataFrame:
    """The smallest length that at least each share of the documents does not exceed."""
    wanted = F.explode(F.array(*[F.lit(float(x)) for x in shares]))
    return (
        histogram.select("context_limit", "share_fitting", wanted.alias("share"))
        .where(F.col("share_fitting") >= F.col("share") - 1e-12)
        .groupBy("share")
        .agg(F.min("context_limit").alias("length"))
    )
