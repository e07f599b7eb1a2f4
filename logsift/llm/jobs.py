"""The operators applied to the whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm import archive, byte_pieces, context_tree, filter_audit, language, lengths, merges, mixture, quality, secrets, spots
from logsift.llm.near_copies import near_copy_classes
from logsift.sources.tables import spread


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A document's fold, fixed by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of the documents' token counts, with what each context limit keeps and cuts."""
    docs = spread(_table(spark, folder, "documents"))
    return lengths.length_histogram(lengths.encoded_lengths(docs, _vocabulary("byte_bpe_50k.tiktoken")))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of the same texts with their last quarter replaced."""
    return spots.edit_likeness(_table(spark, folder, "documents"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores all documents with a byte model that one of seven folds was kept from."""
    return context_tree.score_texts(spread(_table(spark, folder, "documents")), _fold(7) != 2)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-copies that each document belongs to."""
    return near_copy_classes(spread(_table(spark, folder, "documents")))


def bpe_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents' token ids and of the text decoded from them."""
    return merges.round_trips(spread(_table(spark, folder, "documents")), _vocabulary("word_bpe_49k.json"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of half again the corpus takes."""
    return mixture.mix_plan(spread(_table(spark, folder, "documents"))).drop("source")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document's text and whether it passes the quality rules."""
    return quality.judged(spread(_table(spark, folder, "documents")))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds passwords, keys and other secrets."""
    return secrets.secret_report(spread(_table(spark, folder, "documents")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document's text, learned from two of three folds."""
    return language.predict_languages(spread(_table(spark, folder, "documents")), _fold(3) != 1)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page written to a compressed archive and read back."""
    return archive.archived(spread(_table(spark, folder, "pages")))


def byte_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents' byte-level token ids and of the bytes decoded from them."""
    return byte_pieces.byte_round_trips(spread(_table(spark, folder, "documents")), _vocabulary("byte_bpe_multi_50k.tiktoken"))


def filter_effects(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes from each language, in every order."""
    words = filter_audit.survival_words(spread(_table(spark, folder, "documents")), _table(spark, folder, "labels"))
    return filter_audit.order_effects(filter_audit.subset_survivors(words))
