"""The five stages from documents to token ids, in order, on rows that the test makes up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logsift.llm import language

#: Column names that the stages use inside.
CLASHING = ["_node", "_turn", "_spans", "_base", "_random", "_row", "row", "node", "turn", "text_", "_id", "_of", "_copies", "copies", "hash"]
KEY = "AKIA" + "Q7ZK2M4XW9PL1TRB"  # made up


def test_digits_and_signs_are_no_language(spark):
    rows = [(k, "the cat and the dog" if k % 2 else "der Hund und die Katze", "en" if k % 2 else "de") for k in range(8)]
    rows += [(10, "12 ½ ²", "en"), (11, None, "en"), (12, "½ и", "de")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.predict_languages(docs, F.col("doc_id") < 10).collect()}
    assert found[10] == found[11] == "und" and found[12] != "und" and found[1] == "en" and found[0] == "de"
