"""Byte-level encoding against the rank library, and back."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import pytest
import tiktoken

from logsift.llm import byte_pieces

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@pytest.fixture(scope="module")
def library():
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def coder():
    tokens = byte_pieces.read_ranks(RANKS)
    return byte_pieces.ByteCoder(tokens, byte_pieces.serialised_model(tokens), byte_pieces.split_pattern())


def test_random_texts_get_the_librarys_ids(library, coder):
    draw = random.Random(5)
    alphabet = ["a", "b", "The", " ", " ", "  ", "\n", "\t", "\x1c", " ", "　", "'s", "'ll", "'", "7", "½", "é", "е", "中", "😀", "▁", "⁇", "՘", "\U000323b0", "!", "<unk>", "\0"]
    for _ in range(3000):
        text = "".join(draw.choices(alphabet, k=draw.randint(0, 30)))
        ids = [i for part in coder.encode(text) for i in part]
        assert ids == library.encode_ordinary(text), repr(text)
        assert coder.decode(ids).decode() == text


def test_every_token_comes_back_from_its_own_bytes(coder):
    whole = [t.decode("latin-1").translate(coder.letters) for t in coder.bytes_of]
    assert coder.pieces.encode(whole, num_threads=1) == [[i] for i in range(len(whole))]


def test_long_texts_are_encoded_in_parts(library, coder):
    text = "naïve  Wörter,\n\n and 中文 " * 9000 + "x" * 70_000
    parts = list(coder.encode(text))
    assert len(parts) > 2 and [i for part in parts for i in part] == library.encode_ordinary(text)


def test_every_row_gives_one_row(spark, library):
    rows = [(1, "Hello, world's end", "x"), (1, "Hello, world's end", "x"), (2, None, None), (3, "", "x"), (None, " \n", "x"), (4, "é" * 5000, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string")
    found = {r.doc_id: r for r in byte_pieces.byte_round_trips(docs, RANKS).collect()}
    assert byte_pieces.byte_round_trips(docs, RANKS).count() == len(rows)
    for doc_id, text, _ in rows:
        ids, row = library.encode_ordinary(text or ""), found[doc_id]
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_pieces.byte_round_trips(docs.limit(0), RANKS).count() == 0
    assert {r.doc_id: r.token_ids for r in byte_pieces.encode_bytes(docs, RANKS).collect()}[1] == library.encode_ordinary(rows[0][1])
