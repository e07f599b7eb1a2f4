"""Byte-level BPE run by sentencepiece, from a plain list of byte strings and their ranks.

The ranks become a sentencepiece model without any training: each byte is
written as one printable character, each byte string is a piece, and a piece's
score is its negative rank, so that merging joins the lowest rank first.
The model changes no character on the way in.  Texts are split beforehand, as
the rank list expects, and the parts are encoded separately.  Decoding looks up
each id's bytes.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How a text is split before merging; ``{letter}``, ``{digit}`` and ``{other}`` stand for sets of characters.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?{other}+|\s+(?!\S)|\s+"
#: Unicode's white space.
SPACE = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
#: A word with the space before it, or white space.  No match of the split pattern reaches across these.
_chunks = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+").findall
_border = re.compile(f"(?<=[^{SPACE}])[{SPACE}]").search
#: Characters encoded at a time, so that memory follows the text's length but slowly.
PART = 1 << 16
#: Characters of words whose ids a worker remembers before it starts anew.
REMEMBERED = 3_000_000


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file in order of rank; every single byte must be among them."""
    with open(path, "rb") as file:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}
    tokens = [ranks.get(rank, b"") for rank in range(len(ranks))]
    if not all(tokens) or len({t for t in tokens if len(t) == 1}) < 256:
        raise ValueError(f"{path} needs ranks without gaps and all single bytes")
    return tokens


def byte_letters() -> dict[int, str]:
    """``str.translate`` table from each byte, read as Latin-1, to the printable character that stands for it."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {byte: chr(byte if byte in printable else next(others)) for byte in range(256)}


def serialised_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece model whose piece ids are the tokens' ranks."""
    from sentencepiece import sentencepiece_model_pb2

    letters = byte_letters()
    model = sentencepiece_model_pb2.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=token.decode("latin-1").translate(letters), score=-rank)
    model.pieces.add(piece="⁇", type=model.SentencePiece.UNKNOWN)  # required; no byte is written so
    trainer, normalizer = model.trainer_spec, model.normalizer_spec
    trainer.model_type, trainer.unk_id = trainer.BPE, len(tokens)
    trainer.bos_id = trainer.eos_id = trainer.pad_id = -1
    normalizer.name = "identity"
    normalizer.add_dummy_prefix = normalizer.remove_extra_whitespaces = normalizer.escape_whitespaces = False
    return model.SerializeToString()


def split_pattern() -> str:
    """The split pattern with letters and digits as tiktoken knows them.

    The ``regex`` module may follow a later Unicode version.  Characters that are
    letters or digits only there count as other characters.
    """
    import regex
    import tiktoken

    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    later: list[str] = []
    for kind in (r"\p{L}", r"\p{N}"):
        known = tiktoken.Encoding("kind", pat_str=kind, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        later += [c for c in regex.findall(kind, characters) if not known.encode_ordinary(c)]
    runs = groupby(enumerate(sorted(map(ord, later))), lambda place: place[1] - place[0])
    new = "[" + "".join(f"\\U{run[0][1]:08x}-\\U{run[-1][1]:08x}" for run in (list(run) for _, run in runs)) + "]"
    sets = {"letter": r"\p{L}", "digit": r"\p{N}", "other": r"[^\s\p{L}\p{N}]"}
    if later:
        sets = {"letter": rf"[\p{{L}}--{new}]", "digit": rf"[\p{{N}}--{new}]", "other": rf"[[^\s\p{{L}}\p{{N}}]||{new}]"}
    return "(?V1)" + SPLIT.format(**sets)


class ByteCoder:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, tokens: list[bytes], model: bytes, split: str):
        import regex
        import sentencepiece

        self.bytes_of = tokens
        self.letters = byte_letters()
        self.split = regex.compile(split).findall
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.known: dict[str, list[int]] = {}
        self.held = 0

    def _learn(self, chunks: set[str]) -> None:
        """Encodes new chunks, all in one call, which costs far less than one call each."""
        split = [[part.encode().decode("latin-1").translate(self.letters) for part in self.split(chunk)] for chunk in chunks]
        found = iter(self.pieces.encode(list(chain.from_iterable(split)), num_threads=1))
        for chunk, parts in zip(chunks, split, strict=True):
            self.known[chunk] = list(chain.from_iterable(islice(found, len(parts))))
            self.held += len(chunk)

    def encode(self, text: str) -> Iterator[list[int]]:
        """The text's ids, some at a time; together they are those of the whole text."""
        at = 0
        while at < len(text):
            border = _border(text, at + PART)
            end = border.start() if border else len(text)
            chunks = _chunks(text[at:end])
            if self.held > REMEMBERED:
                self.known.clear()
                self.held = 0
            if new := set(chunks).difference(self.known):
                self._learn(new)
            yield list(chain.from_iterable(map(self.known.__getitem__, chunks)))
            at = end

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes of the tokens; ids cut anywhere give the same bytes in the end."""
        return b"".join(map(self.bytes_of.__getitem__, ids))


@lru_cache(maxsize=1)
def _coder(tokens: tuple[bytes, ...], model: bytes, split: str) -> ByteCoder:
    return ByteCoder(list(tokens), model, split)


ROUND_TRIP = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string()), ("n_bytes", pa.int64())])


def byte_round_trips(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """Digests of every row's token ids and of the bytes decoded from them.

    ``ids_sha256`` covers the decimal ids joined by commas, ``decoded_sha256``
    the decoded bytes, ``n_bytes`` of them.  Every row of ``docs`` gives one row,
    repeated ones and null ids included; null text counts as empty and has no
    tokens.  Columns other than ``doc_id`` and the text aren't read.
    """
    tokens = tuple(read_ranks(rank_file))
    told = tokens, serialised_model(list(tokens)), split_pattern()

    def digests(coder: ByteCoder, value: str) -> tuple[int, str, str, int]:
        n = size = 0
        ids_digest, decoded_digest = hashlib.sha256(), hashlib.sha256()
        for ids in coder.encode(value):
            ids_digest.update(("," * bool(n) + ",".join(map(str, ids))).encode())
            decoded = coder.decode(ids)
            decoded_digest.update(decoded)
            n, size = n + len(ids), size + len(decoded)
        return n, ids_digest.hexdigest(), decoded_digest.hexdigest(), size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(*told)
        for batch in batches:
            rows = [digests(coder, value.as_py() or "") for value in batch.column(1)]
            columns = [batch.column(0), *(list(c) for c in zip(*rows, strict=True))] if rows else [[]] * len(ROUND_TRIP)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, ROUND_TRIP, strict=True)], schema=ROUND_TRIP)

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string, n_bytes bigint"
    return docs.select(F.col("doc_id").cast("bigint"), text).mapInArrow(run, schema)


def encode_bytes(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """Adds ``token_ids``, the ids of each row's whole text; null text has none.  A column of that name is replaced."""
    tokens = tuple(read_ranks(rank_file))
    told = tokens, serialised_model(list(tokens)), split_pattern()

    @F.pandas_udf("array<int>")
    def ids(texts):
        encode = _coder(*told).encode
        return texts.map(lambda value: list(chain.from_iterable(encode(value or ""))))

    return docs.withColumn("token_ids", ids(F.col(text)))
