"""Byte-pair encoding as a stream, with a lookahead derived from the merge list.

Tokens before a border between two tokens are those of the text before it.  The
token that crosses the end of what has been read is no longer than the longest
one, so the word has a border that near to the end.  Tokens that all texts up to
such a border share are stable: they stay as they are however the word goes on,
and are given out.  Two longest tokens are mostly enough to see that.

There is a bound, too.  Later characters can only change a token through a chain
of merges, each later in the list than the one before and each next to it on the
left.  The longest such chain is a lookahead that suffices for every word, so a
word of any length takes constant memory.  The decoder turns tokens back into
text one at a time.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_END = "</w>"
#: Recent words whose tokens a worker remembers, and as many older ones.
REMEMBERED = 300_000
#: Unicode's white space.
_SPACE = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
_words = re.compile(f"[^{_SPACE}]+").findall
#: Separators that str.split() takes for white space and the vocabulary does not.
_ODD = re.compile("[\\x1c-\\x1f]").search


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class Merger:
    """Tokenizer of one vocabulary file with lower-cased words and word ends."""

    def __init__(self, definition: str):
        import regex

        told = json.loads(definition)
        model = told["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {x["content"]: x["id"] for x in told["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        self.ranks: dict[tuple[str, str], int] = {}
        for rank, pair in enumerate(model["merges"]):
            self.ranks[tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair)] = rank
        self.lookahead = sufficient_lookahead(list(self.ranks))
        self.longest = max(len(token.removesuffix(WORD_END)) for token in self.ids)
        self.shown = byte_characters()
        self.bytes = {c: b for b, c in self.shown.items()}
        self.to_shown = str.maketrans({chr(b): c for b, c in self.shown.items()})
        self.split = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_SPACE}\p{{L}}\p{{N}}]+").findall
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split if self.special else lambda text: [text]
        self.known = _Words(self)

    def merged(self, symbols: list[str]) -> list[str]:
        """Joins, again and again, the leftmost pair that comes first in the merge list."""
        rank, none = self.ranks.get, len(self.ranks)
        order = [rank(pair, none) for pair in zip(symbols, symbols[1:])]
        while order and (first := min(order)) < none:
            k = order.index(first)
            symbols[k : k + 2] = [symbols[k] + symbols[k + 1]]
            del order[k]
            if k:
                order[k - 1] = rank((symbols[k - 1], symbols[k]), none)
            if k < len(order):
                order[k] = rank((symbols[k], symbols[k + 1]), none)
        return symbols

    def settled(self, text: str) -> list[str]:
        """The first tokens of every longer word that begins with ``text``, as far as it decides them."""
        nearest = len(text) - self.longest + 1
        shared, known = set(range(nearest + 1)), set()
        for end in range(len(text), nearest - 1, -1):
            if end not in known:  # else a border of a longer text, whose tokens before it are the same
                tokens = self.merged([*text[:end]])
                known.update(borders := set(accumulate(map(len, tokens))))
                shared &= borders
        found, room = [], max(shared, default=0)
        for token in tokens:
            if room <= 0:
                break
            found.append(token)
            room -= len(token)
        return found

    def stream(self, pieces: Iterable[str]) -> Iterator[str]:
        """Tokens of one word that arrives in pieces, each given out once later characters can't change it."""
        held = ""
        for piece in pieces:
            held += piece
            at, size = 0, 2 * self.longest
            while len(held) - at > size:  # at least one character follows, so none of these ends the word
                done = self.settled(held[at : at + size])
                yield from done
                at, size = at + sum(map(len, done)), 2 * self.longest if done else size + self.longest
            held = held[at:]
        if held:
            yield from self.merged([*held[:-1], held[-1] + WORD_END])

    def tokens_of(self, word: str) -> tuple[str, str]:
        """Ids and tokens of a text without white space, each joined by one space."""
        plain = word.isascii() and word.isprintable()
        if not plain:
            word = unicodedata.normalize("NFC", word).replace("Σ", "σ")  # lower case without a final form
        word = word.lower()
        parts = [word] if word.isalpha() else self.split(word)
        if plain and len(parts) > 1:
            found = [self.known[part] for part in parts]
            return " ".join([x[0] for x in found]), " ".join([x[1] for x in found])
        tokens = []
        for part in parts:
            symbols = part if plain else part.encode().decode("latin-1").translate(self.to_shown)
            tokens += self.stream((symbols,))
        return " ".join([str(self.ids[t]) for t in tokens]), " ".join(tokens)

    def encode(self, text: str) -> tuple[int, str, str]:
        """The number of tokens, their ids and their strings, each joined by one space."""
        found = []
        for k, part in enumerate(self.cut(text)):
            if k % 2:
                found.append((str(self.special[part]), part))
            else:
                found += [self.known[word] for word in (_words(part) if _ODD(part) else part.split())]
        ids = " ".join([x[0] for x in found if x[0]])
        return ids.count(" ") + bool(ids), ids, " ".join([x[1] for x in found if x[0]])


class _Words(dict):
    """Ids and tokens by word, filled as words appear; long unused words are forgotten."""

    def __init__(self, merger: Merger):
        super().__init__()
        self.merger, self.older = merger, {}

    def __missing__(self, word: str) -> tuple[str, str]:
        found = self.older.get(word) or self.merger.tokens_of(word)
        if len(word) <= 64:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[word] = found
        return found


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """How many later characters can change a token, at most, under this merge list.

    The border between what later characters can and can't change moves left
    when a merge joins the token before it to one that begins at it.  ``reach``
    holds the farthest move so far by the token that then begins at the border;
    a further merge to its left must come later in the list.
    """
    left: dict[str, str] = {}
    reach: dict[str, int] = {}
    most = 1
    for a, b in merges:
        start, so_far = b, 0
        while start:
            so_far = max(so_far, reach.get(start, 0))
            start = left.get(start, "")
        length = so_far + len(a)
        reach[a] = max(reach.get(a, 0), length)
        left.setdefault(a + b, a)
        most = max(most, length)
    return most + 1


class Decoder:
    """Text from tokens, one at a time; keeps only the bytes of an unfinished character.

    With ``plain``, tokens are given as they are with a space between them,
    which is how a vocabulary without a decoder is read.  Otherwise their bytes
    are put together, word ends become spaces, and bytes that form no character
    become U+FFFD.
    """

    def __init__(self, merger: Merger, plain: bool = False):
        self.tokens, self.special, self.plain, self.begun = merger.tokens, merger.special, plain, False
        self.bytes = merger.bytes
        self.pending = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, token_id: int) -> str:
        token = self.tokens[token_id]
        if self.plain:
            gap, self.begun = " " * self.begun, True
            return gap + token
        if token in self.special:
            return self.finish() + token
        ends = token.endswith(WORD_END)
        stem = token[: -len(WORD_END)] if ends else token
        return self.pending.decode(bytes(self.bytes[c] for c in stem)) + " " * ends

    def finish(self) -> str:
        """What the last bytes amount to if no more follow."""
        return self.pending.decode(b"", final=True)


@lru_cache(maxsize=1)
def _merger(definition: str) -> Merger:
    return Merger(definition)


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Adds ``token_ids``, the tokens of each row's whole text; null text has none.

    ``vocabulary`` is the path of a tokenizer file, read where the job starts.
    A column of that name in the input is replaced.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()

    @F.pandas_udf("array<int>")
    def ids(texts):
        merger = _merger(definition)
        return texts.map(lambda value: np.array(merger.encode(value or "")[1].split(), np.int32))

    return docs.withColumn("token_ids", ids(F.col(text)))


ROUND_TRIP = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string, n_text_bytes bigint"


def round_trips(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encodes every document, decodes its ids, and returns digests of both.

    ``ids_sha256`` covers the ids in decimal joined by a space,
    ``decoded_sha256`` the text that the decoder reads from these ids; ``n_text_bytes`` is the text's length.
    Null text counts as empty; every input row gives one row.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = _merger(definition)
        names = [part.split()[0] for part in ROUND_TRIP.split(", ")]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0), batch.column(1), strict=True):
                text = text.as_py() or ""
                n, ids, _ = merger.encode(text)
                decoded = "".join(map(Decoder(merger, plain=True).feed, map(int, ids.split())))
                rows.append((key.as_py(), n, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest(), len(text.encode())))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows, strict=True)) or [()] * 5, kinds, strict=True)], names=names)

    return docs.select("doc_id", "text").mapInArrow(run, ROUND_TRIP)
