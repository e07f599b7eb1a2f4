"""Hashes of the words of a whole text, computed on its bytes with numpy.

A word hash is a polynomial in the word's bytes, read off one running sum over
the text, so no Python runs per word.  Texts are handled in pieces of fixed
size; a word cut by a piece border is put together again, so any text length
and any word length give the same hashes in bounded working memory.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_WRAP = (1 << 64) - 1

_bytes = np.arange(256)
#: Maps A-Z to a-z and keeps every other byte.
LOWER = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes).astype(np.uint8)
#: Bytes of words that only white space (space, tab to carriage return) separates.
SPACED = ~((_bytes == 32) | ((_bytes >= 9) & (_bytes <= 13)))
#: Bytes of words made of letters and digits; every non-ASCII byte counts as a letter.
LETTERS = (
    ((_bytes >= 48) & (_bytes <= 57)) | ((_bytes >= 65) & (_bytes <= 90)) | ((_bytes >= 97) & (_bytes <= 122)) | (_bytes >= 128)
)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        steps = np.full(PIECE + 1, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps)

    return run(_BASE), run(pow(_BASE, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | bytes, word_bytes: np.ndarray = SPACED) -> np.ndarray:
    """A 64-bit hash for each word of the text, in order; A-Z count as a-z."""
    raw = np.frombuffer(text.encode() if isinstance(text, str) else text, np.uint8)
    up, down = _powers()
    found: list[np.ndarray] = []
    open_length = 0  # bytes so far of a word that the last piece border cut
    for at in range(0, len(raw), PIECE):
        piece = raw[at : at + PIECE]
        inside = np.zeros(len(piece) + 2, np.int8)
        inside[1:-1] = word_bytes[piece]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            open_length = 0
            continue
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((LOWER[piece].astype(np.uint64) + np.uint64(1)) * up[: len(piece)], out=sums[1:])
        hashes = (sums[ends] - sums[starts]) * down[starts]
        length = int(ends[0] - starts[0])
        if open_length and starts[0] == 0:
            whole = int(found[-1][-1]) + pow(_BASE, open_length, 1 << 64) * int(hashes[0])
            found[-1][-1] = whole & _WRAP
            hashes = hashes[1:]
            length += open_length
        elif open_length:
            open_length = 0
        if ends[-1] == len(piece):
            open_length = length if len(ends) == 1 else int(ends[-1] - starts[-1])
        else:
            open_length = 0
        if len(hashes):
            found.append(hashes)
    return mix(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def chain(*parts: np.ndarray) -> np.ndarray:
    """One hash for each row of hashes; the order of the parts counts."""
    total = np.zeros_like(parts[0])
    for k, part in enumerate(parts):
        total = total + part * np.uint64((_BASE * (2 * k + 3)) & _WRAP | 1)
    return mix(total)


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one run of all its words."""
    if len(words) < size:
        return chain(*[words[k : k + 1] for k in range(len(words))]) if len(words) else words
    last = len(words) - size + 1
    return chain(*[words[k : k + last] for k in range(size)])
