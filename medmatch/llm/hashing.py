"""Hashes of the words of whole texts, computed on byte buffers with numpy.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage return.  A word's
hash is a polynomial over its bytes modulo 2**64, scrambled afterwards; runs of words are hashed the same way from
the words' hashes.  Every worker and every run gives the same values.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

SPACES = b" \t\n\v\f\r"
#: Bytes hashed at a time: each needs some 50 bytes of working memory.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
#: Hashes runs of words independently of the first base.
SECOND_BASE = 0xC2B2AE3D27D4EB4F
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.isin(np.arange(256, dtype=np.uint8), np.frombuffer(SPACES, np.uint8))


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one-to-one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, _INVERSE):
        factors = np.full(n, base, np.uint64)
        factors[0] = 1
        out.append(np.cumprod(factors))
    return out[0], out[1]


@dataclass
class Words:
    """The words of several texts, one after the other."""

    data: bytes  # the texts' bytes
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    hashes: np.ndarray
    bounds: np.ndarray  # text i has the words bounds[i] up to bounds[i + 1]


def hash_words(texts: list[str | None], lower: bool = False) -> Words:
    """Find and hash the words of each text; a null text has none.  ``lower`` folds A-Z only."""
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = b"\n".join(parts)
    if lower:
        data = data.lower()
    buffer = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(buffer) + 2, np.bool_)
    inside[1:-1] = ~_IS_SPACE[buffer]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + CHUNK_BYTES, "right")))
        low = int(starts[i])
        piece = buffer[low : int(ends[j - 1])]
        size = CHUNK_BYTES if len(piece) <= CHUNK_BYTES else len(piece)
        power, inverse = _powers(size)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[piece] * power[: len(piece)], out=sums[1:])
        at = starts[i:j] - low
        hashes[i:j] = scramble((sums[ends[i:j] - low] - sums[at]) * inverse[at])
        i = j
    offsets = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(p) + 1 for p in parts], out=offsets[1:])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def hash_runs(words: Words, length: int, base: int = _BASE) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``length`` consecutive words of one text: the runs' first words, and the hashes."""
    n = len(words.hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(base) + words.hashes[k : k + n]
    text_end = np.repeat(words.bounds[1:], np.diff(words.bounds))[:n]
    first = np.flatnonzero(np.arange(n) + length <= text_end)
    return first, scramble(total[first])


def first_of_equals(order: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Where a new key begins when the columns ``keys`` are read in ``order``, which sorts them."""
    new = np.zeros(len(order), np.bool_)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    return new
