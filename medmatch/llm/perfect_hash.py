"""A minimal perfect hash over distinct 128-bit keys: n keys map one-to-one onto 0..n-1.

Each level hashes the keys that are left to a bit array of twice their number; a key that has a bit to itself
settles there, the others go on to the next level.  A key's number is the rank of its bit, so the structure takes a
few bits a key and stores none of them.
"""

from __future__ import annotations

import numpy as np

from medmatch.llm.hashing import scramble

ROOM = 2


class PerfectHash:
    """Numbers for the distinct pairs (high[i], low[i]); any other pair gets a number too, or -1."""

    def __init__(self, high: np.ndarray, low: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        settled = 0
        while len(high):
            size = ROOM * len(high)
            at = self._place(high, low, len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            self.levels.append((size, np.packbits(alone), self._ranks(alone, settled)))
            settled += int(alone.sum())
            left = ~alone[at]
            high, low = high[left], low[left]

    @staticmethod
    def _place(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        salt = np.uint64(2 * level + 1)
        return (scramble(scramble(high + salt) ^ low) % np.uint64(size)).astype(np.int64)

    @staticmethod
    def _ranks(bits: np.ndarray, settled: int) -> np.ndarray:
        """Set bits before each byte of the packed array, on top of those of earlier levels."""
        whole = np.zeros(-(-len(bits) // 8) * 8, np.int64)
        whole[: len(bits)] = bits
        return settled + np.concatenate(([0], np.cumsum(whole.reshape(-1, 8).sum(axis=1))[:-1]))

    def __call__(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        number = np.full(len(high), -1, np.int64)
        left = np.arange(len(high))
        for level, (size, bits, ranks) in enumerate(self.levels):
            if not len(left):
                break
            at = self._place(high[left], low[left], level, size)
            byte, shift = bits[at >> 3], 7 - (at & 7)
            found = (byte >> shift.astype(np.uint8)) & 1 == 1
            before = np.bitwise_count(byte[found] >> (shift[found] + 1).astype(np.uint16)).astype(np.int64)
            number[left[found]] = ranks[at[found] >> 3] + before
            left = left[~found]
        return number
