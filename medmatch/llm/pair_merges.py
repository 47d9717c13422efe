"""Byte-pair merges of many pieces of text at once, on arrays.

Every piece starts as a row of tokens.  In each turn, all pieces join the pair whose merge comes first, the leftmost of
equals; a piece is done when none of its pairs has a merge.  Very long pieces go through a heap instead, one by one.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterable

import numpy as np

#: Pieces of more tokens are merged one by one.
LONGEST = 64
#: The rank of a pair that no merge joins.
NEVER = np.iinfo(np.int64).max


class PairMerges:
    """Merges given as (left token, right token, rank, token that they become); each pair has one."""

    def __init__(self, merges: Iterable[tuple[int, int, int, int]]):
        rows = sorted((left << 32 | right, rank, made) for left, right, rank, made in merges)
        self.pairs, self.ranks, self.made = np.array(rows, np.int64).reshape(-1, 3).T.copy()

    def joined(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """When each pair of tokens is joined, and into which token."""
        if not len(self.pairs):
            return np.full(len(left), NEVER), np.zeros(len(left), np.int64)
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NEVER), self.made[at]

    def merge(self, tokens: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The merged tokens of all pieces and the piece of each; piece i is the next ``lengths[i]`` of ``tokens``."""
        piece, ends = np.repeat(np.arange(len(lengths)), lengths), np.cumsum(lengths)
        part, done = tokens, []
        if (long := np.flatnonzero(lengths > LONGEST)).size:
            for i in long:
                merged = self.merge_long(part[ends[i] - lengths[i] : ends[i]].tolist())
                done.append((np.array(merged, np.int64), np.full(len(merged), i)))
            short = lengths[piece] <= LONGEST
            part, piece = part[short], piece[short]
        rank, made = self.joined(part[:-1], part[1:])
        rank = np.append(np.where(piece[:-1] == piece[1:], rank, NEVER), NEVER)[: len(part)]
        made = np.append(made, 0)[: len(part)]
        while len(part):
            first = np.flatnonzero(np.diff(piece, prepend=-1))
            sizes = np.diff(first, append=len(part))
            best = np.repeat(np.minimum.reduceat(rank, first), sizes)
            stays = best < NEVER
            done.append((part[~stays], piece[~stays]))
            at = np.flatnonzero(stays & (rank == best))
            at = at[np.diff(piece[at], prepend=-1) != 0]  # the leftmost of each piece
            part[at], rank[at], stays[at + 1] = made[at], rank[at + 1], False
            left = np.cumsum(stays) - 1
            part, piece, rank, made, at = part[stays], piece[stays], rank[stays], made[stays], left[at]
            # Only the pairs on both sides of a new token have changed.
            for pair in (at[at > 0] - 1, at):
                pair = pair[pair + 1 < len(part)]
                pair = pair[piece[pair] == piece[pair + 1]]
                rank[pair], made[pair] = self.joined(part[pair], part[pair + 1])
        merged, of_piece = (np.concatenate([np.empty(0, np.int64), *(x[k] for x in done)]) for k in (0, 1))
        order = np.argsort(of_piece, kind="stable")
        return merged[order], of_piece[order]

    def merge_long(self, parts: list[int]) -> list[int]:
        """The merged tokens of one piece, in a time that hardly grows faster than its length."""
        end = len(parts)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        waiting = [(*merge, i) for i, pair in enumerate(zip(parts, parts[1:])) if (merge := self._merge_of(*pair))]
        heapq.heapify(waiting)
        while waiting:
            rank, made, i = heapq.heappop(waiting)
            j = after[i]
            if j >= end or parts[i] < 0 or self._merge_of(parts[i], parts[j]) != (rank, made):
                continue  # one of the two has been joined since
            parts[i], parts[j] = made, -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if merge := self._merge_of(made, parts[k]):
                    heapq.heappush(waiting, (*merge, i))
            h = before[i]
            if h >= 0 and (merge := self._merge_of(parts[h], made)):
                heapq.heappush(waiting, (*merge, h))
        return [part for part in parts if part >= 0]

    def _merge_of(self, left: int, right: int) -> tuple[int, int] | None:
        pair = left << 32 | right
        at = bisect_left(self.pairs, pair)
        return (int(self.ranks[at]), int(self.made[at])) if at < len(self.pairs) and self.pairs[at] == pair else None
