"""Nearest neighbours by inner product, through one-bit codes.

Vectors are scaled to length one and turned by a random rotation; a code keeps the sign of each coordinate.  With one
correction scalar per vector, codes give an unbiased estimate of inner products and a bound on its error.  Only
vectors whose bound reaches the best exact scores found so far are compared in full (RaBitQ, Gao and Long, 2024).
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medmatch.llm.vector_blocks import best_first, search_blocks, usable_vectors

#: Standard errors that the bound allows for; at 3, about one neighbour in a thousand is missed.
BOUND = 3.0


@lru_cache(maxsize=4)
def rotation(dim: int) -> np.ndarray:
    """A random rotation, the same in every worker."""
    return np.linalg.qr(np.random.default_rng(dim).standard_normal((dim, dim)))[0]


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the rotated unit vectors, their inner products with those vectors, and the lengths."""
    lengths = np.linalg.norm(vectors, axis=1)
    turned = (vectors / lengths[:, None]) @ rotation(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1]), lengths


def estimate(codes: tuple[np.ndarray, np.ndarray, np.ndarray], queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of each query with the coded vectors, and the bound on their error."""
    bits, fit, lengths = codes
    dim = queries.shape[1]
    signs = np.unpackbits(bits, axis=1, count=dim).astype(np.float32) * 2 - 1
    products = (queries @ rotation(dim)).astype(np.float32) @ signs.T / np.sqrt(dim)
    error = BOUND * np.sqrt(np.maximum(1 - fit**2, 0) / max(1, dim - 1)) / fit
    return products / fit * lengths, np.linalg.norm(queries, axis=1)[:, None] * (error * lengths)


def nearest_vectors(table: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, id, score``: the k vectors of ``table`` with the largest inner product with each query.

    ``queries`` has the same columns.  A query doesn't find its own id; with fewer than k others it finds them all.
    Scores are exact, in double precision, and ties go to the smaller id.  Rows with a null id, and vectors that are
    null, empty, zero or hold null or non-finite parts take no part; vectors only meet those of their dimension.
    """

    def score(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, query_vectors: np.ndarray) -> tuple[np.ndarray, ...]:
        estimates, errors = estimate(encode(vectors), query_vectors)
        out: list[list[np.ndarray]] = [[], [], []]
        for i, (key, query) in enumerate(zip(query_ids, query_vectors, strict=True)):
            others = ids != key
            exact = lambda at, query=query: (vectors[at] * query).sum(axis=1)
            guess = np.where(others, estimates[i], -np.inf)
            first = np.argpartition(-guess, min(k, len(ids)) - 1)[:k]
            least = exact(first[others[first]]).min(initial=np.inf) if others.sum() >= k else -np.inf
            at = np.union1d(np.flatnonzero(others & (guess + errors[i] >= least)), first[others[first]])
            scores = exact(at)
            best = best_first(scores, ids[at], k)
            for column, values in zip(out, (np.full(len(best), i), at[best], scores[best]), strict=True):
                column.append(values)
        return tuple(map(np.concatenate, out))

    some = F.exists("vector", lambda x: x != 0)
    return search_blocks(usable_vectors(table, id_col, vector_col).where(some), usable_vectors(queries, id_col, vector_col).where(some), k, score, "double")
