"""Exact top-k search over integer term weights, one term at a time.

Each block of rows keeps postings: for every term, the rows that have it and their weights.  A query's terms are
taken in turn, and each adds its weighted postings to a dense array of scores; the k highest are then selected.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medmatch.llm.vector_blocks import best_first, search_blocks, usable_vectors


def score_by_terms(rows: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Integer inner products of each query with all rows."""
    postings = []
    for column in np.ascontiguousarray(rows.T):
        at = np.flatnonzero(column)
        # Adding a term to all rows in turn is faster than finding most of them one by one.
        postings.append((at, column[at]) if 8 * len(at) < len(column) else (np.arange(len(column)), column))
    scores = np.zeros((len(queries), len(rows)), np.int64)
    for total, query in zip(scores, queries, strict=True):
        for term in np.flatnonzero(query):
            at, weights = postings[term]
            if len(at) == len(total):
                total += query[term] * weights
            else:
                total[at] += query[term] * weights
    return scores


def top_k_rows(table: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, id, score``: the k rows of ``table`` with the highest integer inner product with each query.

    Each part x of a vector becomes the weight floor(``scale`` * x).  A query doesn't find its own id; with fewer than
    k others it finds them all; ties go to the smaller id.  Rows with a null id, and vectors that are null, empty or
    hold null or non-finite parts take no part; vectors only meet those of their dimension.  Scores are exact as long
    as weights stay below 2**53 and scores below 2**63.
    """

    def score(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, query_vectors: np.ndarray) -> tuple[np.ndarray, ...]:
        scores = score_by_terms(vectors.astype(np.int64), query_vectors.astype(np.int64))
        out: list[list[np.ndarray]] = [[], [], []]
        for i, key in enumerate(query_ids):
            at = np.flatnonzero(ids != key)
            best = at[best_first(scores[i][at], ids[at], k)]
            for column, values in zip(out, (np.full(len(best), i), best, scores[i][best]), strict=True):
                column.append(values)
        return tuple(map(np.concatenate, out))

    weighted = lambda t: usable_vectors(t, id_col, vector_col).select("id", F.transform("vector", lambda x: F.floor(x * scale).cast("double")).alias("vector"))
    return search_blocks(weighted(table), weighted(queries), k, score, "long")
