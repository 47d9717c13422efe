"""Cosine similarity over TF-IDF weights.

A single query is a tiny table, so it is broadcast and joined to the
document weights; one aggregate per document gives both the dot product and
the document norm.

Pairwise similarity never joins every posting of a feature with every other
posting of it, which would be quadratic in the feature's document frequency.
Instead it uses exact prefix filtering (Bayardo, Ma and Srikant, WWW 2007):
with unit vectors and features in one global order of falling document
frequency, a document's leading (frequent, low-weight) features whose
cumulative squared weight stays below t^2 are left out of its index.  If
two documents reach cosine t they share a feature that both of them index:
otherwise every common feature lies in the left-out part of the document
whose index ends first in the global order, and the dot product stays
below that part's norm, which is below t.  So candidates come from matching
the two indexes, which hold mostly rare features.  What a candidate pair shares
there, and the norms of what lies before, bound its score; pairs whose bound
reaches t are scored exactly from the full vectors.

Top-k per query ranks zero scores too, so every query meets every document.
Both sides are dealt into blocks of bounded size, and each pair of blocks is
one group.  It keeps the postings of its documents by feature, adds up the
products of one query at a time and keeps the k best documents of each.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medmatch.functions.ranking import SCORE_TIE_DIGITS, dense_index, tie_rounded, top_k_per_group
from medmatch.operators.tfidf import unseen_idf
from medmatch.sources.tables import stage

# Cells call helpers of this module; pickling them by value lets executors run them without the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Documents of one frequent feature that are joined under one key, about.
HOT_BLOCK = 1000

# Entries in a block of pairwise scoring, about, and pairs of blocks for each task that can run at once.
BLOCK_ENTRIES = 4_000_000
TASK_CELLS = 4
# Features before which norms are kept to bound a pair's score, and what rounding may add to such a bound.
NORM_BOUNDS = 32
MARGIN = 1e-9
# Products are summed by sorting if they are fewer than one in so many pairs.
SPARSE_SHARE = 6

# Products of a pair of blocks held at a time.
CELL_PRODUCTS = 2_000_000

# Most and fewest documents in a block of top-k scoring, about, and scores that compete for one place in the search for the best.
BLOCK_DOCS = 200_000
LEAST_DOCS = 1000
RIVALS = 64


def query_weights(query_tokens: DataFrame, idf: DataFrame, n_docs: int, feature: str = "term") -> DataFrame:
    """``(feature, qw)`` for a query given as exploded tokens ``(feature)`` with repeats."""
    counts = query_tokens.groupBy(feature).agg(F.count(F.lit(1)).alias("qtf"))
    joined = counts.join(idf.select(feature, "idf"), feature, "left")
    weight = F.col("qtf") * F.coalesce(F.col("idf"), F.lit(unseen_idf(n_docs)))
    return joined.select(feature, weight.alias("qw"))


def query_cosine(
    weights: DataFrame,
    docs: DataFrame,
    qweights: DataFrame,
    doc_col: str = "line_no",
    feature: str = "term",
) -> DataFrame:
    """Cosine of one query against every document of ``docs``; null when a norm is 0.

    ``qweights`` is one query's features, bounded by one document's length, so
    broadcasting it is safe; the document side is never shuffled for the join.
    """
    q = F.broadcast(qweights.select(feature, "qw"))
    q_norm_sq = qweights.agg(F.sum(F.col("qw") * F.col("qw")).alias("s")).first()["s"] or 0.0
    per_doc = (
        weights.join(q, feature, "left")
        .groupBy(doc_col)
        .agg(
            F.sum(F.col("weight") * F.col("weight")).alias("_dd"),
            F.sum(F.col("weight") * F.coalesce(F.col("qw"), F.lit(0.0))).alias("_dot"),
        )
    )
    denom = F.sqrt(F.col("_dd")) * F.lit(q_norm_sq**0.5)
    score = F.when((F.col("_dd") > 0) & F.lit(q_norm_sq > 0), F.col("_dot") / denom)
    keep = [c for c in docs.columns]
    return docs.join(per_doc, doc_col, "left").select(*keep, score.cast("double").alias("score"))


def rank_scores(scored: DataFrame, k: int, doc_col: str = "line_no") -> DataFrame:
    """The k best rows by score descending, nulls last, ties by ascending doc key."""
    order = [tie_rounded(F.col("score")).desc_nulls_last(), F.col(doc_col).asc()]
    best = scored.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def unit_vectors(weights: DataFrame, doc_col: str = "line_no", feature: str = "term") -> DataFrame:
    """``(doc, feature, u)``: weights divided by the document norm; zero entries dropped."""
    norms = weights.groupBy(doc_col).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("_norm"))
    return (
        weights.join(norms.where(F.col("_norm") > 0), doc_col)
        .select(doc_col, feature, (F.col("weight") / F.col("_norm")).alias("u"))
        .where(F.col("u") != 0)
    )


def _rename(unit: DataFrame, doc_col: str, feature: str) -> DataFrame:
    return unit.select(F.col(doc_col).alias("_doc"), F.col(feature).alias("_f"), "u")


def documents_sharing_a_feature(index: DataFrame, block: int = HOT_BLOCK) -> DataFrame:
    """Distinct pairs ``q < d`` of documents that share a feature in ``index`` (``_doc, _f``).

    The documents of a frequent feature are dealt into blocks, and each pair of its blocks is joined under a key of its
    own, so no task grows with the frequency of one feature.
    """
    blocks = index.groupBy("_f").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_blocks"))
    dealt = index.join(blocks, "_f").select("_f", "_doc", "_blocks", F.pmod(F.xxhash64("_doc"), F.col("_blocks")).cast("int").alias("_own"))
    first = dealt.select("_f", F.col("_doc").alias("a"), F.col("_own").alias("_row"), F.explode(F.sequence("_own", F.col("_blocks") - 1)).alias("_column"))
    second = dealt.select("_f", F.col("_doc").alias("b"), F.col("_own").alias("_column"), F.explode(F.sequence(F.lit(0), F.col("_own"))).alias("_row"))
    pairs = first.join(second, ["_f", "_row", "_column"]).where((F.col("_row") < F.col("_column")) | (F.col("a") < F.col("b")))
    return pairs.select(F.least("a", "b").alias("q"), F.greatest("a", "b").alias("d")).distinct()


def _numbered(unit: DataFrame) -> DataFrame:
    """One row per document (``_doc, features, weights``), with features as numbers in the order of falling document frequency."""
    order = F.struct((-F.count(F.lit(1))).alias("often"), F.col("_f").alias("name"))
    numbers = dense_index(unit.groupBy("_f").agg(order.alias("_order")), "_order", "_number").select("_f", "_number")
    entries = unit.join(numbers, "_f").groupBy("_doc").agg(F.array_sort(F.collect_list(F.struct("_number", "u"))).alias("_e"))
    return entries.select("_doc", F.col("_e._number").alias("features"), F.col("_e.u").alias("weights"))


class _Indexed(NamedTuple):
    """Documents of a block: all entries, those past the leading low-norm part, and norms of the entries before some features."""

    keys: np.ndarray
    sizes: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    rows: np.ndarray
    telling: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, docs: pa.Table, threshold: float) -> _Indexed:
        keys, rows, features, weights = _entries(docs)
        sizes = np.bincount(rows, minlength=len(keys))
        starts = np.cumsum(sizes) - sizes
        total = np.cumsum(weights * weights)
        running = total - np.repeat(np.concatenate(([0.0], total))[starts], sizes)
        telling = np.flatnonzero(running >= threshold * threshold - MARGIN)
        features = features.astype(np.int64)
        # A document's entries ascend, so its first telling one is where the row changes.
        first = features[telling[np.searchsorted(rows[telling], np.arange(len(keys)))]]
        return cls(keys, sizes, features, weights, rows, telling, first)

    def norms_before(self, bounds: np.ndarray) -> np.ndarray:
        """Norm of each document's entries before each of the features ``bounds``."""
        place = self.rows * (len(bounds) + 1) + np.searchsorted(bounds, self.features, side="right")
        squares = np.bincount(place, weights=self.weights**2, minlength=len(self.keys) * (len(bounds) + 1))
        return np.sqrt(squares.reshape(len(self.keys), -1).cumsum(axis=1))


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of many runs, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _sums(places: np.ndarray, values: np.ndarray, few: bool) -> tuple[np.ndarray, np.ndarray]:
    """The distinct places and the sum of the values at each; by sorting if they are few for their range."""
    if not few:
        sums = np.bincount(places, weights=values)
        met = np.flatnonzero(sums)
        return met, sums[met]
    order = np.argsort(places)
    places = places[order]
    starts = np.flatnonzero(np.diff(places, prepend=-1))
    return places[starts], np.add.reduceat(values[order], starts) if len(starts) else values


def _close_pairs(one: pa.Table, other: pa.Table, threshold: float, same: bool) -> Iterator[tuple[np.ndarray, ...]]:
    """Keys and cosines of the pairs that reach the threshold; of one block with itself, each pair once."""
    a, b = _Indexed.of(one, threshold), _Indexed.of(other, threshold)
    width = 1 + max(a.features.max(), b.features.max())
    bounds = np.append(np.unique(np.quantile(np.concatenate([a.first, b.first]), np.linspace(0, 1, NORM_BOUNDS), method="higher")), width)
    a_norms, b_norms = a.norms_before(bounds), b.norms_before(bounds)
    a_bound, b_bound = np.searchsorted(bounds, a.first), np.searchsorted(bounds, b.first)

    by_feature = b.telling[np.argsort(b.features[b.telling], kind="stable")]
    held = np.bincount(b.features[by_feature], minlength=width)
    held_from = np.cumsum(held) - held
    b_starts = np.cumsum(b.sizes) - b.sizes
    a_rows, a_features, a_weights = a.rows[a.telling], a.features[a.telling], a.weights[a.telling]
    n = held[a_features]
    few = n.sum() * SPARSE_SHARE < len(a.keys) * len(b.keys)
    work = np.cumsum(width + (0 if few else len(b.keys)) + np.bincount(a_rows, weights=n, minlength=len(a.keys))) // CELL_PRODUCTS
    for low, high in pairwise([0, *(np.flatnonzero(np.diff(work)) + 1), len(a.keys)]):
        part = slice(*np.searchsorted(a_rows, [low, high]))
        at = by_feature[_runs(held_from[a_features[part]], n[part])]
        place = np.repeat((a_rows[part] - low) * len(b.keys), n[part]) + b.rows[at]
        met, shared = _sums(place, np.repeat(a_weights[part], n[part]) * b.weights[at], few)
        i, j = np.divmod(met, len(b.keys))
        # What two documents share before the later of their first telling features is at most the product of the norms there.
        bound = np.maximum(a_bound[low + i], b_bound[j])
        likely = shared + a_norms[low + i, bound] * b_norms[j, bound] >= threshold - MARGIN
        if same:
            likely &= a.keys[low + i] < b.keys[j]
        i, j = i[likely], j[likely]
        whole = np.zeros((high - low) * width)
        own = slice(*np.searchsorted(a.rows, [low, high]))
        whole[(a.rows[own] - low) * width + a.features[own]] = a.weights[own]
        for some in np.split(np.arange(len(i)), np.flatnonzero(np.diff(np.cumsum(b.sizes[j]) // CELL_PRODUCTS)) + 1):
            if len(some):
                sizes = b.sizes[j[some]]
                at = _runs(b_starts[j[some]], sizes)
                products = whole[np.repeat(i[some] * width, sizes) + b.features[at]] * b.weights[at]
                scores = np.add.reduceat(products, np.cumsum(sizes) - sizes)
                close = scores >= threshold
                yield a.keys[low + i[some[close]]], b.keys[j[some[close]]], scores[close]


def all_pairs_cosine(
    weights: DataFrame, min_score: float = 0.5, doc_col: str = "line_no", feature: str = "term"
) -> DataFrame:
    """Unordered pairs of documents with cosine >= min_score, by exact prefix filtering.

    Documents are dealt into blocks, and each pair of blocks is a group that finds, bounds and scores its own candidates.
    So only pairs that reach the threshold are ever written.  Document keys are integers.
    """
    if min_score <= 0:
        raise ValueError("all_pairs_cosine needs a positive min_score")
    unit = stage(_rename(unit_vectors(weights, doc_col, feature), doc_col, feature), "unit-vectors")
    docs = stage(_numbered(unit), "numbered-documents")
    cells = TASK_CELLS * unit.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, math.ceil(unit.count() / BLOCK_ENTRIES), math.ceil(math.sqrt(2 * min(cells, docs.count() / 100))))
    own = F.pmod(F.xxhash64("_doc"), F.lit(blocks)).cast("int")

    def dealt(name: str, others: Column, other_name: str):
        """Each document in its own block, once for every block that it meets in this role."""
        # New names for the columns tell the two sides of the cogroup apart.
        columns = [F.col(c).alias(c) for c in docs.columns]
        return docs.select(*columns, own.alias(name), F.explode(others).alias(other_name)).groupBy("_row", "_column")

    rows = dealt("_row", F.sequence(own, F.lit(blocks - 1)), "_column")
    columns = dealt("_column", F.sequence(F.lit(0), own), "_row")

    def close(one: pa.Table, other: pa.Table) -> pa.Table:
        parts = []
        if len(one) and len(other):
            parts = list(_close_pairs(one, other, min_score, one["_row"][0].as_py() == one["_column"][0].as_py()))
        q, d, score = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        # Rounding can lift the score of equal documents above 1.
        return pa.table({"a": np.minimum(q, d).astype(np.int64), "b": np.maximum(q, d).astype(np.int64), "score": np.minimum(score, 1.0)})

    found = rows.cogroup(columns).applyInArrow(close, "a long, b long, score double")
    return found.select(F.col("a").alias(f"{doc_col}1"), F.col("b").alias(f"{doc_col}2"), "score")


def _packed(unit: DataFrame, numbers: DataFrame) -> DataFrame:
    """One row per document: the numbers of its features, -1 without one, and their unit weights, as two arrays."""
    numbered = unit.join(numbers, "_f", "left").select("_doc", F.coalesce("_number", F.lit(-1)).alias("_number"), "u")
    entries = numbered.groupBy("_doc").agg(F.collect_list(F.struct("_number", "u")).alias("_e"))
    return entries.select("_doc", F.col("_e._number").alias("features"), F.col("_e.u").alias("weights"))


def _entries(docs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document keys, and the row, feature and weight of every entry."""
    features, weights = docs["features"].combine_chunks(), docs["weights"].combine_chunks()
    rows = np.repeat(np.arange(len(docs)), pc.list_value_length(features).to_numpy(zero_copy_only=False))
    return docs["_doc"].to_numpy(), rows, features.flatten().to_numpy(zero_copy_only=False), weights.flatten().to_numpy(zero_copy_only=False)


class _Postings:
    """Documents of a block by feature: for each feature, the rows that hold it and their weights."""

    def __init__(self, docs: pa.Table):
        self.keys, rows, features, weights = _entries(docs)
        order = np.argsort(features, kind="stable")
        self.rows, self.weights = rows[order], weights[order]
        self.starts = np.concatenate(([0], np.cumsum(np.bincount(features, minlength=1))))

    def products(self, features: np.ndarray, weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each feature of a query that the block knows, the rows that hold it and what they share there."""
        known = (features >= 0) & (features < len(self.starts) - 1)
        features = features[known]
        for weight, start, end in zip(weights[known].tolist(), self.starts[features].tolist(), self.starts[features + 1].tolist(), strict=True):
            if start < end:
                yield self.rows[start:end], weight * self.weights[start:end]


def _cell_scores(queries: pa.Table, targets: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """The key of each query and its cosines with every target of the cell, which the next query overwrites."""
    postings = _Postings(targets)
    keys, rows, features, weights = _entries(queries)
    ends = np.concatenate(([0], np.cumsum(np.bincount(rows, minlength=len(keys)))))
    scores = np.empty(len(targets))
    for key, start, end in zip(keys.tolist(), ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        scores.fill(0.0)
        for held, products in postings.products(features[start:end], weights[start:end]):
            np.add.at(scores, held, products)
        yield key, scores


def _best_places(scores: np.ndarray, k: int, above: float = -math.inf) -> np.ndarray:
    """Places of the k highest scores that reach ``above``, best first; equal ones by place.

    Only scores that can be among them are sorted.  Where zeros fill the last places, the first zeros do.
    """
    tie = 0.5 * 10.0**-SCORE_TIE_DIGITS
    width, least = len(scores) // RIVALS, above
    if width >= k:
        # The winners of k groups are k scores, so the k-th best score is no lower than the k-th best winner.
        winners = scores[: width * RIVALS].reshape(RIVALS, width).max(axis=0)
        least = max(above, np.partition(winners, width - k)[width - k] - 4 * tie)
    if least > tie:
        at = np.flatnonzero(scores >= least)
    else:
        at = np.flatnonzero(scores > tie)
        if len(at) < k:
            at = np.concatenate([at, np.flatnonzero(np.abs(scores) <= tie)[:k], np.flatnonzero(scores < -tie)])
        at = at[scores[at] >= above]
    return at[np.lexsort((at, -np.round(scores[at], SCORE_TIE_DIGITS)))[:k]]


def _best_columns(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best columns of each row and their scores; columns ascend by key, so ties go to the smaller one."""
    best = np.array([_best_places(row, k) for row in scores])
    return best, np.take_along_axis(scores, best, axis=1)


def _best_of_cell(queries: pa.Table, targets: pa.Table, k: int, exclude_self: bool, min_score: float | None) -> Iterator[tuple[np.ndarray, ...]]:
    """Keys and scores ``q, d, score`` of each query's k best targets."""
    targets = targets.sort_by("_doc")
    t_keys = targets["_doc"].to_numpy()
    for key, scores in _cell_scores(queries, targets):
        if exclude_self:
            scores[slice(*np.searchsorted(t_keys, [key, key + 1]))] = -np.inf
        best = _best_places(scores, k, -math.inf if min_score is None else min_score)
        best = best[scores[best] > -np.inf]
        yield np.full(len(best), key), t_keys[best], np.minimum(scores[best], 1.0)


def _best_groups_of_cell(queries: pa.Table, targets: pa.Table, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Keys and scores ``q, group, score`` of the k groups with each query's best targets."""
    targets = targets.sort_by("_group")
    groups = targets["_group"].combine_chunks().dictionary_encode()
    starts = np.flatnonzero(np.diff(groups.indices.to_numpy(), prepend=-1))
    names = groups.dictionary.to_numpy(zero_copy_only=False)
    for key, scores in _cell_scores(queries, targets):
        found = np.maximum.reduceat(scores, starts)
        best = _best_places(found, k)
        best = best[found[best] > 0]
        yield np.full(len(best), key), names[best], np.minimum(found[best], 1.0)


def grid(queries: tuple[int, int], targets: tuple[int, int], tasks: int) -> tuple[int, int]:
    """Numbers of blocks of queries and of targets, from the documents and entries of each side.

    A document is copied for every block of the other side, so blocks are as large as a task can hold; small tables are
    cut alike on both sides, into enough cells for all tasks.
    """
    rows, columns = (max(1, math.ceil(docs / BLOCK_DOCS), math.ceil(entries / BLOCK_ENTRIES)) for docs, entries in (queries, targets))
    cells = min(TASK_CELLS * tasks, queries[0])
    columns = max(columns, min(math.ceil(math.sqrt(cells)), math.ceil(targets[0] / LEAST_DOCS)))
    return max(rows, math.ceil(cells / columns)), columns


def _cells(queries: DataFrame, targets: DataFrame, doc_col: str, feature: str, groups: DataFrame | None = None):
    """Both sides packed by document and grouped by cell, so that each pair of blocks of documents is one group.

    ``groups`` gives target documents a ``_group``; targets without one are left out.
    """

    def stored(weights: DataFrame) -> DataFrame:
        # They are read several times, to lay out the blocks and to fill them.
        return stage(_rename(unit_vectors(weights, doc_col, feature), doc_col, feature), "unit-vectors")

    def size(unit: DataFrame) -> tuple[int, int]:
        return tuple(unit.agg(F.count_distinct("_doc"), F.count(F.lit(1))).first())

    target_units = stored(targets)
    query_units = target_units if queries is targets else stored(queries)
    tasks = targets.sparkSession.sparkContext.defaultParallelism
    n_rows, n_columns = grid(size(query_units), size(target_units), tasks)
    numbers = dense_index(target_units.select("_f").distinct(), "_f", "_number")

    def dealt(unit: DataFrame, own: str, n_own: int, other: str, n_other: int, names: DataFrame | None = None):
        """Each document in its own block, once for every block of the other side."""
        packed = _packed(unit, numbers)
        packed = packed if names is None else packed.join(names.select(F.col(doc_col).alias("_doc"), "_group"), "_doc")
        block = F.pmod(F.xxhash64("_doc"), F.lit(n_own)).cast("int").alias(own)
        # New names for the columns tell the two sides of the cogroup apart.
        columns = [F.col(c).alias(c) for c in packed.columns]
        return packed.select(*columns, block, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other)).groupBy("_row", "_column")

    return dealt(query_units, "_row", n_rows, "_column", n_columns).cogroup(dealt(target_units, "_column", n_columns, "_row", n_rows, groups))


def top_k_cosine(
    query_weights_long: DataFrame,
    target_weights: DataFrame,
    k: int,
    doc_col: str = "line_no",
    feature: str = "term",
    exclude_self: bool = False,
    min_score: float | None = None,
) -> DataFrame:
    """Per query document, the k target documents with the highest cosine, on request only those that reach ``min_score``.

    Zero scores count, null scores (zero norms) never appear, ties go to the
    smaller target key, and a query with zero norm gets no rows.  Document keys
    are integers.  Returns ``(q, rank, d, score)``.
    """

    def best(queries: pa.Table, targets: pa.Table) -> pa.Table:
        parts = list(_best_of_cell(queries, targets, k, exclude_self, min_score)) if len(queries) and len(targets) else []
        q, d, score = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else ([], [], [])
        return pa.table({"q": pa.array(q, pa.int64()), "d": pa.array(d, pa.int64()), "score": pa.array(score, pa.float64())})

    found = _cells(query_weights_long, target_weights, doc_col, feature).applyInArrow(best, "q long, d long, score double")
    ranked = top_k_per_group(found, ["q"], [tie_rounded(F.col("score")).desc(), F.col("d").asc()], k)
    return ranked.select("q", F.col("rank").cast("int").alias("rank"), "d", "score")


def top_k_groups_cosine(
    query_weights_long: DataFrame, target_weights: DataFrame, groups: DataFrame, k: int, doc_col: str = "line_no", feature: str = "term"
) -> DataFrame:
    """Per query document, the k groups that hold the target documents with the highest cosine.

    ``groups`` names the group of each target document, ``(doc, _group string)``; a group scores as its best document
    does.  Only scores above 0 count, ties go to the smaller group.  A cell passes on its k best groups: one that
    isn't among them has k better groups in that cell alone, so no group is lost.  Returns ``(q, rank, group, score)``.
    """

    def best(queries: pa.Table, targets: pa.Table) -> pa.Table:
        parts = list(_best_groups_of_cell(queries, targets, k)) if len(queries) and len(targets) else []
        q, group, score = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else ([], [], [])
        return pa.table({"q": pa.array(q, pa.int64()), "group": pa.array(group, pa.string()), "score": pa.array(score, pa.float64())})

    found = _cells(query_weights_long, target_weights, doc_col, feature, groups).applyInArrow(best, "q long, group string, score double")
    per_group = found.groupBy("q", "group").agg(F.max("score").alias("score"))
    ranked = top_k_per_group(per_group, ["q"], [tie_rounded(F.col("score")).desc(), F.col("group").asc()], k)
    return ranked.select("q", F.col("rank").cast("int").alias("rank"), "group", "score")
