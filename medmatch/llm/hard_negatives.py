"""Hard negatives: rows of another label that score nearly as high as an anchor's own kind.

Scores are computed in blocks, which pass on only the pairs that can matter.  These are packed into keys of anchor,
falling score and id and sorted while they are shuffled.  An iterator then reads each anchor's pairs in order: a positive
opens a window of scores, and a negative that falls into open windows is given out at once, so no anchor's pairs are
held in memory.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medmatch.llm.vector_blocks import BLOCK_QUERIES, BLOCK_ROWS, best_first, grid, in_cells
from medmatch.sources.tables import stage

#: Anchor, score and id as unsigned numbers, most significant byte first, so that keys sort as bytes.
KEY = np.dtype([("anchor", ">u8"), ("score", ">u8"), ("id", ">u8")])
_SIGN = np.uint64(1 << 63)
#: Scores that a cell holds at a time.
CELL_SCORES = 4_000_000
#: A positive score whose window is empty.
_NO_WINDOW = -1


def pack_keys(anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray, positive: bool) -> bytes:
    """Keys that sort by anchor, falling score, positives before negatives, and id."""
    keys = np.empty(len(ids), KEY)
    keys["anchor"], keys["id"] = anchors.astype(np.uint64) ^ _SIGN, ids.astype(np.uint64) ^ _SIGN
    keys["score"] = ~((scores * 2 + positive).astype(np.uint64) ^ _SIGN)
    return keys.tobytes()


def _unpack(key: bytes) -> tuple[int, int, int, bool]:
    anchor, score, row = (int.from_bytes(key[i : i + 8], "big") for i in (0, 8, 16))
    doubled = (1 << 63) - 1 - score
    return anchor - (1 << 63), doubled >> 1, row - (1 << 63), bool(doubled & 1)


def read_windows(keys: Iterator[tuple[bytes, None]], negatives: int, least: int, most: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Each positive's first negatives, from keys in order."""
    current, windows = None, []
    for key, _ in keys:
        anchor, score, row, positive = _unpack(key)
        if anchor != current:
            current, windows = anchor, []
        if positive:
            windows.append([row, score, 0])
            continue
        for window in windows:
            if window[2] < negatives and least * window[1] <= 100 * score <= most * window[1]:
                window[2] += 1
                yield anchor, window[0], window[2], row, window[1], score


def _products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, in floating point where that is exact."""
    if np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * anchors.shape[1] < 2**53:
        return (anchors @ rows.T).astype(np.int64)
    return anchors.astype(np.int64) @ rows.astype(np.int64).T


def _blocks(rows: DataFrame, blocks: int, kind: str) -> DataFrame:
    """Rows ``id, label, vector, windows`` packed into blocks by dimension."""

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        # Rows that share an id share a block, and the last of them in order takes part.
        group = group.assign(parts=group["vector"].map(tuple)).sort_values(["id", "label", "parts"]).drop_duplicates("id", keep="last")
        data, windows = (np.stack(group[c].to_numpy()) for c in ("vector", "windows"))
        packed = (group["id"].to_numpy(np.int64), group["label"].to_numpy(np.int64), data.astype(np.float64), windows.astype(np.int64))
        return pd.DataFrame([[data.shape[1], int(group["block"].iloc[0]), *(x.tobytes() for x in packed)]])

    keyed = rows.select("id", "label", "vector", "windows", F.size("vector").alias("dim"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
    return keyed.groupBy("dim", "block").applyInPandas(pack, f"dim int, {kind}_block int, ids binary, labels binary, data binary, windows binary")


def _scored(block: pd.DataFrame, asked: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Each anchor of a cell: its id, its windows, and the ids, scores and equality of label of the cell's other rows."""
    if not len(block) or not len(asked):
        return
    (row_ids, row_labels), (anchor_ids, anchor_labels) = ([np.frombuffer(side[c].iloc[0], np.int64) for c in ("ids", "labels")] for side in (block, asked))
    rows, anchors = (np.frombuffer(side["data"].iloc[0], np.float64).reshape(-1, side["dim"].iloc[0]) for side in (block, asked))
    windows = np.frombuffer(asked["windows"].iloc[0], np.int64).reshape(len(anchor_ids), -1)
    size = max(1, CELL_SCORES // len(rows))
    for low in range(0, len(anchors), size):
        some = slice(low, low + size)
        for anchor, label, wanted, scores in zip(anchor_ids[some], anchor_labels[some], windows[some], _products(anchors[some], rows), strict=True):
            others = row_ids != anchor
            yield int(anchor), wanted, row_ids[others], scores[others], row_labels[others] == label


def mine_hard_negatives(
    table: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows in ``anchors``.

    A score is the inner product of two vectors whose parts x became floor(``scale`` * x); higher scores come first and
    ties go to the smaller id.  An anchor's positives are its ``positives`` best other rows of the same label.  Each gets
    the first ``negatives`` rows of other labels that score from ``least`` to ``most`` percent of the positive's score;
    both may be fewer.  A negative score leaves an empty window, so such positives get none, and anchors without
    positives are left out.

    ``anchors`` has the columns of ``table`` and is a part of it.  Rows with a null id or label, and vectors that are null,
    empty or hold null or non-finite parts take no part; of rows that share an id, one does.  Vectors only meet those of
    their dimension.  Other columns are ignored, and an empty table gives no rows.
    """

    def weighted(part: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        usable = part.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector) > 0) & finite)
        weights = F.transform(vector, lambda x: F.floor(x * scale).cast("double"))
        return usable.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), weights.alias("vector"), F.array(F.lit(_NO_WINDOW).cast("long")).alias("windows"))

    usable, asked = weighted(table), weighted(anchors)
    n, m = grid(usable, asked, BLOCK_ROWS, BLOCK_QUERIES)
    rows = stage(_blocks(usable, n, "v"), "negative-blocks")

    def own_kind(block: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
        out = [np.empty((3, 0), np.int64)]
        for anchor, _, ids, scores, same in _scored(block, some):
            best = np.flatnonzero(same)
            best = best[best_first(scores[best], ids[best], positives)]
            out.append(np.stack([np.full(len(best), anchor), ids[best], scores[best]]))
        return pd.DataFrame(np.concatenate(out, axis=1).T, columns=["anchor", "id", "score"])

    found = in_cells(rows, n, _blocks(asked, m, "q"), m, own_kind, "anchor long, id long, score long")
    ranked = found.selectExpr("*", "row_number() over (partition by anchor order by score desc, id) as place")
    near = stage(ranked.where(F.col("place") <= positives).drop("place"), "positives")

    def other_kinds(block: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
        keys = []
        for anchor, windows, ids, scores, same in _scored(block, some):
            kept = [np.empty(0, np.int64)]
            for positive in set(windows.tolist()):
                at = np.flatnonzero(~same & (100 * scores >= least * positive) & (100 * scores <= most * positive))
                kept.append(at[best_first(scores[at], ids[at], negatives)])
            at = np.unique(np.concatenate(kept))
            keys.append(pack_keys(np.full(len(at), anchor), scores[at], ids[at], False))
        return pd.DataFrame({"keys": keys})

    def as_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"keys": [pack_keys(*(batch[c].to_numpy(np.int64) for c in ("anchor", "score", "id")), True)]})

    # Every anchor has the same number of windows; those without a positive are empty.
    scores = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_list("score").alias("scores"))
    windows = F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.coalesce(F.get("scores", i), F.lit(_NO_WINDOW).cast("long")))
    opened = asked.drop("windows").join(scores, "id").withColumn("windows", windows)
    pairs = in_cells(rows, n, _blocks(opened, m, "q"), m, other_kinds, "keys binary").union(near.mapInPandas(as_keys, "keys binary"))

    session, size = table.sparkSession, KEY.itemsize
    keys = pairs.rdd.flatMap(lambda row: ((bytes(row[0][i : i + size]), None) for i in range(0, len(row[0]), size)))
    in_order = keys.repartitionAndSortWithinPartitions(int(session.conf.get("spark.sql.shuffle.partitions")), lambda key: zlib.crc32(key[:8]))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return session.createDataFrame(in_order.mapPartitions(lambda part: read_windows(part, negatives, least, most)), schema, verifySchema=False)
