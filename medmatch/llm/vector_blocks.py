"""Search of query vectors against all vectors, block by block.

Vectors are packed into blocks of bounded size.  Every block of queries meets every block of vectors in a cell of a
grid, which is one unit of work; each cell returns its best rows per query, and those are merged.  Cells are groups of
their own, not rows of a join: Spark may decide to broadcast a side of a join before it is copied for every cell.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medmatch.llm.exchange import shuffle_partitions

#: Vectors and queries in a block, about.  Each block is copied for every block of the other side.
BLOCK_ROWS, BLOCK_QUERIES = 16384, 8192
#: Vectors and queries of a cell that are scored together.
ROWS_TOGETHER, QUERIES_TOGETHER = 4096, 1024
#: Numbers in a block of short vectors, about, and the fewest queries that get a block of their own.
BLOCK_VALUES, LEAST_QUERIES = 2**22, 512
#: (ids, vectors, query ids, query vectors) to (query number, vector number, score), at least each query's k best.
Score = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows ``id, vector array<double>`` without null ids, null or empty vectors, and null, NaN or infinite parts."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(F.col(id_col).isNotNull() & (F.size(vector) > 0) & finite).select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))


def best_first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def grid(vectors: DataFrame, queries: DataFrame, block_rows: int, block_queries: int) -> tuple[int, int]:
    """Numbers of blocks of vectors and of queries; small tables get smaller blocks, so that all tasks have cells."""
    rows, asked = vectors.count(), queries.count()
    columns = max(1, -(-asked // block_queries))
    return max(1, -(-rows // block_rows), min(-(-rows // ROWS_TOGETHER), -(-shuffle_partitions(vectors) // columns))), columns


def search_grid(vectors: DataFrame, queries: DataFrame) -> tuple[int, int]:
    """Numbers of blocks of vectors and of queries, where each cell returns rows for every query that it has.

    So vectors are cut into as few blocks as memory allows, and queries into enough for all tasks.
    """
    size = vectors.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("dim")).first()
    rows = max(1, -(-size.rows // max(BLOCK_ROWS, BLOCK_VALUES // (size.dim or 1))))
    asked = queries.count()
    return rows, max(1, -(-asked // BLOCK_QUERIES), min(-(-asked // LEAST_QUERIES), -(-shuffle_partitions(vectors) // rows)))


def in_cells(packed: DataFrame, blocks: int, asked: DataFrame, asked_blocks: int, step: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``step`` to every block of vectors (``v_block``) with every block of queries (``q_block``) of its dimension.

    Either argument of ``step`` has one row, or none where the other side lacks the dimension.
    """
    every = lambda count, name: F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)
    cells = [side.groupBy("dim", "q_block", "v_block") for side in (packed.select("*", every(asked_blocks, "q_block")), asked.select("*", every(blocks, "v_block")))]
    return cells[0].cogroup(cells[1]).applyInPandas(step, schema)


def _blocks(vectors: DataFrame, blocks: int, kind: str) -> DataFrame:
    """Rows ``dim, block, ids, data``."""

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", kind="stable")
        data = np.stack(group["vector"].to_numpy()).astype(np.float64)
        return pd.DataFrame({"dim": [data.shape[1]], f"{kind}_block": [int(group["block"].iloc[0])], "ids": [group["id"].to_numpy(np.int64).tobytes()], "data": [data.tobytes()]})

    keyed = vectors.select("id", "vector", F.size("vector").alias("dim"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
    return keyed.groupBy("dim", "block").applyInPandas(pack, f"dim int, {kind}_block int, ids binary, data binary")


def _unpacked(block: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block."""
    row = block.iloc[0]
    return np.frombuffer(row["ids"], np.int64), np.frombuffer(row["data"], np.float64).reshape(-1, row["dim"])


def search_blocks(vectors: DataFrame, queries: DataFrame, k: int, score: Score, score_type: str) -> DataFrame:
    """``query_id, rank, id, score``: each query's k best other vectors of its own dimension, ties to smaller ids.

    Only the k + 1 smallest ids of equal vectors can be among a query's best, so further copies are set aside first.
    """
    n, m = search_grid(vectors, queries)
    copy = "row_number() over (partition by vector order by id) as copy"
    packed = _blocks(vectors.selectExpr("id", "vector", copy).where(F.col("copy") <= k + 1), n, "v")

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(asked):
            (ids, data), (query_ids, query_data) = _unpacked(block), _unpacked(asked)
            for i, j in product(range(0, len(ids), ROWS_TOGETHER), range(0, len(query_ids), QUERIES_TOGETHER)):
                rows, some = slice(i, i + ROWS_TOGETHER), slice(j, j + QUERIES_TOGETHER)
                q, v, scores = score(ids[rows], data[rows], query_ids[some], query_data[some])
                found.append(pd.DataFrame({"query_id": query_ids[some][q], "id": ids[rows][v], "score": scores}))
        if not found:
            return pd.DataFrame(columns=["query_id", "id", "score"])
        # The parts of a cell are merged here, so that it returns k rows for each query, however many parts it has.
        best = pd.concat(found).sort_values(["query_id", "score", "id"], ascending=[True, False, True])
        return best[best.groupby("query_id").cumcount() < k]

    found = in_cells(packed, n, _blocks(queries, m, "q"), m, search, f"query_id long, id long, score {score_type}")
    ranked = found.selectExpr("query_id", "cast(row_number() over (partition by query_id order by score desc, id) as int) as rank", "id", "score")
    return ranked.where(F.col("rank") <= k)
