"""Vector searches against plain double and integer products over small made-up tables."""

import math

import numpy as np
import pytest

from medmatch.llm.exact_top_k import top_k_rows
from medmatch.llm import vector_blocks
from medmatch.llm.nearest_vectors import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, id string, rank string"


@pytest.fixture(scope="module")
def vectors():
    """Made up for the test: clusters, copies, and vectors that take no part."""
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((5, 16))
    rows = [(centres[i % 5] * (i % 3) + rng.standard_normal(16) * 0.5).astype(np.float32) for i in range(600)]
    rows += [rows[7]] * 60
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [math.nan] * 16, [math.inf] * 16]
    return {i: [float(x) for x in v] for i, v in enumerate(rows)}, {1000 + 20 * i: v for i, v in enumerate(odd)}


def plain_search(vectors, step, k, weight):
    out = {}
    for q in (i for i in vectors if i % step == 0):
        scores = [(-sum(weight(a) * weight(b) for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q]
        out[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return out


@pytest.mark.parametrize("block", [4096, 100])
def test_searches_match_plain_products(spark, vectors, block, monkeypatch):
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", block)
    monkeypatch.setattr(vector_blocks, "BLOCK_QUERIES", max(10, block // 50))
    good, odd = vectors
    table = spark.createDataFrame([(i, v, "x", None) for i, v in (good | odd).items()], SCHEMA).repartition(3)
    integers = {(r["query_id"], r["rank"]): (r["id"], r["score"]) for r in top_k_rows(table, table.where("vec_id % 20 = 0")).collect()}
    # A zero vector has weights too, and so takes part here.
    want = plain_search(good | {1040: odd[1040]}, 20, 5, lambda x: math.floor(256 * x))
    assert integers == {(q, n + 1): row for q, rows in want.items() for n, row in enumerate(rows)}

    found: dict[int, list] = {}
    for r in sorted(nearest_vectors(table, table.where("vec_id % 20 = 0")).collect(), key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["id"], r["score"]))
    want = plain_search(good, 20, 20, float)
    assert found.keys() == want.keys() and all(len(v) == 20 for v in found.values())
    assert np.mean([len({i for i, _ in found[q]} & {i for i, _ in want[q]}) / 20 for q in want]) > 0.99
    for q, rows in found.items():
        assert all(math.isclose(score, sum(a * b for a, b in zip(good[q], good[i])), rel_tol=1e-12, abs_tol=1e-12) for i, score in rows)


def test_small_tables(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0], None, None), (1, [1.0, 0.0], None, None), (2, [1.0, 0.0], None, None), (3, [1.0], None, None)], SCHEMA)
    for search in (nearest_vectors, top_k_rows):
        assert [r["id"] for r in search(few, few.where("vec_id = 0")).orderBy("rank").collect()] == [1, 2]
        assert search(few.limit(0), few.limit(0)).count() == 0


def test_blocks_are_never_broadcast(spark, vectors):
    """Blocks are copied for every cell after Spark has judged their size, so a broadcast could fill the driver's memory."""
    table = spark.createDataFrame([(i, v, "x", None) for i, v in vectors[0].items()], SCHEMA)
    for search in (nearest_vectors, top_k_rows):
        found = search(table, table.where("vec_id % 20 = 0"))
        found.collect()
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_cells_return_the_best_rows_of_all_their_parts(spark, monkeypatch):
    """A cell that scores its vectors in many parts still returns k rows for each query."""
    monkeypatch.setattr(vector_blocks, "ROWS_TOGETHER", 10)
    sizes, in_cells = [], vector_blocks.in_cells

    def counted(*args):
        found = in_cells(*args)
        sizes.append(found.count())
        return found

    monkeypatch.setattr(vector_blocks, "in_cells", counted)
    rng = np.random.default_rng(3)
    table = spark.createDataFrame([(i, rng.standard_normal(8).tolist()) for i in range(200)], "vec_id long, embedding array<double>")
    assert nearest_vectors(table, table.where("vec_id % 20 = 0"), 5).count() == 50 and sizes == [50]
