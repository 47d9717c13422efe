"""Whitened vectors against a plain decomposition of the covariance."""

import math

import numpy as np
import pytest

from medmatch.llm.whitening import divide, triangular_factor, whiten

SCHEMA = "vec_id long, embedding array<float>, vector string, n string"


def rows_of(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x", None) for i, v in vectors.items()], SCHEMA).repartition(3)


def test_components_of_vectors_with_odd_rows(spark):
    rng = np.random.default_rng(3)
    mixed = rng.standard_normal((400, 12)) @ np.diag(2.0 ** -np.arange(12)) @ rng.standard_normal((12, 12)) * 20
    mixed[:, 5] = 7.0  # a part without variance
    mixed[:, 6] = mixed[:, 4]  # and one that repeats another
    good = dict(enumerate(mixed.astype(np.float32))) | {900: mixed[0].astype(np.float32)}
    odd = {1000: None, 1001: [], 1002: [None] * 12, 1003: [math.nan] * 12, 1004: [math.inf] * 12, 1005: [1.0, 2.0]}
    found = {r["id"]: r for r in whiten(rows_of(spark, good | odd), components=8).collect()}
    assert found.keys() == good.keys()

    steps = np.floor(64 * np.stack(list(good.values())).astype(float)).astype(int)
    n, sums = len(steps), steps.sum(axis=0)
    centred = (n * steps - sums) / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    variances, directions = variances[::-1], directions[:, ::-1]
    want = centred @ directions[:, :8] / np.sqrt(variances[:8])
    got = np.array([found[i]["whitened"] for i in good])
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-8
    assert [found[i]["deviation"] for i in good] == ((n * steps - sums) ** 2).sum(axis=1).tolist()
    some = found[0]
    assert np.allclose(some["explained"], variances[:8] / variances.sum(), rtol=1e-9) and some["identity_error"] < 1e-9 and some["n"] == n
    assert len(whiten(rows_of(spark, good), components=32).first()["whitened"]) == 10


@pytest.mark.parametrize("vectors, n", [({}, 0), ({1: None}, 0), ({1: [1.0, 2.0]}, 1), ({1: [1.0], 2: [1.0], 3: [1.0]}, 3)])
def test_tables_without_variance(spark, vectors, n):
    found = whiten(rows_of(spark, vectors)).collect()
    assert len(found) == n and all(r["whitened"] == [] and r["deviation"] == 0 for r in found)


def test_three_passes_make_nearly_dependent_columns_orthogonal():
    rng = np.random.default_rng(8)
    rows = rng.standard_normal((500, 6)) @ np.diag(10.0 ** -np.arange(0, 12, 2)) @ np.linalg.qr(rng.standard_normal((6, 6)))[0]
    left = rows
    for turn in range(3):
        gram = left.T @ left
        left = divide(left, triangular_factor(gram, 1e-12 * np.trace(gram) if turn == 0 else 0.0))
    assert np.abs(left.T @ left - np.eye(6)).max() < 1e-12
