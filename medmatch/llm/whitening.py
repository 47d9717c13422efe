"""Whitening of vectors: turned to uncorrelated components of variance one.

The centred vectors form a tall matrix, far too long for one machine.  Shifted Cholesky QR (Fukaya et al., 2020) makes
its columns orthogonal in three passes: each sums the small matrix of their inner products, splits it into a triangular
factor and its transpose, and divides the rows by that factor in the next pass.  The product of the factors has the
singular values and directions of the whole matrix, without the loss of precision of its covariance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medmatch.llm.vector_blocks import usable_vectors

#: Columns with less of their length left than this depend on the others.
DEPENDENT = 1e-10


def triangular_factor(gram: np.ndarray, shift: float = 0.0) -> np.ndarray:
    """The upper triangular R whose transpose times R is ``gram`` plus ``shift`` on the diagonal.

    A column that depends on earlier ones gets a row of zeros.
    """
    factor, gram = np.zeros_like(gram), gram + shift * np.eye(len(gram))
    least = DEPENDENT * gram.diagonal().max(initial=0) if shift == 0 else 0.0
    for i in range(len(gram)):
        row = gram[i, i:] - factor[:i, i] @ factor[:i, i:]
        if row[0] > least:
            factor[i, i:] = row / np.sqrt(row[0])
    return factor


def divide(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Solve Q R = rows for Q; dependent columns become next to nothing."""
    return np.linalg.solve((factor + np.diag(factor.diagonal() == 0)).T, rows.T).T


@dataclass
class Whitening:
    """What was learned from ``count`` vectors of whole numbers with the sums ``sums``."""

    count: int
    sums: np.ndarray
    directions: np.ndarray  # a column for each component
    variances: np.ndarray  # of the components, from the largest
    total_variance: float

    def offsets(self, vectors: np.ndarray) -> np.ndarray:
        """``count`` times each vector's offset from the mean, exactly."""
        return self.count * vectors - self.sums

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return self.offsets(vectors) / self.count @ self.directions / np.sqrt(self.variances)


def _numbers(batch: pa.RecordBatch, scale: int) -> np.ndarray:
    """The vectors of a batch in whole steps of 1 / ``scale``."""
    column = batch.column(batch.schema.get_field_index("vector"))
    parts = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return np.floor(parts * scale).astype(np.int64)


def _sum(vectors: DataFrame, scale: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of a small array over all batches; only its total reaches the driver."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_numbers(batch, scale)) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.reshape(-1))], ["place", "value"])

    sums = vectors.select("vector").mapInArrow(add, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return sums.toPandas().sort_values("place")["value"].to_numpy()


def usual_dimension(vectors: DataFrame) -> tuple[DataFrame, int]:
    """The vectors of the most frequent dimension (the larger of equals), and their number."""
    sizes = vectors.groupBy(F.size("vector").alias("dim")).count().orderBy(F.desc("count"), F.desc("dim")).first()
    return (vectors.where(F.size("vector") == sizes["dim"]), sizes["count"]) if sizes else (vectors, 0)


def learn_whitening(vectors: DataFrame, count: int, components: int, scale: int) -> Whitening:
    """The leading components of the ``vector`` column's whole steps of 1 / ``scale``; ``count`` is its number of rows."""
    sums = _sum(vectors, scale, lambda rows: rows.sum(axis=0), "long")
    dim, factors = len(sums), []

    def gram(rows: np.ndarray) -> np.ndarray:
        rows = (count * rows - sums) / count
        for factor in factors:
            rows = divide(rows, factor)
        return rows.T @ rows

    for turn in range(3):
        products = _sum(vectors, scale, gram, "double").reshape(dim, dim)
        shift = 11 * dim * (count + dim + 1) * np.finfo(float).eps / 2 * np.trace(products) if turn == 0 else 0.0
        factors.append(triangular_factor(products, shift))
    _, lengths, directions = np.linalg.svd(factors[2] @ factors[1] @ factors[0])
    kept = np.flatnonzero(lengths > DEPENDENT * lengths.max(initial=0))[:components]
    return Whitening(count, sums, directions[kept].T, lengths[kept] ** 2 / count, float((lengths**2).sum() / count))


def whiten(table: DataFrame, components: int = 32, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id, n, deviation, whitened, explained, identity_error`` of each vector.

    Each part x of a vector counts as floor(``scale`` * x), so that sums are exact.  ``whitened`` lists the vector's
    components from the one of largest variance on, each with mean 0 and variance 1 over all ``n`` vectors, and
    ``explained`` their shares of the whole variance.  ``deviation`` is the squared distance from the mean times the square
    of ``n``, exactly, or null where it exceeds a long.  ``identity_error`` is the largest difference between the measured
    covariance of ``whitened`` and the identity.

    There are ``components`` components, or fewer if fewer have any variance: equal vectors, or a single one, have none.
    Rows with a null id, and vectors that are null, empty or hold null or non-finite parts take no part, nor do those of
    another dimension than most.  Repeated rows all count.  Other columns are ignored, and an empty table gives no rows.
    """
    schema = "id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    vectors, count = usual_dimension(usable_vectors(table, id_col, vector_col))
    if not count:
        return table.sparkSession.createDataFrame([], schema)
    learned = learn_whitening(vectors, count, components, scale)
    width = len(learned.variances)
    covariance = _sum(vectors, scale, lambda rows: learned(rows).T @ learned(rows), "double").reshape(width, width) / count if width else np.eye(0)
    error, explained = float(np.abs(covariance - np.eye(width)).max(initial=0)), (learned.variances / learned.total_variance).tolist()

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _numbers(batch, scale)
            offsets = learned.offsets(rows)
            fits = (offsets.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array((offsets**2).sum(axis=1), mask=~fits)
            whitened = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * width, learned(rows).reshape(-1))
            yield pa.RecordBatch.from_arrays([batch.column(0), deviation, whitened], ["id", "deviation", "whitened"])

    turned = vectors.select("id", "vector").mapInArrow(turn, "id long, deviation long, whitened array<double>")
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    return turned.select("id", F.lit(count).cast("long").alias("n"), "deviation", "whitened", shares.alias("explained"), F.lit(error).alias("identity_error"))
