"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _plain(value):
    """A hashable, comparable form of a cell: arrays become tuples, NaN/None become None."""
    if value is None:
        return None
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_plain(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _plain(v)) for k, v in value.items()))
    if isinstance(value, (float, np.floating)):
        return None if math.isnan(value) else float(value)
    if isinstance(value, (np.integer,)):
        return int(value)
    if value is pd.NA or value is pd.NaT:
        return None
    return value


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    return a == b


def _sort_key(row):
    return tuple((v is None, "" if v is None else repr(v) if isinstance(v, float) else v) for v in row)


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_plain(v) for v in rec) for rec in frame[columns].itertuples(index=False, name=None)]


def compare(spark_df, expected: pd.DataFrame, key: list[str] | None = None, tol: float = 1e-6) -> list[str]:
    """Differences between a Spark DataFrame and an expected frame; empty when equal.

    Rows are matched after sorting on ``key`` (default: every column that is
    not a float), so row order does not matter; floats compare within ``tol``.
    """
    got = spark_df.toPandas()
    problems = []
    if list(got.columns) != list(expected.columns):
        return [f"columns differ: {list(got.columns)} != {list(expected.columns)}"]
    columns = list(got.columns)
    if len(got) != len(expected):
        problems.append(f"row counts differ: {len(got)} != {len(expected)}")
    float_cols = {c for c in columns if got[c].dtype.kind == "f" or expected[c].dtype.kind == "f"}
    key = key or [c for c in columns if c not in float_cols]
    order = [columns.index(c) for c in key]

    def ordered(frame):
        rows = rows_of(frame, columns)
        return sorted(rows, key=lambda r: (_sort_key([r[i] for i in order]), _sort_key(r)))

    for a, b in zip(ordered(got), ordered(expected)):
        if not _close(a, b, tol):
            problems.append(f"row differs: {a!r} != {b!r}")
            if len(problems) > 5:
                break
    return problems
