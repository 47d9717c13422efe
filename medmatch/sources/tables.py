"""Loading named Parquet tables from a folder, and writing result tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table as Parquet and return a fresh read of it.

    Reading back cuts the lineage, so later stages start from stored data
    rather than recomputing (and, on executor loss, only rerun from here).
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Store an intermediate result below the session's shared folder and read it back.

    This computes the plan once (unlike an eager ``checkpoint()``, which runs
    an uncached plan a second time to write it), cuts the lineage, and keeps
    the data on shared storage where a restarted task can read it.
    """
    from medmatch.session import new_run_dir

    return write_table(df, new_run_dir(df.sparkSession, label))


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text column as a folder of text files, one value per line."""
    lines.select(column).write.mode("overwrite").text(path)
