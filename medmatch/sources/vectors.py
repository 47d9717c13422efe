"""Word-vector model storage: a ``(word string, vector array<float>)`` table.

A model is stored as plain Parquet so that other jobs can join on it.  The
loader also accepts a model folder written by Spark MLlib's ``Word2VecModel``,
whose ``data/`` subfolder is Parquet with the same two columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def as_vector_table(df: DataFrame) -> DataFrame:
    return df.select(F.col("word"), F.col("vector").cast("array<float>").alias("vector"))


def load_word_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Load a stored word-vector model as a word to vector table."""
    mllib_data = os.path.join(path, "data")
    if "://" not in path and os.path.isdir(mllib_data):
        return as_vector_table(spark.read.parquet(mllib_data))
    return as_vector_table(spark.read.parquet(path))


def save_word_vectors(vectors: DataFrame, path: str) -> None:
    """Persist a word-vector table so another job can load it unchanged."""
    as_vector_table(vectors).write.mode("overwrite").parquet(path)
