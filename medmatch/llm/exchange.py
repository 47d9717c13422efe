"""Questions that groups of documents put to shards of a hash space, and the answers they get.

Documents are dealt into buckets by id, hashes into shards.  A bucket packs what it asks a shard into one row of
byte arrays, already reduced to distinct hashes; so a line, passage or copy found in a third of all documents costs
each bucket one entry, and no shard grows with it.  Texts are shuffled once: every step groups the same frame by
bucket, and Spark reuses that exchange.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Buckets of documents for each shuffle partition; one bucket at a time is held in memory.
BUCKETS = 2
PACKED = "shard int, bucket int, data array<binary>"


def shuffle_partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions, which is chosen so that one fits in a task's memory."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def deal_documents(docs: DataFrame, id_col: str, text_col: str, carry: Iterable[str] = ()) -> DataFrame:
    """Rows ``bucket, id, text`` and the string columns ``carry``; rows without an id are left out."""
    return docs.where(F.col(id_col).isNotNull()).select(
        F.pmod(F.xxhash64(F.col(id_col).cast("long")), F.lit(BUCKETS * shuffle_partitions(docs))).cast("int").alias("bucket"),
        F.col(id_col).cast("long").alias("id"),
        F.col(text_col).cast("string").alias("text"),
        *(F.col(c).cast("string").alias(f"carry_{c}") for c in carry),
    )


def in_order(group: pd.DataFrame) -> pd.DataFrame:
    """The documents of a bucket by id; repeated ids by text, so that reruns agree."""
    return group.assign(text=group["text"].fillna("")).sort_values(["id", "text"], kind="stable", ignore_index=True)


def to_bytes(values: np.ndarray) -> bytes:
    """Byte planes of an integer array: planes that hardly vary then take no room in a compressed shuffle."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def from_bytes(data: bytes, kind: type) -> np.ndarray:
    """The array that ``to_bytes`` packed."""
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(size, -1).T.copy().view(kind).reshape(-1)


def by_shard(shard: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    """The slice of each shard that occurs in an ascending array of shard numbers."""
    edges = np.searchsorted(shard, np.arange(shards + 1))
    for k in np.flatnonzero(np.diff(edges)):
        yield int(k), slice(int(edges[k]), int(edges[k + 1]))


def packed(rows: list[tuple[int, int, list[bytes]]]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["shard", "bucket", "data"])


def ask(dealt: DataFrame, question: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Let every bucket pack its questions."""
    return dealt.groupBy("bucket").applyInPandas(question, PACKED)


def answer(questions: DataFrame, reply: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Let every shard answer the buckets that asked it."""
    return questions.groupBy("shard").applyInPandas(reply, PACKED)


def use(dealt: DataFrame, answers: DataFrame, step: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Bring every bucket's documents and answers together."""
    return dealt.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInPandas(step, schema)
