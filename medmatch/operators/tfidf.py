"""Term frequencies, inverse document frequencies and TF-IDF weights.

Documents are rows of a token-list table ``(doc, tokens array<string>)``.
Features are either exact terms or hash buckets of terms (colliding terms
add up).  Weights stay in long form ``(doc, feature, weight)`` so that every
later step is a join or an aggregate rather than a driver-side vector.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medmatch.functions.columns import HASH_BUCKETS, term_bucket
from medmatch.functions.ranking import top_k_per_group


def hashed_features(token_lists: DataFrame, buckets: int = HASH_BUCKETS) -> DataFrame:
    """Replace each token by its hash bucket; the column keeps the name ``tokens``."""
    others = [c for c in token_lists.columns if c != "tokens"]
    return token_lists.select(
        *others, F.transform("tokens", lambda t: term_bucket(t, buckets)).alias("tokens")
    )


def term_frequencies(token_lists: DataFrame, doc_col: str = "line_no", feature: str = "term") -> DataFrame:
    """``(doc, feature, tf)``: occurrences of each feature in each document."""
    return (
        token_lists.select(doc_col, F.explode("tokens").alias(feature))
        .groupBy(doc_col, feature)
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def hashed_term_frequencies(
    token_lists: DataFrame, doc_col: str = "line_no", buckets: int = HASH_BUCKETS
) -> DataFrame:
    """``(doc, bucket, tf)`` over hash buckets of the terms."""
    tf = term_frequencies(hashed_features(token_lists, buckets), doc_col, "bucket")
    return tf.select(doc_col, F.col("bucket").cast("int").alias("bucket"), "tf")


def fit_idf(
    token_lists: DataFrame, n_docs: int, doc_col: str = "line_no", feature: str = "term"
) -> DataFrame:
    """``(feature, df, idf, n_docs)`` with idf = ln((N + 1) / (df + 1)).

    ``n_docs`` counts every document, including those with no tokens.
    Document frequency is a grouped count with map-side partial aggregation,
    so a feature present in most documents does not create a hot task.
    """
    df = (
        token_lists.select(doc_col, F.explode(F.array_distinct("tokens")).alias(feature))
        .groupBy(feature)
        .agg(F.count(F.lit(1)).alias("df"))
    )
    idf = F.log((F.lit(n_docs) + 1.0) / (F.col("df") + 1.0))
    return df.select(feature, "df", idf.alias("idf"), F.lit(n_docs).cast("long").alias("n_docs"))


def unseen_idf(n_docs: int) -> float:
    """Weight of a query term that no document contains: ln(N + 1)."""
    return math.log(n_docs + 1.0)


def tfidf_weights(tf: DataFrame, idf: DataFrame, doc_col: str = "line_no", feature: str = "term") -> DataFrame:
    """``(doc, feature, weight)`` with weight = tf * idf; zero weights are kept."""
    return tf.join(idf.select(feature, "idf"), feature, "inner").select(
        doc_col, feature, (F.col("tf") * F.col("idf")).alias("weight")
    )


def top_weighted_terms(
    weights: DataFrame, doc_col: str, k: int = 5, feature: str = "term"
) -> DataFrame:
    """Per document, the k features with the highest positive weight (ties by feature)."""
    positive = weights.where(F.col("weight") > 0)
    return top_k_per_group(
        positive, [doc_col], [F.col("weight").desc(), F.col(feature).asc()], k
    ).select(doc_col, F.col("rank").cast("int").alias("rank"), feature, "weight")
