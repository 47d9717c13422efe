"""Word vectors: training, vocabulary, synonyms and token-to-vector lookup.

The trained model is published as a ``(word, vector array<float>)`` table;
lookups are joins on it and synonyms are cosine scores in double.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medmatch.functions.columns import dot, squared_norm
from medmatch.functions.ranking import tie_rounded
from medmatch.operators.blocked import top_k_pairs
from medmatch.sources.tables import stage

# Word-vector settings: 100 dimensions, min count 5, window 5, one pass.
VECTOR_SIZE = 100
MIN_COUNT = 5
WINDOW_SIZE = 5
MAX_ITER = 1
W2V_SEED = 42

# Word2Vec trains each partition on its own and averages the results after every
# pass, so the number of partitions is part of the model.  It never follows the
# data; raise it with the corpus and the cluster.
TRAINING_PARTITIONS = 4

# Token lists whose vectors are put in place together, about.
LISTS_TOGETHER = 8192


def vocabulary(token_lists: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, count)`` of every token occurring at least ``min_count`` times."""
    counts = (
        token_lists.select(F.explode("tokens").alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counts.where(F.col("count") >= min_count)


def train_word_vectors(
    token_lists: DataFrame,
    vector_size: int = VECTOR_SIZE,
    min_count: int = MIN_COUNT,
    window_size: int = WINDOW_SIZE,
    max_iter: int = MAX_ITER,
    seed: int = W2V_SEED,
    num_partitions: int = TRAINING_PARTITIONS,
) -> DataFrame:
    """Fit Word2Vec on token lists and return its vectors as a table.

    A given corpus trains with the same layout each time, so a fixed seed
    repeats the vectors.
    """
    w2v = Word2Vec(
        vectorSize=vector_size,
        minCount=min_count,
        windowSize=window_size,
        maxIter=max_iter,
        seed=seed,
        numPartitions=num_partitions,
        inputCol="tokens",
        outputCol="_vec",
    )
    model = w2v.fit(token_lists.select("tokens"))
    vectors = model.getVectors()
    return vectors.select("word", vector_to_array("vector", "float32").alias("vector"))


def _nonzero(vectors: DataFrame) -> DataFrame:
    return vectors.select("word", "vector", F.sqrt(squared_norm(F.col("vector"))).alias("_norm")).where(
        F.col("_norm") > 0
    )


def word_synonyms(vectors: DataFrame, query: str | None, n: int = 5) -> DataFrame:
    """``(rank, word, similarity)``: the n nearest other words by cosine.

    The query vector is one row of 100 floats, so it is inlined as a literal
    array; an unknown word or a zero vector gives no rows.
    """
    words = _nonzero(vectors)
    found = None if query is None else words.where(F.col("word") == F.lit(query)).select("vector", "_norm").first()
    if found is None:
        return words.select(F.lit(0).alias("rank"), "word", F.lit(0.0).alias("similarity")).limit(0)
    q_vec = F.array(*[F.lit(float(x)).cast("float") for x in found["vector"]])
    others = words.where(F.col("word") != F.lit(query))
    sim = dot(F.col("vector"), q_vec) / (F.col("_norm") * F.lit(float(found["_norm"])))
    scored = others.select("word", sim.alias("similarity"))
    order = [tie_rounded(F.col("similarity")).desc(), F.col("word").asc()]
    best = scored.orderBy(*order).limit(n)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "similarity"
    )


def default_query_word(vectors: DataFrame) -> str | None:
    """The smallest word by code point whose vector is not all zeros."""
    row = _nonzero(vectors).agg(F.min("word").alias("w")).first()
    return None if row is None else row["w"]


def synonyms_for_all_words(vectors: DataFrame, n: int = 5) -> DataFrame:
    """``(word, rank, synonym, similarity)`` for every word with a nonzero vector."""
    unit = _nonzero(vectors).select(
        "word", F.transform("vector", lambda x: x.cast("double") / F.col("_norm")).alias("unit")
    )
    candidates = unit.select(F.col("word").alias("synonym"), "unit")
    best = top_k_pairs(unit, candidates, n, user_col="word", item_col="synonym", vec_col="unit", exclude_same_id=True)
    return best.select("word", "rank", "synonym", F.col("score").alias("similarity"))


def token_vectors(token_lists: DataFrame, vectors: DataFrame, key_cols: list[str]) -> DataFrame:
    """Replace each token by its vector, in order; unknown tokens are skipped, empty lists kept.

    Lists are dealt into groups of bounded size.  A group is sent the vector of each of its words once, however often
    the word occurs in it.  Lists with equal keys become one, in which tokens are ordered by their place.
    """
    placed = F.transform("tokens", lambda token, place: F.struct(place.alias("place"), token.alias("token")))
    merged = token_lists.groupBy(*key_cols).agg(F.array_sort(F.flatten(F.collect_list(placed))).alias("_placed"))
    lists = stage(merged.select(*key_cols, F.col("_placed.token").alias("tokens")), "token-lists")
    groups = max(1, -(-lists.count() // LISTS_TOGETHER))
    lists = lists.withColumn("_group", F.pmod(F.xxhash64(*key_cols), F.lit(groups)).cast("int"))
    known = vectors.where("word is not null and vector is not null").groupBy("word").agg(F.array_sort(F.collect_list("vector")).alias("_vectors"))
    wanted = lists.select("_group", F.explode("tokens").alias("word")).distinct().join(known, "word").withColumnRenamed("_group", "_of")

    def place(some: pa.Table, words: pa.Table) -> pa.Table:
        tokens = some["tokens"].combine_chunks()
        at = pc.index_in(tokens.flatten(), value_set=words["word"].combine_chunks())
        found = words["_vectors"].combine_chunks().take(at.drop_null())
        owners = pc.list_parent_indices(tokens).filter(at.is_valid()).to_numpy()
        sizes = np.bincount(owners, weights=pc.list_value_length(found).to_numpy(), minlength=len(some)).astype(np.int64)
        ends = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
        return some.select(key_cols).append_column("vectors", pa.ListArray.from_arrays(ends, found.flatten()))

    keys = [f"`{c}` {token_lists.schema[c].dataType.simpleString()}" for c in key_cols]
    return lists.groupBy("_group").cogroup(wanted.groupBy("_of")).applyInArrow(place, ", ".join([*keys, "vectors array<array<float>>"]))
