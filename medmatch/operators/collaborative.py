"""Collaborative filtering: ALS training, factor tables, prediction and scoring.

Factors live in tables ``(id int, features array<float>)``, so prediction
and recommendation are joins and array expressions that can be checked
against fixed vectors, independent of the solver.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medmatch.functions.columns import dot
from medmatch.functions.ranking import dense_index

# Settings of the expert recommender: rank 100, 10 iterations, regularisation 0.01.
RECOMMENDER_RANK = 100
EVALUATION_RANK = 50
ALS_ITERATIONS = 10
ALS_REGULARISATION = 0.01
ALS_SEED = 42


def train_als(
    ratings: DataFrame,
    rank: int = RECOMMENDER_RANK,
    max_iter: int = ALS_ITERATIONS,
    reg_param: float = ALS_REGULARISATION,
    seed: int = ALS_SEED,
) -> ALSModel:
    """Explicit-feedback ALS; every rating row counts, repeated pairs included."""
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        seed=seed,
        implicitPrefs=False,
        userCol="user",
        itemCol="item",
        ratingCol="rating",
        coldStartStrategy="drop",
    )
    return als.fit(ratings.select("user", "item", F.col("rating").cast("float").alias("rating")))


def factor_table(model: ALSModel) -> DataFrame:
    """``(kind, id, features)`` with kind 'user' or 'item'."""
    users = model.userFactors.select(F.lit("user").alias("kind"), F.col("id").cast("int"), "features")
    items = model.itemFactors.select(F.lit("item").alias("kind"), F.col("id").cast("int"), "features")
    return users.unionByName(items).select(
        "kind", "id", F.col("features").cast("array<float>").alias("features")
    )


def side(factors: DataFrame, kind: str, id_name: str) -> DataFrame:
    """One side of a factor table as ``(id_name, features)``."""
    return factors.where(F.col("kind") == kind).select(F.col("id").alias(id_name), "features")


def predict_pairs(pairs: DataFrame, factors: DataFrame) -> DataFrame:
    """``(user, item, prediction)`` for pairs whose user and item both have factors."""
    users = side(factors, "user", "user").withColumnRenamed("features", "_uf")
    items = side(factors, "item", "item").withColumnRenamed("features", "_if")
    return (
        pairs.select("user", "item")
        .join(users, "user")
        .join(items, "item")
        .select("user", "item", dot(F.col("_uf"), F.col("_if")).alias("prediction"))
    )


def stand_in_factors(vectors: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Give each id the vector at row ``id mod R`` of the vectors sorted by word."""
    rows = dense_index(vectors.select("word", "vector"), "word", "_row")
    n_rows = rows.count()
    keyed = ids.select(F.col(id_col), F.pmod(F.col(id_col).cast("long"), F.lit(n_rows)).cast("int").alias("_row"))
    return keyed.join(rows.select("_row", F.col("vector").alias("features")), "_row").select(id_col, "features")


def distinct_users_items(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    return ratings.select("user").distinct(), ratings.select("item").distinct()


def most_active_user(ratings: DataFrame) -> int | None:
    """The user with the most rating rows; ties go to the smaller id."""
    row = (
        ratings.groupBy("user")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("user").asc())
        .first()
    )
    return None if row is None else int(row["user"])
