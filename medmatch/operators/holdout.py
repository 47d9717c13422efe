"""Errors of rating predictions on pairs that the model hasn't seen."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medmatch.operators.collaborative import factor_table, predict_pairs, train_als

#: One in so many (user, item) pairs is held out, chosen by a hash with this seed.
ONE_IN = 5
SPLIT_SEED = 42
_SLOTS = 1_000_000


def split_pairs(ratings: DataFrame, one_in: int = ONE_IN, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``held_out``: true for one in ``one_in`` pairs of user and item, with all their rows.

    A pair's side follows from its ids and the seed alone, so it stays the same when rows are added or read in another order.
    """
    slot = F.pmod(F.xxhash64(F.lit(seed), "user", "item"), F.lit(_SLOTS))
    return ratings.withColumn("held_out", slot * one_in < _SLOTS)


def factors_or_none(training: DataFrame, rank: int) -> DataFrame:
    """The factor table of a model trained on the rows; an empty one without rows."""
    if training.isEmpty():
        return training.sparkSession.createDataFrame([], "kind string, id int, features array<float>")
    return factor_table(train_als(training, rank=rank))


def with_predictions(ratings: DataFrame, factors: DataFrame) -> DataFrame:
    """``line_no, user, item, held_out, actual, predicted`` of the rows whose user and item have factors."""
    predictions = predict_pairs(ratings.select("user", "item").distinct(), factors)
    return ratings.join(predictions, ["user", "item"]).select(
        "line_no", "user", "item", "held_out", F.col("rating").alias("actual"), F.col("prediction").cast("double").alias("predicted")
    )


def holdout_errors(ratings: DataFrame, predictions: DataFrame, ranks: Iterable[int]) -> DataFrame:
    """One row for each of ``ranks``, a column of ``predictions``: sizes of both sides and root mean squared errors.

    ``baseline_rmse`` is the error of predicting the mean training rating everywhere.  Errors over no rows are null.
    """
    held_out = F.col("held_out")
    sizes = ratings.agg(
        F.count_if(~held_out).alias("train_rows"), F.count_if(held_out).alias("test_rows"), F.avg(F.when(~held_out, F.col("rating"))).alias("mean")
    ).first()
    rmse = lambda rows, predicted: F.sqrt(F.avg(F.when(rows, F.pow(F.col("actual") - predicted, 2))))
    found = predictions.groupBy("rank").agg(
        F.count_if(held_out).alias("scored_rows"),
        rmse(~held_out, F.col("predicted")).alias("train_rmse"),
        rmse(held_out, F.col("predicted")).alias("test_rmse"),
        rmse(held_out, F.lit(sizes["mean"]).cast("double")).alias("baseline_rmse"),
    )
    asked = ratings.sparkSession.createDataFrame([(rank,) for rank in ranks], "rank int")
    return asked.join(found, "rank", "left").select(
        "rank",
        F.lit(sizes["train_rows"]).cast("long").alias("train_rows"),
        F.lit(sizes["test_rows"]).cast("long").alias("test_rows"),
        F.coalesce("scored_rows", F.lit(0)).cast("long").alias("scored_rows"),
        "train_rmse",
        "test_rmse",
        "baseline_rmse",
    )
