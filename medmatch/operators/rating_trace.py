"""Where feedback is lost on its way to a rating.

Orders are first reduced to one row for each order id, and the dictionary has one row for each doctor, so every join
keeps the number of feedback lines.  Lines that fail their own checks skip the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medmatch.operators.records import valid_feedback_condition, valid_order_condition

#: What can happen to a feedback line; the first that applies counts.
OUTCOMES = ("malformed", "filtered", "order missing", "order invalid", "no expert", "author unknown", "expert unknown", "rated")


def order_states(orders: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per order id: whether any row is valid, whether a valid row names an expert, and how many name a known one.

    ``orders`` are parsed lines with ``_well_formed``.
    """
    valid = F.coalesce(valid_order_condition(), F.lit(False))
    rows = orders.where(F.col("_well_formed") & F.col("order_id").isNotNull()).select(
        "order_id", valid.alias("_valid"), F.when(valid, F.col("expert_id")).alias("expert_id")
    )
    known = dictionary.select(F.col("doctor_key").alias("expert_id"), F.lit(True).alias("_known"))
    return (
        rows.join(known, "expert_id", "left")
        .groupBy("order_id")
        .agg(
            F.max("_valid").alias("_valid"),
            F.max(F.col("expert_id").isNotNull()).alias("_has_expert"),
            F.count("_known").alias("_known_experts"),
        )
    )


def trace_feedback(feedback: DataFrame, orders: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(line_no, outcome, ratings)`` of every feedback line.

    ``feedback`` and ``orders`` are parsed lines with ``_well_formed``.  ``ratings`` counts the rating rows that the line
    gives, which is more than one where its order was exported repeatedly.
    """
    complete = valid_feedback_condition() & (F.col("role") == "1") & F.col("user_id").isNotNull()
    usable = F.col("_well_formed") & F.coalesce(complete, F.lit(False))
    early = feedback.where(~usable).select(
        "line_no", F.when(F.col("_well_formed"), "filtered").otherwise("malformed").alias("outcome"), F.lit(0).cast("long").alias("ratings")
    )
    authors = dictionary.select(F.col("doctor_key").alias("user_id"), F.lit(True).alias("_author"))
    joined = (
        feedback.where(usable)
        .select("line_no", "order_id", "user_id")
        .join(order_states(orders, dictionary), "order_id", "left")
        .join(authors, "user_id", "left")
    )
    outcome = (
        F.when(F.col("_valid").isNull(), "order missing")
        .when(~F.col("_valid"), "order invalid")
        .when(~F.col("_has_expert"), "no expert")
        .when(F.col("_author").isNull(), "author unknown")
        .when(F.col("_known_experts") == 0, "expert unknown")
        .otherwise("rated")
    )
    ratings = F.when(F.col("outcome") == "rated", F.col("_known_experts")).otherwise(0).cast("long")
    late = joined.select("line_no", outcome.alias("outcome"), "_known_experts")
    return early.unionByName(late.select("line_no", "outcome", ratings.alias("ratings")))
