"""Filters and projections over the parsed exports.

Codes are compared as exact text: ``'0 '`` is not ``'0'`` and an empty field
is not null.  Repeated lines and repeated ids stay as separate rows; the
``line_no`` key keeps them apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medmatch.functions.columns import clock_seconds

ORDER_COLUMNS = [
    "line_no", "order_id", "user_id", "purpose", "hospital_id", "diagnosis", "direction", "expert_id",
]
FEEDBACK_COLUMNS = ["line_no", "user_id", "role", "comment", "order_id", "target", "grade"]
PROFILE_TEXT_COLUMNS = [
    "specialty", "department", "std_department", "bio", "sub_direction", "diseases",
]

# Grades 3 (best) to 7 (worst) and the ratings 5 to 1 they become.
GRADE_TO_RATING = {"3": 5, "4": 4, "5": 3, "6": 2, "7": 1}


def valid_order_condition() -> Column:
    """Active (status exactly '0') with a diagnosis and a disease direction."""
    return (
        F.col("diagnosis").isNotNull()
        & F.col("direction").isNotNull()
        & (F.col("status") == F.lit("0"))
    )


def valid_feedback_condition(grades=tuple(GRADE_TO_RATING)) -> Column:
    """About an expert (target '2'), naming an order, with a grade 3..7."""
    return (
        F.col("order_id").isNotNull()
        & F.col("grade").isin(list(grades))
        & (F.col("target") == F.lit("2"))
    )


def active_doctor_condition() -> Column:
    return F.col("status") == F.lit("0")


def valid_orders(orders: DataFrame) -> DataFrame:
    """Active orders (status exactly '0') with a diagnosis and a disease direction."""
    return orders.where(valid_order_condition()).select(*ORDER_COLUMNS)


def valid_feedback(feedback: DataFrame, grades=tuple(GRADE_TO_RATING)) -> DataFrame:
    """Feedback about an expert (target '2') naming an order, with a grade 3..7."""
    return feedback.where(valid_feedback_condition(grades)).select(*FEEDBACK_COLUMNS)


def feedback_by_role(valid: DataFrame, role: str) -> DataFrame:
    """Valid feedback written in one role: '1' requester, '2' expert."""
    return valid.where(F.col("role") == F.lit(role)).select(
        "line_no", "user_id", "comment", "order_id", "grade"
    )


def requester_feedback(valid: DataFrame) -> DataFrame:
    return feedback_by_role(valid, "1")


def expert_feedback(valid: DataFrame) -> DataFrame:
    return feedback_by_role(valid, "2")


def expert_profiles(doctors: DataFrame) -> DataFrame:
    """Active experts: status '0' and an expert code other than the text '-1' (null counts)."""
    keep = (F.col("status") == F.lit("0")) & ~F.col("expert_code").eqNullSafe(F.lit("-1"))
    return doctors.where(keep).select("line_no", "doctor_id", *PROFILE_TEXT_COLUMNS)


def ordinary_doctors(doctors: DataFrame) -> DataFrame:
    """Active ordinary doctors: expert code exactly '-1' and status '0'."""
    keep = (F.col("expert_code") == F.lit("-1")) & (F.col("status") == F.lit("0"))
    return doctors.where(keep).select("line_no", "doctor_id", "expert_code", "status")


def feedback_triples(requester: DataFrame) -> DataFrame:
    """Requester feedback reduced to order, author and grade, none of them null."""
    keep = F.col("order_id").isNotNull() & F.col("user_id").isNotNull() & F.col("grade").isNotNull()
    return requester.where(keep).select("line_no", "order_id", "user_id", "grade")


def order_expert_pairs(orders: DataFrame) -> DataFrame:
    """Valid orders reduced to order id and expert id, neither null (empty is kept)."""
    keep = F.col("order_id").isNotNull() & F.col("expert_id").isNotNull()
    return orders.where(keep).select("line_no", "order_id", "expert_id")


def order_text(orders: DataFrame) -> DataFrame:
    """Purpose, diagnosis and direction joined by single spaces, null parts left out."""
    text = F.concat_ws(" ", "purpose", "diagnosis", "direction")
    return orders.select("line_no", "order_id", text.alias("text"))


def profile_text(profiles: DataFrame) -> DataFrame:
    """The six profile fields joined by single spaces, null fields left out."""
    text = F.concat_ws(" ", *PROFILE_TEXT_COLUMNS)
    return profiles.select("line_no", "doctor_id", text.alias("text"))


def grade_mapping(mapping: dict[str, int] = GRADE_TO_RATING):
    """A map literal from grade text to rating."""
    pairs = []
    for grade, rating in mapping.items():
        pairs += [F.lit(grade), F.lit(rating)]
    return F.create_map(*pairs)


def grade_to_rating(triples: DataFrame, mapping: dict[str, int] = GRADE_TO_RATING) -> DataFrame:
    """Turn grades into ratings; a grade outside the mapping gives no row."""
    rating = F.try_element_at(grade_mapping(mapping), F.col("grade")).cast("int")
    return (
        triples.select("line_no", "order_id", "user_id", rating.alias("rating"))
        .where(F.col("rating").isNotNull())
    )


def current_orders(versions: DataFrame) -> DataFrame:
    """The latest version of each order id, if it is a valid order.

    The latest has the latest ``update_time``; a missing or impossible time comes first, ties go to the last line.
    """
    age = F.struct(clock_seconds(F.col("update_time")), "line_no")
    latest = versions.where("order_id is not null").groupBy("order_id").agg(F.max_by(F.struct(*versions.columns), age).alias("_v"))
    return latest.select("_v.*").where(valid_order_condition()).select(*ORDER_COLUMNS, "update_time")


def feedback_time_lag(feedback: DataFrame, orders: DataFrame) -> DataFrame:
    """Seconds from the creation of an order to each feedback on it, and whether the feedback is dated before it.

    An order that was exported repeatedly counts from its earliest creation time.
    """
    created = orders.where("order_id is not null").groupBy("order_id").agg(F.min(clock_seconds(F.col("created"))).alias("_created"))
    lag = clock_seconds(F.col("written")) - F.col("_created")
    lags = feedback.join(created, "order_id").select("order_id", "line_no", lag.alias("lag_seconds"))
    return lags.withColumn("before_order", F.col("lag_seconds") < 0)


def head_rows(orders: DataFrame, n: int = 7) -> DataFrame:
    """The n valid orders with the smallest line numbers (a top-n, not a full sort)."""
    return orders.orderBy("line_no").limit(n)
