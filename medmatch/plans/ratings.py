"""Rating jobs: id dictionary, rating triples, ALS, recommendations and metrics.

Two families of jobs live here.  The expert recommender builds ratings from
the three exports and trains ALS on them.  The evaluation jobs work on the
generic ``user::item::rating`` lines; some of them score with fixed factor
vectors taken from a stored word-vector table (the vector at row ``id mod R``
of the table sorted by word), so that their results are exact and checkable
independently of any training run.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medmatch.functions.columns import dot
from medmatch.operators import blocked, collaborative, evaluation, holdout, ids, rating_trace, records
from medmatch.plans import inputs
from medmatch.plans.exports import PARSED_EXPORTS_SQL
from medmatch.session import new_run_dir
from medmatch.sources import exports
from medmatch.sources.tables import read_table, write_table

EVALUATION_K = 2000


# --- dictionary and rating triples -------------------------------------------------------

def distinct_doctor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct first fields of every doctor line, unfiltered."""
    return ids.distinct_doctor_ids(read_table(spark, data_dir, inputs.DOCTOR_LINES))


def _dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ids.id_dictionary(distinct_doctor_ids(spark, data_dir))


def id_dictionary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Number every doctor key densely from 0 and write the dictionary table."""
    out_dir = out_dir or new_run_dir(spark, "id-dictionary")
    return write_table(_dictionary(spark, data_dir), os.path.join(out_dir, "id_dictionary"))


def _matched_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_fb = inputs.valid_feedback(spark, data_dir)
    triples = records.feedback_triples(records.requester_feedback(valid_fb))
    pairs = records.order_expert_pairs(inputs.valid_orders(spark, data_dir))
    return ids.feedback_with_expert(triples, pairs)


def feedback_with_expert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each requester feedback with the expert of its valid order."""
    return _matched_feedback(spark, data_dir)


def encode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer rating triples through the id dictionary."""
    return ids.encode_ids(_matched_feedback(spark, data_dir), _dictionary(spark, data_dir))


def rating_tables(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the dictionary and the ratings below ``out_dir``; return fresh reads of both."""
    dictionary = write_table(_dictionary(spark, data_dir), os.path.join(out_dir, "id_dictionary"))
    ratings = ids.encode_ids(_matched_feedback(spark, data_dir), dictionary)
    ratings = write_table(ratings, os.path.join(out_dir, "ratings"))
    return ratings, dictionary


def build_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole rating job: exports in; dictionary and ratings written; ratings returned."""
    out_dir = out_dir or new_run_dir(spark, "build-ratings")
    ratings, _ = rating_tables(spark, data_dir, out_dir)
    return ratings


def expert_rating_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per expert with ratings: how many, their mean, and how many requesters gave them.

    Shows, before any training, whether a few experts or requesters dominate the ratings.
    """
    ratings, dictionary = rating_tables(spark, data_dir, out_dir or new_run_dir(spark, "expert-summary"))
    summary = ratings.groupBy("item").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").alias("mean_rating"),
        F.countDistinct("user").alias("requesters"),
    )
    names = dictionary.select(F.col("idx").alias("item"), F.col("doctor_key").alias("expert_id"))
    return summary.join(names, "item").select("expert_id", "ratings", "mean_rating", "requesters")


def feedback_rating_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every feedback line, whether it became a rating, or the step at which it was lost."""
    feedback = exports.parse_export(read_table(spark, data_dir, inputs.FEEDBACK_LINES), exports.FEEDBACK_LAYOUT)
    orders = exports.parse_export(read_table(spark, data_dir, inputs.ORDER_LINES), exports.ORDER_LAYOUT)
    return rating_trace.trace_feedback(feedback, orders, distinct_doctor_ids(spark, data_dir))


# --- ALS on expert ratings ------------------------------------------------------------------

def trained_factors(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ratings, dictionary and written ALS factors (rank 100, 10 iterations, lambda 0.01)."""
    ratings, dictionary = rating_tables(spark, data_dir, out_dir)
    model = collaborative.train_als(ratings)
    factors = write_table(collaborative.factor_table(model), os.path.join(out_dir, "factors"))
    return ratings, dictionary, factors


def train_als(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train ALS on the expert ratings and return the written factor table."""
    out_dir = out_dir or new_run_dir(spark, "train-als")
    _, _, factors = trained_factors(spark, data_dir, out_dir)
    return factors


def predict_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prediction for every distinct (user, item) pair of the ratings."""
    out_dir = out_dir or new_run_dir(spark, "predict-ratings")
    ratings, _, factors = trained_factors(spark, data_dir, out_dir)
    return collaborative.predict_pairs(ratings.select("user", "item").distinct(), factors)


def recommend_for_user(factors: DataFrame, dictionary: DataFrame, user: int | None, k: int = 3) -> DataFrame:
    """The k best items for one user by dot product, with expert ids restored."""
    users = collaborative.side(factors, "user", "user")
    row = None if user is None else users.where(F.col("user") == user).first()
    items = collaborative.side(factors, "item", "item")
    if row is None:
        return items.select(
            F.lit(0).alias("rank"), F.lit("").alias("expert_id"), "item", F.lit(0.0).alias("score")
        ).limit(0)
    u_vec = F.array(*[F.lit(float(x)).cast("float") for x in row["features"]])
    scored = items.select("item", dot(F.col("features"), u_vec).alias("score"))
    best = evaluation.top_ranked(scored.withColumn("user", F.lit(user)), k)
    names = dictionary.select(F.col("idx").alias("item"), F.col("doctor_key").alias("expert_id"))
    return best.join(names, "item", "left").select("rank", "expert_id", "item", "score")


def recommend_experts(
    spark: SparkSession, data_dir: str, requester: str | None = None, k: int = 3, out_dir: str | None = None
) -> DataFrame:
    """Whole job: exports in, the k best experts for one requester out, with original ids.

    The default requester is the user with the most rating rows.
    """
    out_dir = out_dir or new_run_dir(spark, "recommend-experts")
    ratings, dictionary, factors = trained_factors(spark, data_dir, out_dir)
    if requester is None:
        user = collaborative.most_active_user(ratings)
    else:
        found = dictionary.where(F.col("doctor_key") == requester).first()
        user = None if found is None else int(found["idx"])
    return recommend_for_user(factors, dictionary, user, k)


def _best_experts(factors: DataFrame, dictionary: DataFrame, k: int, excluded: DataFrame | None = None) -> DataFrame:
    users = collaborative.side(factors, "user", "user")
    items = collaborative.side(factors, "item", "item")
    best = blocked.top_k_pairs(users, items, k, excluded=excluded)
    names = dictionary.select("idx", "doctor_key")
    return (
        best.join(names.select(F.col("idx").alias("user"), F.col("doctor_key").alias("requester_id")), "user")
        .join(names.select(F.col("idx").alias("item"), F.col("doctor_key").alias("expert_id")), "item")
        .select("requester_id", "rank", "expert_id", "score")
    )


def recommend_experts_all_users(
    spark: SparkSession, data_dir: str, k: int = 3, out_dir: str | None = None
) -> DataFrame:
    """The k best experts for every requester with factors, with original ids."""
    out_dir = out_dir or new_run_dir(spark, "recommend-all")
    _, dictionary, factors = trained_factors(spark, data_dir, out_dir)
    return _best_experts(factors, dictionary, k)


def recommend_unrated_experts(spark: SparkSession, data_dir: str, k: int = 3, out_dir: str | None = None) -> DataFrame:
    """The k best experts for every requester among those that the requester has not rated yet."""
    out_dir = out_dir or new_run_dir(spark, "recommend-unrated")
    ratings, dictionary, factors = trained_factors(spark, data_dir, out_dir)
    return _best_experts(factors, dictionary, k, excluded=ratings.select("user", "item"))


# --- generic rating lines --------------------------------------------------------------

def read_rating_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rating rows from ``user::item::rating`` lines; bad lines dropped."""
    return inputs.rating_triples(spark, data_dir)


def user_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items rated by each user, repeats kept, ascending."""
    return evaluation.user_items(inputs.rating_triples(spark, data_dir))


def _stand_in(spark: SparkSession, data_dir: str):
    ratings = inputs.rating_triples(spark, data_dir)
    vectors = inputs.word_vector_model(spark, data_dir)
    users, items = collaborative.distinct_users_items(ratings)
    user_f = collaborative.stand_in_factors(vectors, users, "user")
    item_f = collaborative.stand_in_factors(vectors, items, "item")
    return ratings, user_f, item_f


def score_all_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every user with every item from the fixed factor vectors."""
    _, user_f, item_f = _stand_in(spark, data_dir)
    return blocked.score_all_pairs(user_f, item_f)


def rank_all_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item per user by score descending, ties by item."""
    _, user_f, item_f = _stand_in(spark, data_dir)
    return evaluation.ranked_items(user_f, item_f)


def recommend_top_k(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each user's k best-scoring items under the fixed factors, rated items included."""
    _, user_f, item_f = _stand_in(spark, data_dir)
    return blocked.top_k_pairs(user_f, item_f, k)


def _stand_in_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings, user_f, item_f = _stand_in(spark, data_dir)
    factors = user_f.select(F.lit("user").alias("kind"), F.col("user").alias("id"), "features").unionByName(
        item_f.select(F.lit("item").alias("kind"), F.col("item").alias("id"), "features")
    )
    predictions = collaborative.predict_pairs(ratings.select("user", "item").distinct(), factors)
    return evaluation.actual_vs_predicted(ratings, predictions)


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating row with its pair's score under the fixed factors."""
    return _stand_in_predictions(spark, data_dir)


def rating_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE and RMSE of the fixed-factor scores against the ratings."""
    return evaluation.rating_errors(_stand_in_predictions(spark, data_dir))


def ranked_vs_relevant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's full ranking beside the distinct items the user rated."""
    ratings, user_f, item_f = _stand_in(spark, data_dir)
    return evaluation.ranked_vs_relevant(user_f, item_f, ratings)


def mean_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAP of the fixed-factor rankings against the rated items."""
    ratings, user_f, item_f = _stand_in(spark, data_dir)
    return evaluation.mean_average_precision(blocked.rank_pairs(user_f, item_f, ratings), ratings, user_f)


def map_at_k(spark: SparkSession, data_dir: str, k: int = EVALUATION_K) -> DataFrame:
    """MAP at k of the fixed-factor rankings."""
    ratings, user_f, item_f = _stand_in(spark, data_dir)
    return evaluation.map_at_k(blocked.rank_pairs(user_f, item_f, ratings), ratings, k, user_f)


# --- trained evaluation jobs --------------------------------------------------------------

def _evaluation_model(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    ratings = write_table(inputs.rating_triples(spark, data_dir), os.path.join(out_dir, "ratings"))
    model = collaborative.train_als(ratings, rank=collaborative.EVALUATION_RANK)
    factors = write_table(collaborative.factor_table(model), os.path.join(out_dir, "factors"))
    return ratings, factors


def als_rating_errors_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train rank-50 ALS on the rating lines and report its error on them."""
    out_dir = out_dir or new_run_dir(spark, "als-errors")
    ratings, factors = _evaluation_model(spark, data_dir, out_dir)
    predictions = collaborative.predict_pairs(ratings.select("user", "item").distinct(), factors)
    return evaluation.rating_errors(evaluation.actual_vs_predicted(ratings, predictions))


def holdout_rating_errors(
    spark: SparkSession, data_dir: str, ranks: tuple[int, ...] = (collaborative.EVALUATION_RANK, collaborative.RECOMMENDER_RANK), out_dir: str | None = None
) -> DataFrame:
    """Train on about four fifths of the rated pairs and report the error on the others, for each rank.

    All ranks share one split.  Ratings with their side, and each rank's predictions, are written.
    """
    out_dir = out_dir or new_run_dir(spark, "holdout")
    ratings = write_table(holdout.split_pairs(inputs.rating_triples(spark, data_dir)), os.path.join(out_dir, "ratings"))
    training, ranks, rows = ratings.where(~F.col("held_out")), tuple(dict.fromkeys(ranks)), []
    for rank in ranks:
        factors = holdout.factors_or_none(training, rank)
        factors = write_table(factors, os.path.join(out_dir, f"factors_{rank}"))
        predicted = holdout.with_predictions(ratings, factors)
        rows.append(write_table(predicted, os.path.join(out_dir, f"predictions_{rank}")).withColumn("rank", F.lit(rank)))
    return holdout.holdout_errors(ratings, reduce(DataFrame.unionByName, rows), ranks)


def als_ranking_metrics_job(
    spark: SparkSession, data_dir: str, k: int = EVALUATION_K, out_dir: str | None = None
) -> DataFrame:
    """Train rank-50 ALS and report MAP and MAP at k of its full item rankings.

    The places of the rated items in those rankings are written.
    """
    out_dir = out_dir or new_run_dir(spark, "als-ranking")
    ratings, factors = _evaluation_model(spark, data_dir, out_dir)
    users = collaborative.side(factors, "user", "user")
    items = collaborative.side(factors, "item", "item")
    ranks = write_table(blocked.rank_pairs(users, items, ratings), os.path.join(out_dir, "rated_places"))
    metrics = evaluation.ranking_metrics(ranks, ratings, k, users)
    return metrics.select("map", F.col("map_at_k").alias(f"map_at_{k}"))


# --- Reference SQL ---------------------------------------------------------------------------
# DuckDB statements over the raw tables that state what the exact jobs above
# return; the tests compare the Spark plans with them.

DOCTOR_KEYS_SQL = """
doctor_keys AS (
  SELECT DISTINCT CASE WHEN strpos(line, ',') = 0 THEN line
                       ELSE substr(line, 1, strpos(line, ',') - 1) END AS doctor_key
  FROM doctor_lines
),
id_dictionary AS (
  SELECT doctor_key, (row_number() OVER (ORDER BY doctor_key) - 1)::INT AS idx FROM doctor_keys
)"""

MATCHED_FEEDBACK_SQL = """
feedback_with_expert AS (
  SELECT f.line_no AS fb_line_no, o.line_no AS order_line_no, f.user_id, o.expert_id, f.grade
  FROM feedback_triples f JOIN order_expert_pairs o ON f.order_id = o.order_id
),
ratings AS (
  SELECT m.fb_line_no, m.order_line_no, u.idx AS "user", i.idx AS item,
         (8 - CAST(m.grade AS INT))::DOUBLE AS rating
  FROM feedback_with_expert m
  JOIN id_dictionary u ON m.user_id = u.doctor_key
  JOIN id_dictionary i ON m.expert_id = i.doctor_key
)"""

DISTINCT_DOCTOR_KEYS_SQL = f"WITH {DOCTOR_KEYS_SQL} SELECT doctor_key FROM doctor_keys"
DOCTOR_ID_DICTIONARY_SQL = f"WITH {DOCTOR_KEYS_SQL} SELECT doctor_key, idx FROM id_dictionary"
FEEDBACK_WITH_EXPERT_SQL = f"WITH {PARSED_EXPORTS_SQL}, {DOCTOR_KEYS_SQL}, {MATCHED_FEEDBACK_SQL} SELECT * FROM feedback_with_expert"
RATING_TRIPLES_SQL = f"WITH {PARSED_EXPORTS_SQL}, {DOCTOR_KEYS_SQL}, {MATCHED_FEEDBACK_SQL} SELECT * FROM ratings"

EXPERT_RATING_SUMMARY_SQL = f"""
WITH triples AS ({RATING_TRIPLES_SQL}), keys AS ({DOCTOR_ID_DICTIONARY_SQL})
SELECT doctor_key AS expert_id, count(*) AS ratings, avg(rating) AS mean_rating, count(DISTINCT "user") AS requesters
FROM triples JOIN keys ON item = idx GROUP BY doctor_key"""

FEEDBACK_RATING_TRACE_SQL = f"""WITH {PARSED_EXPORTS_SQL}, {DOCTOR_KEYS_SQL}, {MATCHED_FEEDBACK_SQL},
counts AS (SELECT fb_line_no, count(*) AS n FROM ratings GROUP BY fb_line_no),
keys AS (SELECT doctor_key FROM doctor_keys WHERE doctor_key IS NOT NULL)
SELECT l.line_no,
       CASE WHEN l.line_no NOT IN (SELECT line_no FROM feedback) THEN 'malformed'
            WHEN t.line_no IS NULL THEN 'filtered'
            WHEN t.order_id NOT IN (SELECT order_id FROM orders WHERE order_id IS NOT NULL) THEN 'order missing'
            WHEN t.order_id NOT IN (SELECT order_id FROM valid_orders WHERE order_id IS NOT NULL) THEN 'order invalid'
            WHEN t.order_id NOT IN (SELECT order_id FROM order_expert_pairs) THEN 'no expert'
            WHEN t.user_id NOT IN (SELECT doctor_key FROM keys) THEN 'author unknown'
            WHEN t.order_id NOT IN (SELECT order_id FROM order_expert_pairs WHERE expert_id IN (SELECT doctor_key FROM keys)) THEN 'expert unknown'
            ELSE 'rated' END AS outcome,
       coalesce(c.n, 0) AS ratings
FROM feedback_lines l LEFT JOIN feedback_triples t USING (line_no) LEFT JOIN counts c ON c.fb_line_no = l.line_no"""

# Rating lines: the first three '::' fields; integer ids of 32 bits and a
# finite decimal rating, anything else dropped.
PARSED_RATING_LINES_SQL = """
rating_fields AS (
  SELECT line_no, string_split(line, '::') AS f FROM rating_lines
),
rating_rows AS (
  SELECT line_no, TRY_CAST(f[1] AS INT) AS "user", TRY_CAST(f[2] AS INT) AS item,
         TRY_CAST(f[3] AS DOUBLE) AS rating
  FROM rating_fields
  WHERE len(f) >= 3
    AND regexp_full_match(f[1], '[+-]?[0-9]+')
    AND regexp_full_match(f[2], '[+-]?[0-9]+')
    AND regexp_full_match(f[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
),
rated AS (
  SELECT * FROM rating_rows
  WHERE "user" IS NOT NULL AND item IS NOT NULL AND rating IS NOT NULL AND isfinite(rating)
)"""

# Stand-in factors: the vector at row (id mod R) of the stored vectors sorted by word.
STAND_IN_FACTORS_SQL = """
vector_rows AS (
  SELECT row_number() OVER (ORDER BY word) - 1 AS r, vector::DOUBLE[] AS v FROM term_vectors
),
n_vectors AS (SELECT count(*) AS n FROM vector_rows),
users AS (SELECT DISTINCT "user" FROM rated),
items AS (SELECT DISTINCT item FROM rated),
user_factors AS (
  SELECT u."user", v.v FROM users u, n_vectors n
  JOIN vector_rows v ON v.r = ((u."user" % n.n) + n.n) % n.n
),
item_factors AS (
  SELECT i.item, v.v FROM items i, n_vectors n
  JOIN vector_rows v ON v.r = ((i.item % n.n) + n.n) % n.n
),
scores AS (
  SELECT u."user", i.item, list_dot_product(u.v, i.v) AS score FROM user_factors u, item_factors i
),
ranks AS (
  SELECT "user", (row_number() OVER (PARTITION BY "user" ORDER BY score DESC, item))::INT AS rank, item, score
  FROM scores
),
relevant AS (SELECT DISTINCT "user", item FROM rated),
relevant_sizes AS (SELECT "user", count(*) AS r FROM relevant GROUP BY "user"),
hits AS (
  SELECT k."user", k.rank,
         row_number() OVER (PARTITION BY k."user" ORDER BY k.rank) AS j
  FROM ranks k JOIN relevant USING ("user", item)
),
average_precision AS (
  SELECT u."user",
         CASE WHEN coalesce(s.r, 0) = 0 THEN 0.0
              ELSE coalesce((SELECT sum(j / rank) FROM hits h WHERE h."user" = u."user"), 0.0) / s.r END AS ap,
         CASE WHEN coalesce(s.r, 0) = 0 THEN 0.0
              ELSE coalesce((SELECT sum(j / rank) FROM hits h WHERE h."user" = u."user" AND rank <= 2000), 0.0)
                   / least(s.r, 2000) END AS ap_k
  FROM (SELECT DISTINCT "user" FROM ranks) u LEFT JOIN relevant_sizes s USING ("user")
)"""

RATING_TRIPLE_LINES_SQL = f"WITH {PARSED_RATING_LINES_SQL} SELECT * FROM rated"
USER_ITEMS_SQL = f"""WITH {PARSED_RATING_LINES_SQL}
SELECT "user", list(item ORDER BY item) AS items FROM rated GROUP BY "user" """
STAND_IN_SCORES_SQL = f'WITH {PARSED_RATING_LINES_SQL}, {STAND_IN_FACTORS_SQL} SELECT "user", item, score FROM scores'
STAND_IN_RANKS_SQL = f'WITH {PARSED_RATING_LINES_SQL}, {STAND_IN_FACTORS_SQL} SELECT "user", rank, item FROM ranks'
STAND_IN_TOP_3_SQL = f"""WITH {PARSED_RATING_LINES_SQL}, {STAND_IN_FACTORS_SQL}
SELECT "user", rank, item, score FROM ranks WHERE rank <= 3"""
STAND_IN_ACTUAL_VS_PREDICTED_SQL = f"""WITH {PARSED_RATING_LINES_SQL}, {STAND_IN_FACTORS_SQL}
SELECT r.line_no, r."user", r.item, r.rating AS actual, s.score AS predicted
FROM rated r JOIN scores s USING ("user", item)"""
STAND_IN_RATING_ERRORS_SQL = f"""WITH {PARSED_RATING_LINES_SQL}, {STAND_IN_FACTORS_SQL}
SELECT avg((r.rating - s.score) ^ 2) AS mse, sqrt(avg((r.rating - s.score) ^ 2)) AS rmse
FROM rated r JOIN scores s USING ("user", item)"""
STAND_IN_RANKED_VS_RELEVANT_SQL = f"""WITH {PARSED_RATING_LINES_SQL}, {STAND_IN_FACTORS_SQL}
SELECT k."user", k.ranked, r.relevant
FROM (SELECT "user", list(item ORDER BY rank) AS ranked FROM ranks GROUP BY "user") k
JOIN (SELECT "user", list(item ORDER BY item) AS relevant FROM relevant GROUP BY "user") r USING ("user")"""
STAND_IN_MAP_SQL = f"WITH {PARSED_RATING_LINES_SQL}, {STAND_IN_FACTORS_SQL} SELECT avg(ap) AS map FROM average_precision"
STAND_IN_MAP_AT_2000_SQL = f"""WITH {PARSED_RATING_LINES_SQL}, {STAND_IN_FACTORS_SQL}
SELECT 2000::INT AS k, avg(ap_k) AS map_at_k FROM average_precision"""
