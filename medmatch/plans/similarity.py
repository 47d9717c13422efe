"""Similarity jobs over TF-IDF weights of orders, profiles and raw texts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medmatch.functions.ranking import tie_rounded
from medmatch.operators import records, similarity, text, tfidf
from medmatch.plans import inputs
from medmatch.plans.exports import PARSED_EXPORTS_SQL
from medmatch.plans.text import RESOLVED_LEXICON_SQL, SEGMENTED_DOCS_SQL
from medmatch.session import new_run_dir
from medmatch.sources.tables import stage, write_table


class TfidfIndex:
    """Token lists of a corpus with their document count, idf and weights."""

    def __init__(self, token_lists: DataFrame, doc_col: str = "line_no", hashed: bool = False):
        self.doc_col = doc_col
        self.feature = "bucket" if hashed else "term"
        lists = tfidf.hashed_features(token_lists) if hashed else token_lists
        self.lists = stage(lists, "index-tokens")
        self.n_docs = self.lists.count()
        self.idf = tfidf.fit_idf(self.lists, self.n_docs, doc_col, self.feature)
        tf = tfidf.term_frequencies(self.lists, doc_col, self.feature)
        self.weights = tfidf.tfidf_weights(tf, self.idf, doc_col, self.feature)

    def query(self, query_tokens: DataFrame) -> DataFrame:
        """Query weights of exploded tokens ``(feature)`` under this corpus's idf."""
        return similarity.query_weights(query_tokens, self.idf, self.n_docs, self.feature)


def _orders_index(spark: SparkSession, data_dir: str, hashed: bool = False) -> TfidfIndex:
    return TfidfIndex(inputs.order_token_lists(spark, data_dir), hashed=hashed)


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf.term_frequencies(inputs.order_token_lists(spark, data_dir))


def hashed_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf.hashed_term_frequencies(inputs.order_token_lists(spark, data_dir))


def fit_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    return _orders_index(spark, data_dir).idf


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return _orders_index(spark, data_dir).weights


def lookup_tokens(token_lists: DataFrame, order_id: str | None = None) -> DataFrame:
    """The row of ``order_id`` with the smallest line_no (default: the first row)."""
    rows = token_lists if order_id is None else token_lists.where(F.col("order_id") == F.lit(order_id))
    return rows.orderBy("line_no").limit(1)


def lookup_order_tokens(spark: SparkSession, data_dir: str, order_id: str | None = None) -> DataFrame:
    """The token list of one order id."""
    return lookup_tokens(inputs.order_token_lists(spark, data_dir), order_id)


def _query_features(query_row: DataFrame, feature: str) -> DataFrame:
    return query_row.select(F.explode("tokens").alias(feature))


def _order_scores(index: TfidfIndex, query_row: DataFrame) -> DataFrame:
    docs = index.lists.select("line_no", "order_id")
    return similarity.query_cosine(
        index.weights, docs, index.query(_query_features(query_row, index.feature)), "line_no", index.feature
    )


def query_cosine(spark: SparkSession, data_dir: str, order_id: str | None = None) -> DataFrame:
    """Cosine of a query order's tokens against every valid order."""
    index = _orders_index(spark, data_dir)
    return _order_scores(index, lookup_tokens(index.lists, order_id))


def similar_top_k(spark: SparkSession, data_dir: str, k: int = 4, order_id: str | None = None) -> DataFrame:
    """The k orders most similar to a query order, the query included."""
    ranked = similarity.rank_scores(query_cosine(spark, data_dir, order_id), k)
    return ranked.select("rank", "line_no", "order_id", "score")


def similar_orders(
    spark: SparkSession, data_dir: str, order_id: str | None = None, k: int = 4, out_dir: str | None = None
) -> DataFrame:
    """Whole job on hashed TF-IDF: weights and idf written, the k best orders returned."""
    out_dir = out_dir or new_run_dir(spark, "similar-orders")
    index = _orders_index(spark, data_dir, hashed=True)
    index.weights = write_table(index.weights, os.path.join(out_dir, "weights"))
    index.idf = write_table(index.idf, os.path.join(out_dir, "idf"))
    scores = _order_scores(index, lookup_tokens(index.lists, order_id))
    return similarity.rank_scores(scores, k).select("rank", "line_no", "order_id", "score")


def similar_to_text(spark: SparkSession, data_dir: str, raw_text: str | None = None, k: int = 4) -> DataFrame:
    """Rank valid orders against a free-text request (default: the first corpus text)."""
    index = _orders_index(spark, data_dir)
    texts = inputs.corpus_texts(spark, data_dir)
    if raw_text is None:
        request = texts.orderBy("text_id").limit(1).select(F.lit(0).cast("long").alias("text_id"), "text")
    else:
        request = spark.createDataFrame([(0, raw_text)], "text_id long, text string")
    tokens = text.filtered_token_lists(
        request, inputs.lexicon(spark, data_dir), inputs.stopwords(spark, data_dir), ["text_id"]
    )
    scores = _order_scores(index, tokens)
    return similarity.rank_scores(scores, k).select("rank", "line_no", "order_id", "score")


def experts_of_similar_orders(
    spark: SparkSession, data_dir: str, order_id: str | None = None, k: int = 5
) -> DataFrame:
    """Experts of the orders most similar to a query order, each by its best order's score."""
    index = _orders_index(spark, data_dir)
    query_row = lookup_tokens(index.lists, order_id)
    own = query_row.select(F.col("line_no").alias("_own"))
    scores = _order_scores(index, query_row).where(F.col("score").isNotNull())
    scores = scores.join(F.broadcast(own), F.col("line_no") == F.col("_own"), "left_anti")
    pairs = records.order_expert_pairs(inputs.valid_orders(spark, data_dir)).where(F.col("expert_id") != "")
    per_expert = scores.join(pairs.select("line_no", "expert_id"), "line_no").groupBy("expert_id").agg(
        F.max("score").alias("score")
    )
    order = [tie_rounded(F.col("score")).desc(), F.col("expert_id").asc()]
    ranked = per_expert.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "expert_id", "score")


def all_pairs_cosine(spark: SparkSession, data_dir: str, min_score: float = 0.5) -> DataFrame:
    """Every pair of valid orders with TF-IDF cosine at least ``min_score``."""
    return similarity.all_pairs_cosine(_orders_index(spark, data_dir).weights, min_score)


def approx_all_pairs_cosine(spark: SparkSession, data_dir: str, min_score: float = 0.8) -> DataFrame:
    """Near-duplicate order pairs; prefix filtering is exact, so no pair is missed."""
    return similarity.all_pairs_cosine(_orders_index(spark, data_dir).weights, min_score)


def similar_orders_for_all(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """For every valid order, its k most similar other orders."""
    weights = _orders_index(spark, data_dir).weights
    best = similarity.top_k_cosine(weights, weights, k, exclude_self=True)
    return best.select(
        F.col("q").alias("query_line_no"), "rank", F.col("d").alias("line_no"), "score"
    )


def similar_orders_above_threshold(spark: SparkSession, data_dir: str, k: int = 4, min_score: float = 0.2) -> DataFrame:
    """For every valid order, its k most similar other orders among those with a cosine of at least ``min_score``.

    Every order may have very many such others, so no more than k of them leave the place where they are compared.
    """
    if min_score <= 0:
        raise ValueError("similar_orders_above_threshold needs a positive min_score")
    weights = _orders_index(spark, data_dir).weights
    best = similarity.top_k_cosine(weights, weights, k, exclude_self=True, min_score=min_score)
    return best.select(F.col("q").alias("query_line_no"), "rank", F.col("d").alias("line_no"), "score")


def order_profile_similarity(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each valid order's k most similar expert profiles; idf over both sets together."""
    orders = inputs.order_token_lists(spark, data_dir).select(F.lit(0).alias("_set"), "line_no", "tokens")
    profiles = inputs.profile_token_lists(spark, data_dir)
    both = orders.unionByName(profiles.select(F.lit(1).alias("_set"), "line_no", "tokens"))
    both = stage(both, "order-profile-tokens").withColumn("_doc", F.struct("_set", "line_no"))
    n_docs = both.count()
    idf = tfidf.fit_idf(both, n_docs, "_doc")
    weights = tfidf.tfidf_weights(tfidf.term_frequencies(both, "_doc"), idf, "_doc")
    weights = weights.select(F.col("_doc._set").alias("_set"), F.col("_doc.line_no").alias("line_no"), "term", "weight")
    order_w = weights.where(F.col("_set") == 0).drop("_set")
    profile_w = weights.where(F.col("_set") == 1).drop("_set")
    best = similarity.top_k_cosine(order_w, profile_w, k)
    names = profiles.select(F.col("line_no").alias("d"), "doctor_id")
    return best.join(names, "d").select(
        F.col("q").alias("order_line_no"), "rank", F.col("d").alias("profile_line_no"), "doctor_id", "score"
    )


def top_keywords(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k highest-weighted TF-IDF terms of every raw corpus text."""
    index = TfidfIndex(inputs.corpus_token_lists(spark, data_dir), doc_col="text_id")
    return tfidf.top_weighted_terms(index.weights, "text_id", k)


def profile_keywords(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k highest-weighted TF-IDF terms of each active expert profile."""
    lists = inputs.profile_token_lists(spark, data_dir)
    index = TfidfIndex(lists, doc_col="line_no")
    best = tfidf.top_weighted_terms(index.weights, "line_no", k)
    return best.join(index.lists.select("line_no", "doctor_id"), "line_no").select(
        "line_no", "doctor_id", "rank", "term", "weight"
    )


# --- Reference SQL ---------------------------------------------------------------------------
# DuckDB statements that state what the exact-term similarity jobs return.
# Documents are the valid order rows; a free-text request joins them as
# document -1 so that it is segmented by the same statement.

ORDER_DOCS_SQL = """
docs AS (SELECT line_no AS doc, concat_ws(' ', purpose, diagnosis, direction) AS text FROM valid_orders)"""

ORDER_AND_REQUEST_DOCS_SQL = """
docs AS (
  SELECT line_no AS doc, concat_ws(' ', purpose, diagnosis, direction) AS text FROM valid_orders
  UNION ALL
  SELECT -1, text FROM (SELECT text FROM corpus_texts ORDER BY text_id LIMIT 1)
)"""

ORDER_INDEX_SQL = """
order_tokens AS (
  SELECT o.line_no, o.order_id, t.tokens FROM valid_orders o JOIN token_lists t ON t.doc = o.line_no
),
n_docs AS (SELECT count(*) AS n FROM order_tokens),
tf AS (
  SELECT line_no, term, count(*) AS tf
  FROM (SELECT line_no, unnest(tokens) AS term FROM order_tokens) GROUP BY line_no, term
),
idf AS (
  SELECT t.term, count(*) AS df, ln((n.n + 1.0) / (count(*) + 1.0)) AS idf, n.n AS n_docs
  FROM tf t CROSS JOIN n_docs n GROUP BY t.term, n.n
),
weights AS (SELECT tf.line_no, tf.term, tf.tf * idf.idf AS weight FROM tf JOIN idf USING (term)),
norms AS (SELECT line_no, sqrt(sum(weight * weight)) AS norm FROM weights GROUP BY line_no)"""

FIRST_ORDER_QUERY_SQL = "query AS (SELECT tokens FROM order_tokens ORDER BY line_no LIMIT 1)"
REQUEST_QUERY_SQL = "query AS (SELECT tokens FROM token_lists WHERE doc = -1)"

QUERY_SCORES_SQL = """
query_tf AS (SELECT term, count(*) AS qtf FROM (SELECT unnest(tokens) AS term FROM query) GROUP BY term),
query_weights AS (
  SELECT q.term, q.qtf * coalesce(i.idf, ln(n.n + 1.0)) AS qw
  FROM query_tf q CROSS JOIN n_docs n LEFT JOIN idf i USING (term)
),
query_norm AS (SELECT sqrt(coalesce(sum(qw * qw), 0.0)) AS qn FROM query_weights),
dots AS (
  SELECT w.line_no, sum(w.weight * q.qw) AS dot FROM weights w JOIN query_weights q USING (term) GROUP BY w.line_no
),
scores AS (
  SELECT o.line_no, o.order_id,
         CASE WHEN coalesce(m.norm, 0) > 0 AND qn.qn > 0 THEN coalesce(d.dot, 0.0) / (m.norm * qn.qn) END AS score
  FROM order_tokens o CROSS JOIN query_norm qn
  LEFT JOIN norms m USING (line_no) LEFT JOIN dots d USING (line_no)
),
ranked_scores AS (
  SELECT (row_number() OVER (ORDER BY round(score, 12) DESC NULLS LAST, line_no))::INT AS rank,
         line_no, order_id, score
  FROM scores
)"""

_ORDER_PREFIX = f"WITH RECURSIVE {PARSED_EXPORTS_SQL}, {RESOLVED_LEXICON_SQL}, {ORDER_DOCS_SQL}, {SEGMENTED_DOCS_SQL}, {ORDER_INDEX_SQL}"

ORDER_TERM_FREQUENCIES_SQL = f"{_ORDER_PREFIX} SELECT line_no, term, tf FROM tf"
ORDER_IDF_SQL = f"{_ORDER_PREFIX} SELECT term, df, idf, n_docs FROM idf"
ORDER_TFIDF_WEIGHTS_SQL = f"{_ORDER_PREFIX} SELECT line_no, term, weight FROM weights"
FIRST_ORDER_TOKENS_SQL = f"{_ORDER_PREFIX} SELECT line_no, order_id, tokens FROM order_tokens ORDER BY line_no LIMIT 1"
FIRST_ORDER_COSINES_SQL = f"{_ORDER_PREFIX}, {FIRST_ORDER_QUERY_SQL}, {QUERY_SCORES_SQL} SELECT line_no, order_id, score FROM scores"
FIRST_ORDER_TOP_4_SQL = f"""{_ORDER_PREFIX}, {FIRST_ORDER_QUERY_SQL}, {QUERY_SCORES_SQL}
SELECT rank, line_no, order_id, score FROM ranked_scores WHERE rank <= 4"""
REQUEST_TOP_4_SQL = f"""WITH RECURSIVE {PARSED_EXPORTS_SQL}, {RESOLVED_LEXICON_SQL}, {ORDER_AND_REQUEST_DOCS_SQL},
{SEGMENTED_DOCS_SQL}, {ORDER_INDEX_SQL}, {REQUEST_QUERY_SQL}, {QUERY_SCORES_SQL}
SELECT rank, line_no, order_id, score FROM ranked_scores WHERE rank <= 4"""
FIRST_ORDER_EXPERTS_SQL = f"""{_ORDER_PREFIX}, {FIRST_ORDER_QUERY_SQL}, {QUERY_SCORES_SQL},
own AS (SELECT line_no FROM order_tokens ORDER BY line_no LIMIT 1),
per_expert AS (
  SELECT p.expert_id, max(s.score) AS score
  FROM scores s JOIN order_expert_pairs p USING (line_no)
  WHERE s.score IS NOT NULL AND p.expert_id <> '' AND s.line_no NOT IN (SELECT line_no FROM own)
  GROUP BY p.expert_id
)
SELECT rank, expert_id, score FROM (
  SELECT (row_number() OVER (ORDER BY round(score, 12) DESC, expert_id))::INT AS rank, expert_id, score
  FROM per_expert
) WHERE rank <= 5"""

ORDER_PAIRS_SQL = """
pair_dots AS (
  SELECT a.line_no AS q, b.line_no AS d, sum(a.weight * b.weight) AS dot
  FROM weights a JOIN weights b ON a.term = b.term AND a.line_no <> b.line_no
  GROUP BY a.line_no, b.line_no
),
nonzero AS (SELECT line_no, norm FROM norms WHERE norm > 0)"""

ORDER_PAIRS_AT_LEAST_HALF_SQL = f"""{_ORDER_PREFIX}, {ORDER_PAIRS_SQL}
SELECT q AS line_no1, d AS line_no2, score FROM (
  SELECT p.q, p.d, p.dot / (a.norm * b.norm) AS score
  FROM pair_dots p JOIN nonzero a ON a.line_no = p.q JOIN nonzero b ON b.line_no = p.d
  WHERE p.q < p.d
) WHERE score >= 0.5"""

ORDER_TOP_4_NEIGHBOURS_SQL = f"""{_ORDER_PREFIX}, {ORDER_PAIRS_SQL},
candidates AS (
  SELECT a.line_no AS q, b.line_no AS d, coalesce(p.dot, 0.0) / (a.norm * b.norm) AS score
  FROM nonzero a JOIN nonzero b ON a.line_no <> b.line_no
  LEFT JOIN pair_dots p ON p.q = a.line_no AND p.d = b.line_no
)
SELECT q AS query_line_no, rank, d AS line_no, score FROM (
  SELECT q, d, score, (row_number() OVER (PARTITION BY q ORDER BY round(score, 12) DESC, d))::INT AS rank
  FROM candidates
) WHERE rank <= 4"""

CLOSE_ORDER_NEIGHBOURS_SQL = f"SELECT * FROM ({ORDER_TOP_4_NEIGHBOURS_SQL}) WHERE score >= 0.2"

ORDER_PROFILE_TOP_3_SQL = f"""WITH RECURSIVE {PARSED_EXPORTS_SQL}, {RESOLVED_LEXICON_SQL},
order_docs AS (SELECT line_no, concat_ws(' ', purpose, diagnosis, direction) AS text FROM valid_orders),
profile_docs AS (
  SELECT line_no, concat_ws(' ', specialty, department, std_department, bio, sub_direction, diseases) AS text
  FROM expert_profiles
),
docs AS (
  SELECT 2 * line_no AS doc, text FROM order_docs UNION ALL SELECT 2 * line_no + 1, text FROM profile_docs
),
{SEGMENTED_DOCS_SQL},
n_docs AS (SELECT count(*) AS n FROM token_lists),
tf AS (SELECT doc, term, count(*) AS tf FROM (SELECT doc, unnest(tokens) AS term FROM token_lists) GROUP BY doc, term),
idf AS (SELECT t.term, ln((n.n + 1.0) / (count(*) + 1.0)) AS idf FROM tf t CROSS JOIN n_docs n GROUP BY t.term, n.n),
weights AS (SELECT tf.doc, tf.term, tf.tf * idf.idf AS weight FROM tf JOIN idf USING (term)),
norms AS (SELECT doc, sqrt(sum(weight * weight)) AS norm FROM weights GROUP BY doc HAVING sqrt(sum(weight * weight)) > 0),
pair_dots AS (
  SELECT a.doc AS o, b.doc AS p, sum(a.weight * b.weight) AS dot
  FROM weights a JOIN weights b ON a.term = b.term AND a.doc % 2 = 0 AND b.doc % 2 = 1
  GROUP BY a.doc, b.doc
),
candidates AS (
  SELECT a.doc AS o, b.doc AS p, coalesce(x.dot, 0.0) / (a.norm * b.norm) AS score
  FROM norms a JOIN norms b ON a.doc % 2 = 0 AND b.doc % 2 = 1
  LEFT JOIN pair_dots x ON x.o = a.doc AND x.p = b.doc
),
ranked AS (
  SELECT o // 2 AS order_line_no, p // 2 AS profile_line_no, score,
         (row_number() OVER (PARTITION BY o ORDER BY round(score, 12) DESC, p))::INT AS rank
  FROM candidates
)
SELECT r.order_line_no, r.rank, r.profile_line_no, e.doctor_id, r.score
FROM ranked r JOIN expert_profiles e ON e.line_no = r.profile_line_no
WHERE r.rank <= 3"""

_KEYWORDS_SQL = """
n_docs AS (SELECT count(*) AS n FROM token_lists),
tf AS (SELECT doc, term, count(*) AS tf FROM (SELECT doc, unnest(tokens) AS term FROM token_lists) GROUP BY doc, term),
idf AS (SELECT t.term, ln((n.n + 1.0) / (count(*) + 1.0)) AS idf FROM tf t CROSS JOIN n_docs n GROUP BY t.term, n.n),
keywords AS (
  SELECT doc, term, weight, (row_number() OVER (PARTITION BY doc ORDER BY weight DESC, term))::INT AS rank
  FROM (SELECT tf.doc, tf.term, tf.tf * idf.idf AS weight FROM tf JOIN idf USING (term)) WHERE weight > 0
)"""

CORPUS_KEYWORDS_SQL = f"""WITH RECURSIVE {RESOLVED_LEXICON_SQL},
docs AS (SELECT text_id AS doc, text FROM corpus_texts),
{SEGMENTED_DOCS_SQL}, {_KEYWORDS_SQL}
SELECT doc AS text_id, rank, term, weight FROM keywords WHERE rank <= 5"""

PROFILE_KEYWORDS_SQL = f"""WITH RECURSIVE {PARSED_EXPORTS_SQL}, {RESOLVED_LEXICON_SQL},
docs AS (
  SELECT line_no AS doc, concat_ws(' ', specialty, department, std_department, bio, sub_direction, diseases) AS text
  FROM expert_profiles
),
{SEGMENTED_DOCS_SQL}, {_KEYWORDS_SQL}
SELECT k.doc AS line_no, e.doctor_id, k.rank, k.term, k.weight
FROM keywords k JOIN expert_profiles e ON e.line_no = k.doc WHERE k.rank <= 5"""
