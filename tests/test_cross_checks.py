"""Our expressions against Spark ML's own implementations, and properties of the plans."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import RankingEvaluator
from pyspark.ml.feature import IDF, CountVectorizer
from pyspark.sql import functions as F

from medmatch.functions.ranking import dense_index
from medmatch.functions.columns import WHITESPACE_CLASS
from medmatch.operators import collaborative
from medmatch.plans import inputs, ratings, similarity, text


def test_idf_matches_spark_ml(spark, small_dir):
    lists = inputs.order_token_lists(spark, small_dir)
    counts = CountVectorizer(inputCol="tokens", outputCol="tf", minDF=1.0, vocabSize=1 << 20).fit(lists)
    ml_idf = IDF(inputCol="tf", outputCol="w").fit(counts.transform(lists)).idf.toArray()
    expected = dict(zip(counts.vocabulary, ml_idf))
    ours = {r.term: r.idf for r in similarity.fit_idf(spark, small_dir).collect()}
    assert set(ours) == set(expected)
    assert all(ours[t] == pytest.approx(expected[t], abs=1e-12) for t in ours)


def test_ranking_metrics_match_spark_evaluator(spark, small_dir):
    pairs = ratings.ranked_vs_relevant(spark, small_dir).select(
        F.col("ranked").cast("array<double>").alias("ranked"), F.col("relevant").cast("array<double>").alias("relevant")
    )
    evaluator = RankingEvaluator(predictionCol="ranked", labelCol="relevant")
    ml_map = evaluator.setMetricName("meanAveragePrecision").evaluate(pairs)
    ml_map_k = evaluator.setMetricName("meanAveragePrecisionAtK").setK(2000).evaluate(pairs)
    assert ratings.mean_average_precision(spark, small_dir).first().map == pytest.approx(ml_map, abs=1e-12)
    assert ratings.map_at_k(spark, small_dir).first().map_at_k == pytest.approx(ml_map_k, abs=1e-12)


def test_factor_predictions_match_als_transform(spark, small_dir):
    rated = inputs.rating_triples(spark, small_dir)
    model = collaborative.train_als(rated, rank=8, max_iter=3)
    pairs = rated.select("user", "item").distinct()
    ours = {(r.user, r.item): r.prediction for r in collaborative.predict_pairs(pairs, collaborative.factor_table(model)).collect()}
    theirs = {(r.user, r.item): r.prediction for r in model.transform(pairs).collect()}
    assert set(ours) == set(theirs)
    assert all(ours[p] == pytest.approx(theirs[p], rel=1e-5, abs=1e-5) for p in ours)


def test_dense_index_does_not_depend_on_partitioning(spark, small_dir):
    keys = ratings.distinct_doctor_ids(spark, small_dir)
    one = {r.doctor_key: r.idx for r in dense_index(keys.repartition(1), "doctor_key", "idx", 1).collect()}
    many = {r.doctor_key: r.idx for r in dense_index(keys.repartition(7), "doctor_key", "idx", 5).collect()}
    assert one == many and sorted(one.values()) == list(range(len(one)))


def test_segments_concatenate_back_to_text(spark, small_dir):
    seg = text.segment_with_lexicon(spark, small_dir)
    joined = seg.groupBy("text_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "term"))), lambda x: x["term"]), "")
        .alias("joined")
    )
    texts = inputs.corpus_texts(spark, small_dir).select(
        "text_id", F.regexp_replace("text", WHITESPACE_CLASS, "").alias("bare")
    )
    both = texts.join(joined, "text_id", "left").select("bare", F.coalesce("joined", F.lit("")).alias("joined"))
    assert both.where(F.col("bare") != F.col("joined")).count() == 0


def test_all_pairs_scores_are_symmetric_and_bounded(spark, small_dir):
    pairs = similarity.all_pairs_cosine(spark, small_dir, 0.3).collect()
    assert all(r.line_no1 < r.line_no2 and 0.3 - 1e-9 <= r.score <= 1 for r in pairs)
