"""Whole jobs whose results are learned or approximate, checked by their laws."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from medmatch.functions.columns import dot
from medmatch.plans import exports, ratings, similarity, text
from medmatch.streaming import jobs as streaming


def test_als_fits_better_than_the_mean(spark, small_dir, out_dir):
    factors = ratings.train_als(spark, small_dir, out_dir=out_dir)
    rated = spark.read.parquet(os.path.join(out_dir, "ratings"))
    users = {r.id: r.features for r in factors.where("kind = 'user'").collect()}
    items = {r.id: r.features for r in factors.where("kind = 'item'").collect()}
    rows = rated.collect()
    assert {r.user for r in rows} == set(users) and {r.item for r in rows} == set(items)
    assert all(len(v) == 100 and all(math.isfinite(x) for x in v) for v in [*users.values(), *items.values()])
    mean = sum(r.rating for r in rows) / len(rows)
    variance = sum((r.rating - mean) ** 2 for r in rows) / len(rows)
    mse = sum((r.rating - sum(a * b for a, b in zip(users[r.user], items[r.item]))) ** 2 for r in rows) / len(rows)
    assert mse < variance


def test_recommendations_agree_with_written_factors(spark, small_dir, out_dir):
    best = ratings.recommend_experts(spark, small_dir, out_dir=out_dir).orderBy("rank").collect()
    factors = spark.read.parquet(os.path.join(out_dir, "factors"))
    dictionary = {r.idx: r.doctor_key for r in spark.read.parquet(os.path.join(out_dir, "id_dictionary")).collect()}
    rated = spark.read.parquet(os.path.join(out_dir, "ratings"))
    top_user = rated.groupBy("user").count().orderBy(F.desc("count"), "user").first().user
    u = factors.where(f"kind = 'user' AND id = {top_user}").first().features
    scores = sorted(
        ((-sum(a * b for a, b in zip(u, r.features)), r.id) for r in factors.where("kind = 'item'").collect())
    )[:3]
    assert [r.item for r in best] == [i for _, i in scores]
    assert [r.expert_id for r in best] == [dictionary[i] for _, i in scores]
    assert [r.score for r in best] == pytest.approx([-s for s, _ in scores], rel=1e-5)


def test_unrated_recommendations_are_the_best_of_the_others(spark, small_dir, out_dir):
    best = ratings.recommend_unrated_experts(spark, small_dir, out_dir=out_dir).collect()
    names = {r.idx: r.doctor_key for r in spark.read.parquet(os.path.join(out_dir, "id_dictionary")).collect()}
    rated = {(r.user, r.item) for r in spark.read.parquet(os.path.join(out_dir, "ratings")).collect()}
    factors = spark.read.parquet(os.path.join(out_dir, "factors")).collect()
    items = [(r.id, r.features) for r in factors if r.kind == "item"]
    expected = {}
    for r in factors:
        if r.kind == "user":
            scores = [(-round(sum(a * b for a, b in zip(r.features, v)), 12), i) for i, v in items if (r.id, i) not in rated]
            expected |= {(names[r.id], n): names[i] for n, (_, i) in enumerate(sorted(scores)[:3], 1)}
    assert {(r.requester_id, r.rank): r.expert_id for r in best} == expected


def test_rating_error_and_ranking_jobs(spark, small_dir):
    err = ratings.als_rating_errors_job(spark, small_dir).first()
    assert err.rmse == pytest.approx(math.sqrt(err.mse))
    metrics = ratings.als_ranking_metrics_job(spark, small_dir).first()
    assert 0.0 <= metrics.map <= 1.0 and 0.0 <= metrics.map_at_2000 <= 1.0


def test_holdout_errors_follow_from_the_written_tables(spark, small_dir, out_dir):
    found = {r["rank"]: r for r in ratings.holdout_rating_errors(spark, small_dir, ranks=(2, 5, 2), out_dir=out_dir).collect()}
    rated = spark.read.parquet(os.path.join(out_dir, "ratings")).collect()
    train, test = ([r for r in rated if r.held_out == side] for side in (False, True))
    assert not {(r.user, r.item) for r in train} & {(r.user, r.item) for r in test}
    assert 0.15 < len({(r.user, r.item) for r in test}) / len({(r.user, r.item) for r in rated}) < 0.25
    users, items = {r.user for r in train}, {r.item for r in train}
    scored = sorted(r.line_no for r in test if r.user in users and r.item in items)
    mean = sum(r.rating for r in train) / len(train)
    rmse = lambda rows, value: math.sqrt(sum((r.actual - value(r)) ** 2 for r in rows) / len(rows))
    assert set(found) == {2, 5}
    for rank, row in found.items():
        predicted = spark.read.parquet(os.path.join(out_dir, f"predictions_{rank}")).collect()
        sides = [[r for r in predicted if r.held_out == side] for side in (False, True)]
        assert [sorted(r.line_no for r in side) for side in sides] == [sorted(r.line_no for r in train), scored]
        assert (row.train_rows, row.test_rows, row.scored_rows) == (len(train), len(test), len(scored))
        want = (rmse(sides[0], lambda r: r.predicted), rmse(sides[1], lambda r: r.predicted), rmse(sides[1], lambda r: mean))
        assert (row.train_rmse, row.test_rmse, row.baseline_rmse) == pytest.approx(want)
        assert row.train_rmse < row.baseline_rmse


def test_holdout_errors_of_no_ratings(spark, out_dir):
    spark.createDataFrame([(0, "a::b::c")], "line_no long, line string").write.parquet(os.path.join(out_dir, "rating_lines.parquet"))
    rows = ratings.holdout_rating_errors(spark, out_dir, out_dir=os.path.join(out_dir, "run")).orderBy("rank").collect()
    assert [tuple(r) for r in rows] == [(50, 0, 0, 0, None, None, None), (100, 0, 0, 0, None, None, None)]


def test_predictions_and_recommendations_follow_from_the_written_factors(spark, small_dir, out_dir):
    predicted = ratings.predict_ratings(spark, small_dir, out_dir=out_dir).collect()
    factors = spark.read.parquet(os.path.join(out_dir, "factors")).collect()
    users, items = ({r.id: r.features for r in factors if r.kind == kind} for kind in ("user", "item"))
    rated = {(r.user, r.item) for r in spark.read.parquet(os.path.join(out_dir, "ratings")).collect()}
    assert sorted((r.user, r.item) for r in predicted) == sorted(rated)
    score = lambda u, i: sum(a * b for a, b in zip(users[u], items[i]))
    assert all(r.prediction == pytest.approx(score(r.user, r.item), abs=1e-9) for r in predicted)
    best = ratings.recommend_experts_all_users(spark, small_dir, out_dir=os.path.join(out_dir, "all")).collect()
    factors = spark.read.parquet(os.path.join(out_dir, "all", "factors")).collect()
    names = {r.idx: r.doctor_key for r in spark.read.parquet(os.path.join(out_dir, "all", "id_dictionary")).collect()}
    users, items = ({r.id: r.features for r in factors if r.kind == kind} for kind in ("user", "item"))
    expected = {}
    for u in users:
        expected |= {(names[u], n): names[i] for n, (_, i) in enumerate(sorted((-round(score(u, i), 12), i) for i in items)[:3], 1)}
    assert {(r.requester_id, r["rank"]): r.expert_id for r in best} == expected


def test_approx_pairs_have_full_precision_and_recall(spark, odd_dir):
    exact = {(r.line_no1, r.line_no2): r.score for r in similarity.all_pairs_cosine(spark, odd_dir, 0.8).collect()}
    approx = similarity.approx_all_pairs_cosine(spark, odd_dir).collect()
    got = {(r.line_no1, r.line_no2): r.score for r in approx}
    assert len(got) == len(approx)
    assert set(got) <= set(exact)
    assert len(got) >= 0.95 * len(exact)
    assert all(abs(got[p] - exact[p]) < 1e-9 for p in got)


def test_approx_distinct_terms_within_three_percent(spark, small_dir):
    from medmatch.plans import inputs

    est = {r.corpus: r.distinct_terms for r in text.approx_distinct_terms(spark, small_dir).collect()}
    orders = inputs.order_token_lists(spark, small_dir).select(F.explode("tokens")).distinct().count()
    texts = inputs.corpus_token_lists(spark, small_dir).select(F.explode("tokens")).distinct().count()
    assert abs(est["orders"] - orders) <= 0.03 * orders
    assert abs(est["texts"] - texts) <= 0.03 * texts


def test_hashed_similarity_matches_brute_force(spark, small_dir):
    from medmatch.functions.columns import term_bucket
    from medmatch.plans import inputs

    lists = inputs.order_token_lists(spark, small_dir)
    hashed = lists.select("line_no", F.transform("tokens", lambda t: term_bucket(t)).alias("b")).collect()
    tf = similarity.hashed_term_frequencies(spark, small_dir).groupBy("line_no").agg(F.sum("tf").alias("n"))
    lengths = {r.line_no: len(r.b) for r in hashed}
    assert {r.line_no: r.n for r in tf.collect()} == {k: v for k, v in lengths.items() if v}
    n = len(hashed)
    df = {}
    for r in hashed:
        for b in set(r.b):
            df[b] = df.get(b, 0) + 1
    idf = {b: math.log((n + 1) / (d + 1)) for b, d in df.items()}

    def vec(buckets):
        v = {}
        for b in buckets:
            v[b] = v.get(b, 0.0) + idf[b]
        return v

    first = min(hashed, key=lambda r: r.line_no)
    q = vec(first.b)
    qn = math.sqrt(sum(x * x for x in q.values()))
    scored = []
    for r in hashed:
        d = vec(r.b)
        dn = math.sqrt(sum(x * x for x in d.values()))
        s = None if dn == 0 or qn == 0 else sum(x * d.get(k, 0.0) for k, x in q.items()) / (qn * dn)
        scored.append((s is None, -(round(s, 12) if s is not None else 0), r.line_no, s))
    expected = [(t[2], t[3]) for t in sorted(scored)[:4]]
    got = [(r.line_no, r.score) for r in similarity.similar_orders(spark, small_dir).orderBy("rank").collect()]
    assert [g[0] for g in got] == [e[0] for e in expected]
    assert [g[1] for g in got] == pytest.approx([e[1] for e in expected], abs=1e-9)


def _split_source(spark, data_dir, table, folder, parts):
    """Write a line table as several Parquet files, as they would arrive."""
    df = spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))
    key = "text_id" if "text_id" in df.columns else "line_no"
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}")
        df.where(F.pmod(F.col(key), F.lit(parts)) == i).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(paths, inbox, upto):
    for i, path in enumerate(paths[:upto]):
        for name in os.listdir(path):
            target = os.path.join(inbox, f"batch{i}-{name}")
            if name.endswith(".parquet") and not os.path.exists(target):
                os.link(os.path.join(path, name), target)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize(
    "job,table,batch_job,cols",
    [
        (streaming.stream_clean_orders, "consult_order_lines", exports.valid_orders, ["line_no", "order_id", "expert_id"]),
        (streaming.stream_ratings, "feedback_lines", ratings.build_ratings, ["fb_line_no", "order_line_no", "user", "item"]),
        (streaming.stream_segment_corpus, "corpus_texts", text.segment_corpus_to_file, ["text_id", "line"]),
        (streaming.stream_similar_orders, "consult_order_lines", similarity.similar_orders_for_all,
         ["query_line_no", "rank", "line_no"]),
    ],
)
def test_stream_restart_neither_loses_nor_repeats(spark, small_dir, out_dir, job, table, batch_job, cols):
    staging = os.path.join(out_dir, "staging")
    inbox = os.path.join(out_dir, "inbox")
    os.makedirs(inbox)
    paths = _split_source(spark, small_dir, table, staging, 3)
    _arrive(paths, inbox, 1)
    job(spark, small_dir, out_dir=os.path.join(out_dir, "job"), source=inbox)
    _arrive(paths, inbox, 3)
    final = job(spark, small_dir, out_dir=os.path.join(out_dir, "job"), source=inbox)
    assert _rows(final, cols) == _rows(batch_job(spark, small_dir), cols)


def test_small_new_files_are_taken_together(spark, small_dir, out_dir):
    inbox = os.path.join(out_dir, "inbox")
    os.makedirs(inbox)
    _arrive(_split_source(spark, small_dir, "feedback_lines", os.path.join(out_dir, "staging"), 3), inbox, 3)
    streaming.stream_ratings(spark, small_dir, out_dir=os.path.join(out_dir, "job"), source=inbox)
    batches = os.listdir(os.path.join(out_dir, "job", "checkpoint", "commits"))
    assert [b for b in batches if b.isdigit()] == ["0"]


def test_resumed_stream_keeps_the_ids_of_known_doctors(spark, tmp_path):
    path = str(tmp_path / "dictionary")
    for keys, expected in ((["b", "d"], {"b": 0, "d": 1}), (["a", "b", "c", "d"], {"b": 0, "d": 1, "a": 2, "c": 3})):
        table = streaming.extend_dictionary(spark.createDataFrame([(k,) for k in keys], "doctor_key string"), path)
        assert {r.doctor_key: r.idx for r in table.collect()} == expected


def test_index_is_extended_and_not_built_again(spark, tmp_path):
    """Each call may only tokenise the orders that the index lacks."""
    seen = []

    def token_lists(docs):
        seen.append(sorted(r.line_no for r in docs.collect()))
        return docs.select("line_no", F.filter(F.split("text", " "), lambda t: t != "").alias("tokens"))

    texts = ["a b b", "b c", "", "c d a"]
    docs = [spark.createDataFrame(list(enumerate(texts[:n])), "line_no long, text string") for n in (2, 2, 4)]
    stored = set()
    for i, table in enumerate(docs):
        idf, weights, n_docs = streaming.extend_index(table, token_lists, str(tmp_path / "index"))
        own = [t.split() for t in texts[: table.count()]]
        df = {t: sum(t in tokens for tokens in own) for tokens in own for t in tokens}
        want = {(n, t): tokens.count(t) * math.log((len(own) + 1) / (df[t] + 1)) for n, tokens in enumerate(own) for t in tokens}
        assert n_docs == len(own) and {r.term: r.df for r in idf.collect()} == df
        assert {(r.line_no, r.term): pytest.approx(r.weight) for r in weights.collect()} == want
        files = {str(f) for f in tmp_path.rglob("*.parquet")}
        assert stored <= files and (files == stored) == (i == 1)
        stored = files
    assert seen == [[0, 1], [2, 3]]
