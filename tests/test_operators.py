"""Operators on small hand-built rows, including the awkward cases."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from medmatch.functions.columns import term_bucket
from medmatch.operators import  rating_trace, records, similarity, text, tfidf, word_vectors
from medmatch.sources import corpus, exports


def lines(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "line_no long, line string")


def test_field_count_follows_java_split(spark):
    df = lines(spark, ["", "a", "a,b", "a,b,,", ",,,", ",a", "a,,b", "x\r"])
    got = [r.n for r in df.select(exports.field_count("line").alias("n")).orderBy("line_no").collect()]
    assert got == [1, 1, 2, 2, 0, 2, 3, 1]


def test_export_keeps_verbatim_values_and_null_text(spark):
    good = ",".join(["NULL", "x", " u ", *["f"] * 15])
    short = ",".join(["a"] * 17)
    df = exports.read_feedback_export(lines(spark, [good, short, good + ",,"]))
    rows = df.orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [0, 2]
    assert rows[0].user_id == "x" and rows[0].role == " u "


def test_quarantine_counts_and_keeps_bad_lines(spark):
    df = exports.malformed_lines(lines(spark, ["a,b", ",".join(["a"] * 18), ""]), exports.FEEDBACK_LAYOUT)
    assert sorted((r.line_no, r.field_count) for r in df.collect()) == [(0, 2), (2, 1)]


def test_feedback_filters_compare_exact_text(spark):
    cols = "line_no long, user_id string, role string, comment string, order_id string, target string, grade string"
    fb = spark.createDataFrame(
        [
            (1, "u", "1", "c", "o", "2", "3"),
            (2, "u", "1", "c", "o", "2", "8"),
            (3, "u", "1", "c", None, "2", "4"),
            (4, "u", "1", "c", "o", "2 ", "4"),
            (5, "u", "2", "c", "o", "2", "7"),
            (6, None, "1", "c", "o", "2", "5"),
        ],
        cols,
    )
    valid = records.valid_feedback(fb)
    assert sorted(r.line_no for r in valid.collect()) == [1, 5, 6]
    triples = records.feedback_triples(records.requester_feedback(valid))
    assert [r.line_no for r in triples.collect()] == [1]
    ratings = records.grade_to_rating(triples).collect()
    assert ratings[0].rating == 5


def test_latest_version_of_an_order_decides(spark):
    day = "2020-01-0{} 10:00:00".format
    rows = [  # order, status, update time
        ("kept", "1", day(1)), ("kept", "0", day(2)), ("kept", "1", "2020-02-30 10:00:00"),
        ("closed", "0", day(1)), ("closed", "1", day(2)),
        ("tied", "1", day(3)), ("tied", "0", day(3)),
        (None, "0", day(1)),
    ]
    cols = "line_no long, order_id string, user_id string, purpose string, hospital_id string, status string, diagnosis string, direction string, expert_id string, update_time string"
    versions = spark.createDataFrame([(i, o, "u", "p", "h", s, "d", "r", "e", t) for i, (o, s, t) in enumerate(rows)], cols)
    assert sorted((r.order_id, r.line_no) for r in records.current_orders(versions).collect()) == [("kept", 1), ("tied", 6)]


def test_feedback_lag_counts_from_the_first_creation(spark):
    orders = spark.createDataFrame([("a", "2020-03-01 00:00:10"), ("a", "2020-02-29 23:59:50"), ("b", None), (None, "2020-01-01 00:00:00")], "order_id string, created string")
    feedback = spark.createDataFrame(
        [(1, "a", "2020-03-01 00:00:00"), (2, "a", "2020-02-29 23:59:49"), (3, "a", "2020-13-01 00:00:00"), (4, "b", "2020-03-01 00:00:00"), (5, "c", "2020-03-01 00:00:00"), (6, None, None)],
        "line_no long, order_id string, written string",
    )
    got = records.feedback_time_lag(feedback, orders).orderBy("line_no").collect()
    assert [(r.line_no, r.lag_seconds, r.before_order) for r in got] == [(1, 10, False), (2, -1, True), (3, None, None), (4, None, None)]


def test_rating_lines_parse_and_drop_bad_rows(spark):
    # Made-up rating lines covering every rejection rule.
    raw = ["1::2::5::99", "1::2::4.5", "x::2::3", "1::2", "1::2::NaN", "1::2::", "1,2,3",
           "3000000000::1::2", "-4::7::1::", " 1::2::3", "1::2::1e0"]
    got = corpus.read_rating_triples(lines(spark, raw)).orderBy("line_no").collect()
    assert [(r.line_no, r.user, r.item, r.rating) for r in got] == [
        (0, 1, 2, 5.0), (1, 1, 2, 4.5), (8, -4, 7, 1.0), (10, 1, 2, 1.0)
    ]


def test_sentence_tokens_follow_single_space_rule(spark):
    df = corpus.read_token_corpus(lines(spark, ["a b", "a  b", "a b ", "", "   ", "a\tb"]))
    got = [list(r.tokens) for r in df.orderBy("line_no").collect()]
    assert got == [["a", "b"], ["a", "", "b"], ["a", "b"], [""], [], ["a\tb"]]


def test_hash_buckets_match_murmur3_examples(spark):
    df = spark.createDataFrame([("a",), ("abcd",), ("hello",)], "t string")
    got = [r.b for r in df.select(term_bucket(F.col("t")).alias("b")).collect()]
    assert got == [227410, 58828, 165160]


@pytest.mark.parametrize("method", ["broadcast", "join"])
def test_greedy_longest_match(spark, method):
    lexicon = spark.createDataFrame(
        [("ab", "n", 1), ("abc", "n", 1), ("bcd", "v", 1), ("a b", "n", 1), ("cd", "n", 1)],
        "term string, tag string, freq long",
    )
    texts = spark.createDataFrame(
        [(1, "abcd"), (2, "abcd　cdab x"), (3, ""), (4, "a b"), (5, None)], "text_id long, text string"
    )
    seg = text.segment_with_lexicon(texts, lexicon, method=method)
    got = {}
    for r in seg.orderBy("text_id", "pos").collect():
        got.setdefault(r.text_id, []).append(r.term)
    assert got == {1: ["abc", "d"], 2: ["abc", "d", "cd", "ab", "x"], 4: ["a", "b"]}


def test_trie_segments_like_a_plain_walk(monkeypatch):
    """Random words over a few letters, white space and a code point beyond 16 bits."""
    monkeypatch.setattr(text, "SEGMENT_BATCH", 50)
    rng = random.Random(5)
    draw = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    for _ in range(60):
        listed = {draw("abc𠀀", rng.randint(1, 5)) for _ in range(rng.randrange(12))}
        removed = {draw("abc𠀀", rng.randint(1, 3)) for _ in range(rng.randrange(4))}
        flags = {t: (t in listed) * text.TermTrie.LISTED | (t in removed) * text.TermTrie.LEFT_OUT for t in listed | removed}
        texts = [None, "", *(draw("abc𠀀d \u3000\n", rng.randrange(70)) for _ in range(8))]
        for keep_unlisted in (True, False):
            want = []
            for line in texts:
                tokens = []
                for piece in (line or "").split():
                    while piece:
                        n = max((n for n in range(1, 6) if n <= len(piece) and piece[:n] in listed), default=1)
                        tokens.append(piece[:n])
                        piece = piece[n:]
                want.append([t for t in tokens if t not in removed and (keep_unlisted or t in listed)])
            trie = text.TermTrie.of(flags.items())
            assert [t for batch in text._batches(texts) for t in trie.segment(batch, keep_unlisted).to_pylist()] == want


def test_lexicon_keeps_highest_freq_then_smallest_tag(spark):
    lex = spark.createDataFrame(
        [("t", "N", 5), ("t", "v", 5), ("t", "a", None), ("u", "w", None), ("u ", "n", 3), ("t", "N", 5)],
        "term string, tag string, freq long",
    )
    got = {r.term: (r.tag, r.freq) for r in corpus.read_lexicon(lex).collect()}
    assert got == {"t": ("n", 5), "u": ("w", None), "u ": ("n", 3)}


def test_tokenize_lower_cases_letter_digit_runs(spark):
    texts = spark.createDataFrame([(1, "Ab12 中文，X-y"), (2, "")], "text_id long, text string")
    got = {r.text_id: list(r.tokens) for r in text.tokenize_corpus(texts).collect()}
    assert got == {1: ["ab12", "中文", "x", "y"], 2: []}


def _docs(spark, token_lists):
    return spark.createDataFrame(
        [(i, f"O{i}", toks) for i, toks in enumerate(token_lists)], "line_no long, order_id string, tokens array<string>"
    )


def test_query_cosine_example(spark):
    docs = _docs(spark, [["a", "b", "b"], ["a", "b"], ["a", "c"], ["a"]])
    n = docs.count()
    idf = tfidf.fit_idf(docs, n)
    weights = tfidf.tfidf_weights(tfidf.term_frequencies(docs), idf)
    query = spark.createDataFrame([("b",), ("c",)], "term string")
    scored = similarity.query_cosine(weights, docs.select("line_no", "order_id"), similarity.query_weights(query, idf, n))
    got = [r.score for r in scored.orderBy("line_no").collect()]
    assert got[3] is None
    assert got[:3] == pytest.approx([0.486935, 0.486935, 0.873438], abs=1e-6)


def test_idf_counts_empty_documents(spark):
    docs = _docs(spark, [["a", "a"], [], ["b"]])
    got = {r.term: (r.df, r.idf, r.n_docs) for r in tfidf.fit_idf(docs, docs.count()).collect()}
    assert got["a"] == (1, pytest.approx(math.log(4 / 2)), 3)


def test_all_pairs_prefix_filter_finds_every_pair(spark):
    import random

    rng = random.Random(7)
    vocab = [f"w{i}" for i in range(30)]
    lists = [[rng.choice(vocab[: rng.randint(3, 30)]) for _ in range(rng.randint(1, 8))] for _ in range(80)]
    lists += [lists[0], lists[0], []]
    docs = _docs(spark, lists)
    weights = tfidf.tfidf_weights(tfidf.term_frequencies(docs), tfidf.fit_idf(docs, docs.count()))
    rows = weights.collect()
    vecs = {}
    for r in rows:
        vecs.setdefault(r.line_no, {})[r.term] = r.weight

    def cos(a, b):
        na = math.sqrt(sum(v * v for v in a.values()))
        nb = math.sqrt(sum(v * v for v in b.values()))
        if na == 0 or nb == 0:
            return None
        return sum(v * b.get(k, 0.0) for k, v in a.items()) / (na * nb)

    for t in (0.3, 0.5, 0.8):
        brute = set()
        for i in vecs:
            for j in vecs:
                if i < j:
                    s = cos(vecs[i], vecs[j])
                    if s is not None and s >= t + 1e-9:
                        brute.add((i, j))
        got = {(r.line_no1, r.line_no2) for r in similarity.all_pairs_cosine(weights, t).collect()}
        assert brute <= got
        for i, j in got:
            assert cos(vecs[i], vecs[j]) >= t - 1e-9


def test_top_k_cosine_matches_brute_force(spark):
    import random

    rng = random.Random(3)
    vocab = [f"w{i}" for i in range(40)]
    lists = [[rng.choice(vocab) for _ in range(rng.randint(0, 6))] for _ in range(60)]
    docs = _docs(spark, lists)
    weights = tfidf.tfidf_weights(tfidf.term_frequencies(docs), tfidf.fit_idf(docs, docs.count()))
    vecs = {}
    for r in weights.collect():
        vecs.setdefault(r.line_no, {})[r.term] = r.weight
    norms = {d: math.sqrt(sum(v * v for v in vec.values())) for d, vec in vecs.items()}
    live = sorted(d for d, n in norms.items() if n > 0)
    expected = {}
    for q in live:
        cands = []
        for d in live:
            if d != q:
                s = sum(v * vecs[d].get(k, 0.0) for k, v in vecs[q].items()) / (norms[q] * norms[d])
                cands.append((-round(s, 12), d))
        expected[q] = [d for _, d in sorted(cands)[:4]]
    got = {}
    for r in similarity.top_k_cosine(weights, weights, 4, exclude_self=True).orderBy("q", "rank").collect():
        got.setdefault(r.q, []).append(r.d)
    assert got == expected


def test_synonyms_example_and_zero_vector(spark):
    vecs = spark.createDataFrame(
        [("a", [1.0, 0.0]), ("b", [0.0, 1.0]), ("c", [1.0, 1.0]), ("z", [0.0, 0.0])], "word string, vector array<float>"
    )
    got = [(r.word, round(r.similarity, 6)) for r in word_vectors.word_synonyms(vecs, "a", 5).orderBy("rank").collect()]
    assert got == [("c", 0.707107), ("b", 0.0)]
    assert word_vectors.word_synonyms(vecs, "z", 5).count() == 0
    assert word_vectors.word_synonyms(vecs, "nope", 5).count() == 0
    assert word_vectors.default_query_word(vecs) == "a"


def test_token_vectors_example(spark):
    vecs = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 1.0])], "word string, vector array<float>")
    docs = _docs(spark, [["b", "z", "a", "b"], ["z"], []])
    got = {r.line_no: [list(v) for v in r.vectors] for r in word_vectors.token_vectors(docs, vecs, ["line_no"]).collect()}
    assert got == {0: [[0.0, 1.0], [1.0, 0.0], [0.0, 1.0]], 1: [], 2: []}


def test_token_vectors_in_groups(spark, monkeypatch):
    """A group gets each vector once; rows with equal keys become one list."""
    monkeypatch.setattr(word_vectors, "LISTS_TOGETHER", 2)
    vecs = spark.createDataFrame([(w, [float(i), 1.0]) for i, w in enumerate("abc")], "word string, vector array<float>")
    rows = [(i, None if i % 2 else "o", list("abzca"[i % 5 :])) for i in range(11)]
    docs = spark.createDataFrame([*rows, rows[4]], "line_no long, order_id string, tokens array<string>")
    found = word_vectors.token_vectors(docs, vecs, ["line_no", "order_id"])
    want = {(i, o): ["abc".index(t) for t in tokens if t != "z"] * (2 if i == 4 else 1) for i, o, tokens in rows}
    assert {(r.line_no, r.order_id): [int(v[0]) for v in r.vectors] for r in found.collect()} == want
    assert "FlatMapCoGroupsInArrow" in found._jdf.queryExecution().executedPlan().toString()


def test_word2vec_vocabulary_law(spark):
    sentences = spark.createDataFrame(
        [(i, ["x", "y", "", "x"] if i % 2 else ["y", "z"] if i % 4 == 0 else ["y"]) for i in range(12)], "line_no long, tokens array<string>"
    )
    vocab = {r.word: r["count"] for r in word_vectors.vocabulary(sentences).collect()}
    trained = word_vectors.train_word_vectors(sentences, vector_size=8)
    assert set(vocab) == {r.word for r in trained.collect()} == {"x", "y", ""}
    assert all(len(r.vector) == 8 and all(math.isfinite(v) for v in r.vector) for r in trained.collect())


def test_both_segmentation_plans_keep_rows_with_null_ids(spark):
    docs = spark.createDataFrame([(1, None, "abcab"), (2, "o", "abx"), (3, None, "")], "line_no long, order_id string, text string")
    lexicon = spark.createDataFrame([("ab", "n", 1), ("abc", "n", 1)], "term string, tag string, freq long")
    for method in ("broadcast", "join"):
        lists = text.filtered_token_lists(docs, lexicon, None, ["line_no", "order_id"], method=method).collect()
        assert {r.line_no: (r.order_id, r.tokens) for r in lists} == {1: (None, ["abc", "ab"]), 2: ("o", ["ab", "x"]), 3: (None, [])}


def test_rating_lines_may_have_empty_further_fields(spark):
    rows = corpus.read_rating_triples(lines(spark, ["1::2::3:::", "1::2::4::", "1::2::", "1::2"])).collect()
    assert sorted((r.line_no, r.rating) for r in rows) == [(0, 3.0), (1, 4.0)]


def test_groups_score_as_their_best_document(spark, monkeypatch):
    import random

    monkeypatch.setattr(similarity, "BLOCK_DOCS", 15)
    rng = random.Random(6)
    docs = _docs(spark, [[rng.choice("abcdefghij") for _ in range(rng.randint(0, 5))] for _ in range(80)])
    weights = tfidf.tfidf_weights(tfidf.term_frequencies(docs), tfidf.fit_idf(docs, docs.count()))
    names = {i: f"e{rng.randint(0, 9)}" for i in range(20, 75)}
    groups = spark.createDataFrame(list(names.items()), "line_no long, _group string")
    best = similarity.top_k_groups_cosine(weights.where("line_no < 20"), weights.where("line_no >= 20"), groups, 3)
    vecs = {}
    for r in weights.collect():
        vecs.setdefault(r.line_no, {})[r.term] = r.weight
    norm = lambda v: math.sqrt(sum(x * x for x in v.values()))
    expected = {}
    for q in (q for q in vecs if q < 20):
        scores = {}
        for d, name in names.items():
            product = sum(x * vecs.get(d, {}).get(t, 0.0) for t, x in vecs[q].items())
            if product > 0:
                scores[name] = max(scores.get(name, 0.0), round(product / norm(vecs[q]) / norm(vecs[d]), 12))
        expected |= {(q, n): name for n, (_, name) in enumerate(sorted((-s, name) for name, s in scores.items())[:3], 1)}
    assert len(expected) > 40 and {(r.q, r["rank"]): r.group for r in best.collect()} == expected


def test_feedback_is_traced_to_the_first_step_that_fails(spark):
    """Made-up export lines, one for each outcome."""

    def row(n, **fields):
        values = ["x"] * n
        for place, value in fields.items():
            values[int(place[1:])] = value
        return ",".join(values)

    order = lambda i, status="0", expert="e1": row(36, _0=i, _11="p", _25=status, _30="d", _31="a", _35=expert)
    feedback = lambda i, user="u1", grade="3": row(18, _1=user, _2="1", _8=i, _9="2", _10=grade)
    orders = [order("o1"), order("o1", expert="e2"), order("o1", expert="?"), order("o2", status="1"), order("o3", expert="NULL"), order("o4", expert="?"), order("o5", status="2"), order("o5")]
    found = {
        "": "malformed", feedback("o1", grade="9"): "filtered", feedback("NULL"): "filtered", feedback("o9"): "order missing", feedback("o2"): "order invalid",
        feedback("o3", user="?"): "no expert", feedback("o4", user="?"): "author unknown", feedback("o4"): "expert unknown", feedback("o5"): "rated", feedback("o1"): "rated",
    }
    doctors = spark.createDataFrame([("u1",), ("e1",), ("e2",)], "doctor_key string")
    parsed = [exports.parse_export(lines(spark, t), layout) for t, layout in (([*found, feedback("o1")], exports.FEEDBACK_LAYOUT), (orders, exports.ORDER_LAYOUT))]
    rows = rating_trace.trace_feedback(*parsed, doctors).orderBy("line_no").collect()
    assert [r.outcome for r in rows] == [*found.values(), "rated"]
    assert [r.ratings for r in rows] == [0] * 8 + [1, 2, 2]


def test_frequent_features_pair_their_documents_in_blocks(spark):
    """A feature of all documents, one of a few, and some of a single one."""
    features = {d: {"all"} | ({"few"} if d % 9 == 0 else set()) | {f"own{d}"} for d in range(40)} | {100: {"few"}, 101: {"alone"}}
    index = spark.createDataFrame([(d, f) for d, fs in features.items() for f in sorted(fs)], "_doc long, _f string")
    expected = sorted((q, d) for q in features for d in features if q < d and features[q] & features[d])
    for block in (7, 1000):
        assert sorted(map(tuple, similarity.documents_sharing_a_feature(index, block).collect())) == expected


def test_close_pairs_are_found_in_blocks_without_writing_candidates(spark, monkeypatch, capsys):
    import random

    monkeypatch.setattr(similarity, "BLOCK_ENTRIES", 100)
    rng = random.Random(5)
    docs = _docs(spark, [[rng.choice("abcdefghijkl") for _ in range(rng.randint(0, 6))] for _ in range(90)])
    weights = tfidf.tfidf_weights(tfidf.term_frequencies(docs), tfidf.fit_idf(docs, docs.count()))
    vecs = {}
    for r in weights.collect():
        vecs.setdefault(r.line_no, {})[r.term] = r.weight
    norm = lambda v: math.sqrt(sum(x * x for x in v.values()))
    score = lambda a, b: sum(x * b.get(t, 0.0) for t, x in a.items()) / norm(a) / norm(b)
    expected = {(i, j): s for i in vecs for j in vecs if i < j and (s := score(vecs[i], vecs[j])) >= 0.4}
    for share in (0, 10**9):  # products summed by sorting, and by counting
        monkeypatch.setattr(similarity, "SPARSE_SHARE", share)
        pairs = similarity.all_pairs_cosine(weights, 0.4)
        found = {(r.line_no1, r.line_no2): r.score for r in pairs.collect()}
        assert found.keys() == expected.keys() and all(abs(s - expected[p]) < 1e-9 for p, s in found.items())
    pairs.explain()
    assert "Join" not in capsys.readouterr().out


def test_documents_are_copied_to_few_blocks():
    """A million and a half orders of 22 terms among themselves, and against 60,000 profiles."""
    orders, profiles = (1_500_000, 33_000_000), (60_000, 6_000_000)
    assert sum(similarity.grid(orders, orders, 12)) <= 40 and sum(similarity.grid(orders, profiles, 12)) <= 25
    rows, columns = similarity.grid((3000, 60_000), (3000, 60_000), 12)
    assert rows * columns >= 12 and rows + columns <= 25
    assert similarity.grid((0, 0), (0, 0), 12) == (1, 1)


def test_large_tables_are_copied_to_fewer_than_twenty_blocks():
    """What is shuffled is each document once for every block of the other side."""
    orders = (1_500_000, 33_000_000)
    assert sum(similarity.grid(orders, orders, 12)) < 20


def test_best_places_need_no_full_sort_where_zeros_fill_them():
    import numpy as np

    scores = np.zeros(1000)
    scores[[5, 700]], scores[0] = (0.25, 0.5), -np.inf
    assert similarity._best_places(scores, 4).tolist() == [700, 5, 1, 2]
    assert similarity._best_places(scores, 4, 0.3).tolist() == [700]


def test_best_columns_equal_a_full_sort():
    import numpy as np

    scores = np.random.default_rng(2).integers(-1, 4, (60, 25)) / 3.0
    scores[0], scores[1], scores[2, 3:] = 0.0, -np.inf, 0.0
    for k in (1, 4, 25, 30):
        best, found = similarity._best_columns(scores, k)
        expected = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        assert (best == expected).all() and (found == np.take_along_axis(scores, expected, axis=1)).all()


def test_best_matches_above_a_threshold(spark):
    """Of many close documents, only the k best leave the cell where they are scored; weak ones are not filled in."""
    rows = [(d, f"t{t}", 1.0 + (d * t) % 5) for d in range(60) for t in range(d % 3, 9, 3)] + [(99, "alone", 1.0)]
    weights = spark.createDataFrame(rows, "line_no long, term string, weight double")
    pairs = {(r.q, r.d): r.score for r in similarity.top_k_cosine(weights, weights, 61, exclude_self=True).collect()}
    want = []
    for q in {q for q, _ in pairs}:
        close = sorted((-round(s, 12), d) for (a, d), s in pairs.items() if a == q and s >= 0.6)
        want += [(q, k + 1, d) for k, (_, d) in enumerate(close[:4])]
    found = similarity.top_k_cosine(weights, weights, 4, exclude_self=True, min_score=0.6).collect()
    assert sorted((r.q, r["rank"], r.d) for r in found) == sorted(want) and 99 not in {r.q for r in found}
