"""URL verdicts and source mixing over small made-up tables."""

import math
import random
from collections import defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from medmatch.llm.mixing import mix_sources
from medmatch.llm.queries import URL_RULES
from medmatch.llm.url_filters import host_of, judge_urls, mine_rules, path_of, url_tokens


def test_stated_rules(spark):
    want = {
        None: ("", "", None), "no scheme.net/": ("", "", None), "http://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/"),
        "http://other.net/EN/": ("other.net", "/EN/", "net/"), "http://subnet/": ("subnet", "/", None), "http://x.net": ("x.net", "", None),
        "ftp://example.com/de/1": ("example.com", "/de/1", "example.com/de/"), "http://notexample.com/de/": ("notexample.com", "/de/", None),
        "x://a.org/fr/?u=http://b.net/": ("a.org", "/fr/", "org/fr/"), "http://É.org#/fr/": ("É.org", "", None), "://net/a\nb": ("net", "/a\nb", "net/"),
    }
    urls = list(want)
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string")
    rows = judge_urls(pages, URL_RULES).collect()
    verdicts = {rule: verdict for verdict, rule in URL_RULES}
    assert {urls[r["id"]]: (r["host"], r["path"], r["rule"]) for r in rows} == want
    assert all(r["verdict"] == verdicts[r["rule"]] for r in rows if r["rule"]) and {r["verdict"] for r in rows} <= {"allow", "block"}
    assert judge_urls(pages.limit(0), URL_RULES).count() == 0


def test_mined_rules_carry_labels_over(spark):
    """Hosts made up for the test: a shop folder is always labelled block, whatever the site."""
    labelled = [(["path:shop", f"site:s{i % 7}"], "block") for i in range(70)] + [(["path:news", f"site:s{i % 7}"], "allow") for i in range(70)]
    labels = spark.createDataFrame(labelled, "tokens array<string>, label string")
    pages = spark.createDataFrame([(1, "http://new.site/shop/1"), (2, "http://new.site/news/1"), (3, "http://new.site/1")], "page_id long, url string")
    assert {r["id"]: r["verdict"] for r in judge_urls(pages, (), labels).collect()} == {1: "block", 2: "allow", 3: "allow"}


def test_deep_urls_teach_about_their_hosts_and_last_folders(spark):
    """Hosts made up for the test; each labelled URL has 15 folders that say nothing before one that does."""
    deep = "/".join(f"f{i}" for i in range(15))
    urls = [(f"http://{host}.net/{deep}/{last}/x", label) for host, last, label in (("bad", "a", "block"), ("good", "b", "allow"), ("mixed", "c", "block"), ("mixed", "d", "allow")) for _ in range(10)]
    split = spark.createDataFrame(urls, "url string, label string").select(url_tokens(host_of(F.col("url")), path_of(F.col("url"))).alias("tokens"), "label")
    new = ["http://bad.net/", "http://good.net/", "http://new.org/c/", "http://new.org/d/", None]
    pages = spark.createDataFrame(list(enumerate(new)), "page_id long, url string")
    assert [r["verdict"] for r in judge_urls(pages, (), split).orderBy("id").collect()] == ["block", "allow", "block", "allow", "allow"]


def test_mined_rules_equal_plain_counting(spark):
    rng = random.Random(4)
    rows = [(rng.sample("abcdef", rng.randint(1, 5)), rng.choice(["allow", "block", "block"])) for _ in range(60)]
    rows = [(tokens, "block" if {"a", "b"} <= set(tokens) else label) for tokens, label in rows]
    found = {(r.tokens, r.label): (r.confidence, r.support) for r in mine_rules(spark.createDataFrame(rows, "tokens array<string>, label string"), 0.05, 0.8)}
    sure = set()
    for size in range(1, 7):
        for tokens in map(frozenset, combinations("abcdef", size)):
            labels = [label for own, label in rows if tokens <= set(own)]
            for label in set(labels):
                n = labels.count(label)
                if n >= 0.05 * len(rows) and n >= 0.8 * len(labels):
                    confidence, support = found[tokens, label]
                    assert math.isclose(confidence, n / len(labels)) and math.isclose(support, n / len(rows))
                    sure.add((tokens, label))
    assert sure == found.keys() and (frozenset("ab"), "block") in sure


def test_rules_combine_rare_tokens_of_deep_urls(spark):
    """URLs made up for the test: only the two rarest of many tokens tell the label, and only together."""
    deep = [f"path:d{i}" for i in range(40)]
    rows = [(deep + ["path:a", "path:b"], "block")] * 10 + [(deep + ["path:a"], "allow"), (deep + ["path:b"], "allow")] * 5 + [(deep, "allow")] * 10
    found = {(r.tokens, r.label): r for r in mine_rules(spark.createDataFrame(rows, "tokens array<string>, label string"))}
    assert found[frozenset(["path:a", "path:b"]), "block"].confidence == 1
    assert (frozenset(["path:a", "path:b", "path:d7"]), "block") in found


def made_up_sources(spark):
    rows = [(i, "word " * (1 + i % 9), "big" if i % 10 else ["small", None][i // 10 % 2], 0) for i in range(3000)]
    rows += [(9001, None, "empty", 0), (9002, "", "small", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, pass int").repartition(3), rows


def test_every_document_is_read_and_repeats_are_limited(spark):
    docs, rows = made_up_sources(spark)
    plan = mix_sources(docs, block_tokens=200).collect()
    passes, tokens = defaultdict(list), defaultdict(int)
    for r in plan:
        passes[r["id"]].append(r["pass"])
        tokens[r["source"]] += r["n_tokens"]
        assert 0 <= r["position"] <= 1
    assert passes.keys() == {r[0] for r in rows} and all(sorted(p) == list(range(len(p))) and len(p) <= 2 for p in passes.values())
    total, weights = sum(tokens.values()), {r["source"]: r["weight"] for r in plan}
    assert all(abs(n / total - weights[s]) < 0.01 for s, n in tokens.items())


def test_the_last_documents_of_a_long_source_are_read(spark):
    docs = spark.range(1001).selectExpr("id as doc_id", "repeat('word ', if(id = 0, 4000000, 1)) as text", "'a' as source")
    assert sorted(r["id"] for r in mix_sources(docs).select("id").collect()) == list(range(1001))


def test_entropy_and_budget_are_met(spark):
    docs, _ = made_up_sources(spark)
    plan = mix_sources(docs, entropy=0.9, budget=5000, block_tokens=200).collect()
    weights = {r["source"]: r["weight"] for r in plan if r["weight"]}
    assert math.isclose(-sum(w * math.log(w) for w in weights.values()), 0.9, abs_tol=1e-6)
    assert abs(sum(r["n_tokens"] for r in plan) - 5000) < 30
    assert mix_sources(docs.limit(0)).count() == 0
