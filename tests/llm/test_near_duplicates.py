"""Near-duplicate groups against all pairs of small made-up texts."""

import random
import re

import numpy as np
import pandas as pd

from medmatch.llm import near_duplicates
from medmatch.llm.hashing import hash_words
from medmatch.llm.near_duplicates import estimate_similarity, group_near_duplicates, registers, shingle_hashes

SCHEMA = "doc_id long, text string, component_id string, kept string"


def made_up_texts(seed: int) -> list[tuple]:
    """Made up for the tests: base texts with copies that differ in a few words, more and less than the limit."""
    rng = random.Random(seed)
    rows = [None, "", " \n", "One", "one", "a b c d", "A  b\nc d", "a b c e"]
    for _ in range(25):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([6, 30, 100, 300]))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(copy) // 18)):
                copy[rng.randrange(len(copy))] = f"v{rng.randrange(5000)}"
            rows.append(rng.choice([" ", "\n"]).join(copy).title())
    order = list(range(len(rows)))
    rng.shuffle(order)
    return [(i * 3, rows[k], "x", None) for i, k in enumerate(order)]


def plain_groups(texts: dict[int, str | None]) -> dict[int, tuple]:
    sets = {}
    for key, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {k: k for k in texts}

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {k: (len(sets[k]), find(k), find(k) == k) for k in texts}


def test_groups_match_all_pairs(spark):
    rows = made_up_texts(5)
    got = group_near_duplicates(spark.createDataFrame(rows + rows[:2], SCHEMA).repartition(3)).collect()
    assert len(got) == len(rows) + 2
    assert {r["id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == plain_groups({r[0]: r[1] for r in rows})


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    """Made up for the test: copies of one text whose edits leave some of them linked to a few others only."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    rng = random.Random(9)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(150):
        copy = list(base)
        for _ in range(rng.choice([0, 1, 2, 3, 4, 5])):
            copy[rng.randrange(150)] = f"v{rng.randrange(10**6)}"
        rows.append((i, " ".join(copy), None, None))
    got = group_near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == plain_groups({r[0]: r[1] for r in rows})


def test_links_are_found_among_many_texts_of_the_same_lines(spark, monkeypatch):
    """Made up for the test: short bands, so that few texts of similarity 0.2 to 0.3 already crowd each of them."""
    monkeypatch.setattr(near_duplicates, "ROWS", 2)
    monkeypatch.setattr(near_duplicates, "BANDS", 6)
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    rng = random.Random(4)
    lines = [[f"w{i}x{k}" for k in range(25)] for i in range(40)]
    texts = [sum((lines[i] for i in sorted(rng.sample(range(40), 16))), []) for _ in range(300)]
    texts += [text[:-12] + [f"u{i}"] * 12 for i, text in enumerate(texts[:30])]
    rows = [(i, " ".join(text), None, None) for i, text in enumerate(texts)]
    got = group_near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == plain_groups({r[0]: r[1] for r in rows})


def test_no_worker_gets_more_than_two_blocks(spark, monkeypatch):
    """One cluster without any link yet, and one with few documents outside its main component."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    clusters = spark.range(800).selectExpr("id div 400 as cluster", "if(id < 410, id, 410) as component", "id")
    grouped = type(clusters.groupBy("id"))
    apply = grouped.applyInPandas
    sizes = lambda group: pd.DataFrame({"a": [group["cluster"].iloc[0]], "b": [len(group)]})
    monkeypatch.setattr(grouped, "applyInPandas", lambda self, _, schema: apply(self, sizes, schema))
    rows = near_duplicates._links_within(clusters, clusters.selectExpr("id", "'' as text"), 5, 75).collect()
    assert max(r["b"] for r in rows) <= 4 * 20
    assert sum(r["b"] for r in rows if r["a"] == 1) == 400 + 10 * 20


def test_empty_table(spark):
    assert group_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_estimates_are_close():
    rng = random.Random(1)
    words = [f"w{rng.randrange(10**6)}" for _ in range(3000)]
    for cut in (0, 300, 1500):
        a, b = shingle_hashes(hash_words([" ".join(words), " ".join(words[cut:] + [f"x{i}" for i in range(cut)])]), 5)
        true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        found = estimate_similarity(registers(a)[None], registers(b)[None], np.array([len(a)]), np.array([len(b)]))
        assert abs(found[0] - true) < 0.13
