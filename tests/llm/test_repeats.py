"""Repeated lines and passages against plain Python over small made-up texts."""

import random
import re

import numpy as np
import pytest

from medmatch.llm.perfect_hash import PerfectHash
from medmatch.llm.repeated_lines import drop_repeated_lines
from medmatch.llm.repeated_passages import drop_repeated_passages

SCHEMA = "doc_id long, text string, shard string, id string"


def made_up_texts(seed: int, n: int) -> list[tuple]:
    """Made up for the tests: texts that share passages and lines, with odd white space, nulls and repeats."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)] + ["é", "Wort", "WORT", "x" * 500]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randint(8, 60))] for _ in range(12)]
    rows = [(0, None), (1, ""), (2, " \t\n\r\n "), (3, "one two"), (4, " ".join(["again"] * 90)), (5, "\n".join(["the same line here"] * 3))]
    for i in range(6, n):
        words: list[str] = []
        for _ in range(rng.randint(1, 6)):
            words += rng.choice(passages) if rng.random() < 0.5 else [rng.choice(vocabulary) for _ in range(rng.randint(1, 50))]
        text = "".join(w + rng.choice([" ", " ", " ", "\n", "  ", "\t", " "]) for w in words)
        rows.append((i, text))
    rows += [(n + i, rng.choice(rows[6:])[1]) for i in range(10)]
    rng.shuffle(rows)
    return [(i, text, "other", None) for i, text in rows]


def plain_passages(texts: dict[int, str | None], window: int) -> dict[int, tuple]:
    seen: set[tuple] = set()
    out = {}
    for key in sorted(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[key] or "")
        gone: set[int] = set()
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            if run in seen:
                gone.update(range(i, i + window))
            seen.add(run)
        out[key] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def plain_lines(texts: dict[int, str | None]) -> dict[int, tuple]:
    def key(line: str) -> str:
        return re.sub(r"[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    owner: dict[str, int] = {}
    for doc in sorted(texts):
        for line in (texts[doc] or "").split("\n"):
            owner.setdefault(key(line), doc)
    out = {}
    for doc, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or owner[key(x)] == doc]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


@pytest.mark.parametrize("window", [20, 5])
def test_passages_match_a_plain_search(spark, window):
    rows = made_up_texts(window, 120)
    got = drop_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(3), window=window).collect()
    want = plain_passages({r[0]: r[1] for r in rows}, window)
    assert {r["id"]: (r["n_words"], r["n_removed"], r["text"]) for r in got} == want
    assert len(got) == len(rows) and sum(r["n_removed"] for r in got) > 100


def test_lines_match_a_plain_search(spark):
    rows = made_up_texts(3, 150)
    got = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(3), carry=("shard",)).collect()
    want = plain_lines({r[0]: r[1] for r in rows})
    assert {r["id"]: (r["n_lines"], r["n_dropped"], r["text"]) for r in got} == want
    assert {r["shard"] for r in got} == {"other"} and sum(r["n_dropped"] for r in got) > 10


def test_very_long_texts(spark):
    """Made up for the test: texts of 200,000 words, the second of which repeats the first but for a new start."""
    words = [f"w{i}" for i in range(200_000)]
    texts = {1: " ".join(words), 2: "\n".join(["new", "start", *words]), 3: "x" * 1_000_000, 4: "\n".join(["x" * 1_000_000] * 2)}
    docs = spark.createDataFrame([(i, t, None, None) for i, t in texts.items()], SCHEMA)
    passages = {r["id"]: (r["n_words"], r["n_removed"]) for r in drop_repeated_passages(docs).collect()}
    assert passages == {1: (200_000, 0), 2: (200_002, 200_000), 3: (1, 0), 4: (2, 0)}
    lines = {r["id"]: (r["n_lines"], r["n_dropped"]) for r in drop_repeated_lines(docs).collect()}
    assert lines == {1: (1, 0), 2: (200_002, 0), 3: (1, 0), 4: (2, 2)}


def test_tables_without_rows_or_ids(spark):
    for operator in (drop_repeated_passages, drop_repeated_lines):
        assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
        assert operator(spark.createDataFrame([(None, "a b", None, None)], SCHEMA)).count() == 0
        twice = operator(spark.createDataFrame([(7, "some words here", None, None)] * 2, SCHEMA)).collect()
        assert [r["text"] for r in twice] == ["some words here"] * 2


@pytest.mark.parametrize("n", [0, 1, 7, 5000])
def test_perfect_hash_is_minimal(n):
    keys = np.random.default_rng(n).integers(0, 2**64, (2, n), dtype=np.uint64)
    assert sorted(PerfectHash(*keys)(*keys)) == list(range(n))
