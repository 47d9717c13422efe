"""Credentials against Python's regular expressions and a plain entropy, over small made-up texts."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from medmatch.llm.credentials import CLASSES, find_secrets, highest_entropy

FORMS = (
    ("assign", re.compile(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
)


def made_up_texts() -> list[str | None]:
    """All credentials here are random characters made up for the test."""
    rng = random.Random(2)
    draw = lambda signs, n: "".join(rng.choice(signs) for _ in range(n))
    parts = [
        lambda: f"{rng.choice(['password', 'Token', 'API_KEY', 'apikey', 'secret'])}{rng.choice(['=', ': ', ' = \"', '==', '\" : '])}{draw('abXY09+/_.=-', rng.choice([5, 11, 12, 30]))}",
        lambda: "AKIA" + draw("ABC123", rng.choice([3, 13, 14, 16])), lambda: draw("0123456789abcdef", rng.choice([8, 15, 16, 40])),
        lambda: "token=secret=" + draw("abc", 9), lambda: "é👩 中文", lambda: "plain words here", lambda: "\n", lambda: "token=api_key='" + draw("xyz", 14),
    ]
    return [None, "", "AKIA", *("".join(rng.choice(parts)() + rng.choice([" ", "", "\n", ","]) for _ in range(rng.randrange(25))) for _ in range(300))]


def test_stated_forms_match_plain_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    n = 0
    for row in docs.select("id", find_secrets(F.col("text")).alias("found")).collect():
        text = texts[row["id"]] or ""
        want = sorted((m.start(), i, kind, m.end()) for i, (kind, p, group, least) in enumerate(FORMS) for m in p.finditer(text) if len(m[group]) >= least)
        assert [tuple(s) for s in row["found"] if s["place"] < 3] == want
        assert row["found"] == sorted(row["found"])
        n += len(want)
    assert n > 300


def test_random_strings_are_found_and_harmless_ones_are_not(spark):
    random_text, uuid = "qJ7xT2vLm9RzK4wYb8NcP5", "3f2a9c1e-7b4d-4e8a-9c6f-1d2e3b4a5c6d"  # made up for the test
    text = f"see {random_text} or /usr/local/share/dictionary/words2 and {uuid} or 1234567890123456789012 Rindfleischetikettierungsgesetz"
    found = spark.createDataFrame([(text,)], "text string").select(find_secrets(F.col("text"))).first()[0]
    assert [text[s["start"] : s["stop"]] for s in found if s["place"] > 2] == [random_text]


def test_entropy_slides_over_every_window(spark):
    rng = random.Random(3)
    strings = ["a" * 25, "short", *("".join(rng.choice("abcdefgh01234567"[: rng.randint(1, 16)]) for _ in range(rng.randint(20, 70))) for _ in range(50))]

    def plain(s: str) -> float | None:
        windows = [s[i : i + 20] for i in range(len(s) - 19)]
        return max((-sum(n / 20 * math.log2(n / 20) for n in Counter(w).values()) for w in windows), default=None)

    rows = spark.createDataFrame([(s,) for s in strings], "s string").select("s", highest_entropy(F.col("s"), CLASSES[1].alphabet)).collect()
    for s, found in rows:
        assert (found is None and plain(s) is None) or abs(found - plain(s)) < 1e-9


def test_a_text_with_very_many_matches(spark):
    """The tokens are made up for the test; every second one is hexadecimal."""
    text = "".join(f"token={i:012d} {i * 7919:016x}g " for i in range(50_000))
    found = spark.createDataFrame([(text,)], "text string").select(find_secrets(F.col("text"))).first()[0]
    want = sorted((m.start(), i, kind, m.end()) for i, (kind, p, group, least) in enumerate(FORMS) for m in p.finditer(text) if len(m[group]) >= least)
    assert len(want) == 100_000 and [tuple(s) for s in found if s["place"] < 3] == want
