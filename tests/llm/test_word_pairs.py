"""Word tokens against the tokenizers library, and the automaton against a plain dictionary."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from medmatch.llm.queries import WORD_VOCABULARY
from medmatch.llm.word_automaton import WordAutomaton, compile_words
from medmatch.llm.word_pairs import WordMerges, WordPairs, frequent_words
from medmatch.sources.tables import read_table

#: Made up for the test: signs, scripts, white space of all kinds, special tokens inside words, and very long words.
TEXTS = [
    None, "", " \t\n", "It's HERE, isn't it? 12.5%", "İstanbul ΣΑΣ Straße é é ½ ²", "中文字符 한국어 العربية", "x y z\u0085\x1c\x1f\x00",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|endoftext", "ab" * 4000, "中文字" * 3000, "a" * 64 + " " + "a" * 65, "'s 'S 'ſ 'll 'LL",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


@pytest.mark.parametrize("one_in", [1, 1_000_000])
def test_tokens_equal_the_library(spark, small_dir, path, one_in):
    """The tokens don't depend on how many words the automaton holds."""
    library = Tokenizer.from_file(path)
    letters = list("abcdefghinorstABC 0123.,!'é中́ <|") + ["the ", "'s", "<|endoftext|>"]
    rng = random.Random(5)
    made_up = TEXTS + ["".join(rng.choices(letters, k=rng.choice([3, 30, 300]))) for _ in range(500)]
    table = spark.createDataFrame([(t, "x") for t in made_up], "text string, ids string").union(read_table(spark, small_dir, "documents").select("text", F.lit("y")))
    for texts in (table, table.limit(0)):
        pairs = WordPairs(path, texts, one_in=one_in)
        encoded = texts.select("text", pairs.encode(F.col("text")).alias("tokens"))
        for row in encoded.select("*", pairs.decode(F.col("tokens")).alias("decoded")).collect():
            want = library.encode(row["text"] or "", add_special_tokens=False).ids
            assert row["tokens"] == want
            assert row["decoded"] == library.decode(want, skip_special_tokens=False)


def test_both_ways_of_merging_agree(path):
    with open(path, encoding="utf-8") as file:
        merges = WordMerges(file.read())
    rng = random.Random(6)
    for piece in ("".join(rng.choices("aeinrsth", k=n)).encode() for n in range(1, 60)):
        start = [*merges.bytes[0][list(piece[:-1])].tolist(), int(merges.bytes[1][piece[-1]])]
        assert merges.merges.merge_long(start) == merges.encode([piece.decode()])[0].as_py()


def test_automaton_numbers_its_words_only():
    rng = random.Random(7)
    words = sorted({bytes(rng.choices(b"abc", k=rng.randint(1, 7))) for _ in range(900)})
    automaton = WordAutomaton(compile_words(words))
    asked = [*words, b"", b"abcabcabcabc", b"d", *(word + b"a" for word in words)]
    starts = np.cumsum([0, *map(len, asked)])
    found = automaton.numbers(np.frombuffer(b"".join(asked), np.uint8), starts[:-1], np.diff(starts))
    place = {word: i for i, word in enumerate(words)}
    assert found.tolist() == [place.get(word, -1) for word in asked]
    # Equal endings are shared: far fewer states than there are distinct beginnings.
    assert len(automaton.ends) < len({word[:i] for word in words for i in range(8)}) / 3
    assert WordAutomaton(compile_words([])).numbers(np.frombuffer(b"a", np.uint8), np.array([0]), np.array([1])).tolist() == [-1]


def test_frequent_words_have_a_share_of_all_words(spark):
    table = spark.createDataFrame([("to be or not to be",), (None,), ("to  be, " + "y" * 70,)], "text string").repartition(3)
    assert frequent_words(table, one_in=4) == [b"to"]
    assert frequent_words(table, one_in=100) == [b"be", b"be,", b"not", b"or", b"to"]
