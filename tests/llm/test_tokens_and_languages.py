"""Tokens against the tiktoken library, and languages against labels that were held out."""

import os

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from medmatch.llm.byte_pairs import BytePairs, merges_of_ranks, read_ranks
from medmatch.llm.languages import Phrases, learn_languages, predict_language
from medmatch.llm.queries import VOCABULARY, document_languages
from medmatch.sources.tables import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Made up for the test: contractions, white space of all kinds, many scripts, signs and very long pieces.
TEXTS = [
    None, "", " ", "I'll say it's 12345 o'clock!", "  two  spaces\n\n\tand\u00a0others\u2003\u3000 ", "straße ÀÉ 中文字符 한국어 العربية ½ ²",
    "👩‍👩‍👧 ... --- ++", "x" * 5000, "ab" * 3000 + " " * 3000, "\u0000\u0085\ufeff \r\n end ", "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def test_tokens_equal_the_library(spark, small_dir, ranks):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    pairs = BytePairs(spark, ranks)
    made_up = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    for table in (made_up, read_table(spark, small_dir, "documents"), made_up.limit(0)):
        encoded = table.select("text", pairs.encode(F.col("text")).alias("ids"))
        for row in encoded.select("*", pairs.decode(F.col("ids")).alias("bytes")).collect():
            assert row["ids"] == library.encode_ordinary(row["text"] or "")
            assert bytes(row["bytes"]) == (row["text"] or "").encode()


def test_merges_take_the_lowest_rank_first():
    ranks = {bytes([i]): i for i in range(256)} | {b"bc": 256, b"ab": 257, b"abc": 258, b"aa": 259}
    merges = merges_of_ranks(ranks)
    for piece, want in ((b"abcd", [258, 100]), (b"aaaaa", [259, 259, 97])):
        assert merges.merge_long(list(piece)) == want
        assert merges.merge(np.array([1, *piece]), np.array([0, 1, len(piece)]))[0].tolist() == [1, *want]


def test_phrases_are_the_longest_known_substrings():
    words = pa.array(["skipped", "", "abca", "abdabc", "xab", "ddd"]).slice(1)
    assert Phrases(b"abcabd").count(words).tolist() == [0, 1, 2, 2, 3]


def test_languages_of_held_out_documents(spark, small_dir):
    labelled = read_table(spark, small_dir, "documents").select("doc_id", "lang")
    found = document_languages(spark, small_dir).join(labelled, "doc_id").where("held_out and lang_pred <> 'und'")
    right, total, low, high = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*"), F.min("score"), F.max("score")).first()
    assert total > 30 and right >= 0.95 * total and 0 <= low <= high <= 1


def test_texts_without_a_language(spark):
    rows = [(1, "ein kleines Haus", "de"), (2, "a small house", "en"), (3, None, "en"), (4, "12 + 3", None), (5, "", "de"), (6, "das Haus", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r[0]: r[1] for r in docs.select("doc_id", predict_language(F.col("text"), learn_languages(docs))).collect()}
    assert [found[i]["lang"] for i in range(1, 7)] == ["de", "en", "und", "und", "und", "de"]
    nothing = learn_languages(docs.limit(0))
    assert {r[0]["lang"] for r in docs.select(predict_language(F.col("text"), nothing)).collect()} == {"und"}


def test_languages_are_learned_from_whole_texts(spark):
    """Words made up for the test: each language shows only after a thousand characters that both share."""
    same = "0123 xyz " * 120
    rows = [(i, same + word * 20, lang, "x") for i, (word, lang) in enumerate([("bado kibo ", "aa"), ("muste trelo ", "bb")] * 3)]
    docs = spark.createDataFrame(rows + rows[:2], "doc_id long, text string, lang string, place string")
    new = spark.createDataFrame([("kibo bado " * 9000,), ("trelo",), ("musteltrelomuste" * 5000,)], "text string")
    assert [r[0]["lang"] for r in new.select(predict_language(F.col("text"), learn_languages(docs))).collect()] == ["aa", "bb", "bb"]
