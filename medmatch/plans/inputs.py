"""Named inputs of the jobs, read from a folder of Parquet tables.

Every job takes ``(spark, data_dir)`` and builds on these readers, so the
parsing and filtering rules are written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medmatch.operators import records, text
from medmatch.sources import corpus, exports
from medmatch.sources.tables import read_table

ORDER_LINES = "consult_order_lines"
FEEDBACK_LINES = "feedback_lines"
DOCTOR_LINES = "doctor_lines"
CORPUS_TEXTS = "corpus_texts"
TOKEN_SENTENCES = "token_sentences"
RATING_LINES = "rating_lines"
SEG_LEXICON = "seg_lexicon"
STOP_WORDS = "stop_words"
TERM_VECTORS = "term_vectors"


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.read_order_export(read_table(spark, data_dir, ORDER_LINES))


def feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.read_feedback_export(read_table(spark, data_dir, FEEDBACK_LINES))


def doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.read_doctor_export(read_table(spark, data_dir, DOCTOR_LINES))


def valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.valid_orders(orders(spark, data_dir))


def valid_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.valid_feedback(feedback(spark, data_dir))


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.read_lexicon(read_table(spark, data_dir, SEG_LEXICON))


def stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.read_stopwords(read_table(spark, data_dir, STOP_WORDS))


def corpus_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CORPUS_TEXTS)


def rating_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.read_rating_triples(read_table(spark, data_dir, RATING_LINES))


def token_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.read_token_corpus(read_table(spark, data_dir, TOKEN_SENTENCES))


def word_vector_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from medmatch.sources.vectors import as_vector_table

    return as_vector_table(read_table(spark, data_dir, TERM_VECTORS))


def order_token_lists(spark: SparkSession, data_dir: str, method: str = "auto") -> DataFrame:
    """``(line_no, order_id, tokens)`` for every valid order row."""
    docs = records.order_text(valid_orders(spark, data_dir))
    return text.filtered_token_lists(
        docs, lexicon(spark, data_dir), stopwords(spark, data_dir), ["line_no", "order_id"], method=method
    )


def profile_token_lists(spark: SparkSession, data_dir: str, method: str = "auto") -> DataFrame:
    """``(line_no, doctor_id, tokens)`` for every active expert profile row."""
    docs = records.profile_text(records.expert_profiles(doctors(spark, data_dir)))
    return text.filtered_token_lists(
        docs, lexicon(spark, data_dir), stopwords(spark, data_dir), ["line_no", "doctor_id"], method=method
    )


def corpus_token_lists(spark: SparkSession, data_dir: str, method: str = "auto") -> DataFrame:
    """``(text_id, tokens)`` for every raw corpus text, filtered like order text."""
    return text.filtered_token_lists(
        corpus_texts(spark, data_dir), lexicon(spark, data_dir), stopwords(spark, data_dir), ["text_id"],
        method=method,
    )
