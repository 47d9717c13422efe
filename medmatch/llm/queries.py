"""The operators over whole tables of a folder: functions from ``(spark, data_dir)`` to their full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medmatch.llm import credentials
from medmatch.llm.byte_pairs import BytePairs, read_ranks
from medmatch.llm.exact_top_k import top_k_rows
from medmatch.llm.languages import learn_languages, predict_language
from medmatch.llm.mixing import mix_sources
from medmatch.llm.near_duplicates import group_near_duplicates
from medmatch.llm.nearest_vectors import nearest_vectors
from medmatch.llm.repeated_lines import drop_repeated_lines
from medmatch.llm.repeated_passages import drop_repeated_passages
from medmatch.llm.url_filters import judge_urls
from medmatch.llm.whitening import whiten
from medmatch.llm.word_pairs import WordPairs, little_endian
from medmatch.sources.tables import read_table

#: Hosts and paths that the crawl allows or blocks.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"


def _hex_digest(text):
    return F.sha2(text.cast("binary"), 256)


def _equals(value):
    return lambda x: x == value


def scan_documents_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of credentials in every document; places are ``kind:start:end``."""
    found = read_table(spark, data_dir, "documents").select("doc_id", credentials.find_secrets(F.col("text")).alias("found"))
    stated = [form.kind for form in credentials.FORMS]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")
    return found.select(
        "doc_id",
        *(F.size(F.filter("found.kind", _equals(k))).cast("long").alias(f"n_{k}") for k in stated),
        _hex_digest(listed(F.filter("found", lambda s: s["kind"].isin(stated)))).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each document occur in an earlier one, and a digest of what stays."""
    kept = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", _hex_digest(F.col("text")).alias("kept_sha256"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document belong to passages seen earlier, and a digest of what stays."""
    kept = drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", _hex_digest(F.col("text")).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and whether it is the one to keep."""
    return group_near_duplicates(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; ``held_out`` marks the others."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    learned = learn_languages(documents.where(~held_out))
    judged = documents.select("doc_id", held_out.alias("held_out"), predict_language(F.col("text"), learned).alias("found"))
    return judged.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth id."""
    table = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(table, table.where("vec_id % 20 = 0")).withColumnRenamed("id", "vec_id")


def top_embeddings_by_integer_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best other embeddings of every fiftieth id, by integer weights."""
    table = read_table(spark, data_dir, "embeddings")
    return top_k_rows(table, table.where("vec_id % 50 = 0")).withColumnRenamed("id", "vec_id")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the stated rule that says so."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES).withColumnRenamed("id", "page_id")


def document_reading_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each document is read so that small sources weigh up to twice their share of the largest."""
    return mix_sources(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def tokenize_documents(documents: DataFrame, vocabulary_dir: str | None = None) -> DataFrame:
    """``doc_id``, the tokens' number and digest, and the digest of the bytes that they decode to."""
    ranks = read_ranks(os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    pairs = BytePairs(documents.sparkSession, ranks)
    encoded = documents.select("doc_id", pairs.encode(F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _hex_digest(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        F.sha2(pairs.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-pair tokens of every document, as digests of the ids and of the decoded text."""
    return tokenize_documents(read_table(spark, data_dir, "documents"))


def tokenize_words_of_documents(documents: DataFrame, vocabulary_dir: str | None = None) -> DataFrame:
    """``doc_id``, the number and digest of the tokens of a vocabulary of words, and the digest of the decoded text."""
    pairs = WordPairs(os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY), documents)
    encoded = documents.select("doc_id", pairs.encode(F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(little_endian(F.col("ids")), 256).alias("ids_sha256"),
        _hex_digest(pairs.decode(F.col("ids"))).alias("decoded_sha256"),
    )


def document_word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-folded word tokens of every document, as digests of the ids and of the decoded text."""
    return tokenize_words_of_documents(read_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 leading components of every embedding, one row for each."""
    rows = whiten(read_table(spark, data_dir, "embeddings"))
    return rows.select(
        F.col("id").alias("vec_id"), "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part")
    ).select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")
