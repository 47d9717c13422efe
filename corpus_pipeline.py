"""Turn a folder's documents into training tokens.

The stages run one after the other.  Each works on all documents that the one before kept, and its result is written
to the shared folder before the next begins, so a lost executor costs no finished stage.  Documents have the columns
``doc_id`` (unique), ``text``, ``lang``, ``source`` and ``n_chars``; other columns are left behind.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medmatch.llm.byte_pairs import BytePairs, read_ranks
from medmatch.llm.languages import UNKNOWN, learn_languages, predict_language
from medmatch.llm.mixing import mix_sources
from medmatch.llm.near_duplicates import group_near_duplicates
from medmatch.llm.queries import VOCABULARY
from medmatch.llm.repeated_lines import drop_repeated_lines
from medmatch.session import new_run_dir
from medmatch.sources.tables import read_table, write_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents without a recognisable language; fill in the language where it is missing.

    Where no document has a language to learn from, only those without letters are left out.
    """
    languages = learn_languages(docs)
    if not languages:
        return docs.where(F.col("text").rlike(r"\pL")).select(*COLUMNS)
    judged = docs.select(*COLUMNS, predict_language(F.col("text"), languages).alias("found"))
    return judged.where(F.col("found.lang") != UNKNOWN).withColumn("lang", F.coalesce("lang", "found.lang")).select(*COLUMNS)


def drop_lines_seen_before(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document has, and documents of which nothing else is left."""
    kept = drop_repeated_lines(docs, carry=("lang", "source")).where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^ \t-\r]"))
    return kept.select(F.col("id").alias("doc_id"), "text", "lang", "source", F.length("text").cast("long").alias("n_chars"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, and one row of each document."""
    first = group_near_duplicates(docs).where("kept").select(F.col("id").alias("doc_id"))
    rows = docs.join(first, "doc_id", "left_semi").groupBy("doc_id").agg(F.max(F.struct(*COLUMNS)).alias("row"))
    return rows.select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to twice, so that sources weigh more alike; every document stays.

    Documents come in the order in which they are to be read, which keeps to the weights throughout.
    """
    plan = mix_sources(docs).select(F.col("id").alias("doc_id"), F.col("position").alias("_position"))
    return docs.select(*COLUMNS).join(plan, "doc_id").orderBy("_position", "doc_id").select(*COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each text, and whether they decode to it exactly."""
    pairs = BytePairs(spark, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))
    encoded = docs.select("doc_id", "text", pairs.encode(F.col("text")).alias("token_ids"))
    restored = pairs.decode(F.col("token_ids")) == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "token_ids", restored.alias("restored"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("repeated_lines", drop_lines_seen_before),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("mixing", mix_to_weights),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return what the last one gives."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), new_run_dir(spark, name))
    return docs
