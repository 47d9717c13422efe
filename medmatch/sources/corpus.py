"""Readers for the text-side inputs: sentence corpus, rating lines, stop list, lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medmatch.functions.columns import split_keep_inner

INT_PATTERN = "\\A[+-]?[0-9]+\\z"
DECIMAL_PATTERN = "\\A[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?\\z"


def read_token_corpus(lines: DataFrame) -> DataFrame:
    """One token list per line, split on single spaces (Java ``split(" ")`` rules).

    A double space gives an empty token, trailing empty tokens are dropped, an
    empty line is one empty token and a line of spaces is an empty list.  Tabs
    are ordinary characters.
    """
    return lines.select(
        F.col("line_no").cast("long").alias("line_no"),
        split_keep_inner(F.col("line"), " ").alias("tokens"),
    )


def read_rating_triples(lines: DataFrame) -> DataFrame:
    """Typed ``(user, item, rating)`` rows from ``user::item::rating[::...]`` lines.

    Lines with fewer than three fields, a user or item that is not a decimal
    integer fitting 32 bits, or a rating that is not a finite decimal number
    are dropped rather than failing the job.
    """
    fields = lines.select(
        F.col("line_no").cast("long").alias("line_no"),
        F.split(F.col("line"), "::", -1).alias("_f"),
    )
    raw_user = F.get(F.col("_f"), 0)
    raw_item = F.get(F.col("_f"), 1)
    raw_rating = F.get(F.col("_f"), 2)
    typed = fields.where(F.size("_f") >= 3).select(
        "line_no",
        F.when(raw_user.rlike(INT_PATTERN), raw_user.try_cast("int")).alias("user"),
        F.when(raw_item.rlike(INT_PATTERN), raw_item.try_cast("int")).alias("item"),
        F.when(raw_rating.rlike(DECIMAL_PATTERN), raw_rating.try_cast("double")).alias("rating"),
    )
    finite = (~F.isnan("rating")) & (F.abs("rating") < F.lit(float("inf")))
    return typed.where(
        F.col("user").isNotNull() & F.col("item").isNotNull() & F.col("rating").isNotNull() & finite
    )


def read_stopwords(words: DataFrame, column: str = "word") -> DataFrame:
    """The stop list as a set of exact, untrimmed entries."""
    return words.select(F.col(column).alias("word")).where(F.col("word").isNotNull()).distinct()


def read_lexicon(lexicon: DataFrame) -> DataFrame:
    """One ``(term, tag, freq)`` per distinct term, tags in lower case.

    A term's row is the one with the highest freq (null below any number);
    ties go to the smallest lower-cased tag.
    """
    chosen = F.min(
        F.struct(
            F.col("freq").isNull().alias("freq_missing"),
            (-F.col("freq")).alias("neg_freq"),
            F.col("tag").isNull().alias("tag_missing"),
            F.lower("tag").alias("tag"),
            F.col("freq").alias("freq"),
        )
    )
    resolved = lexicon.where(F.col("term").isNotNull()).groupBy("term").agg(chosen.alias("_c"))
    return resolved.select(
        "term", F.col("_c.tag").alias("tag"), F.col("_c.freq").cast("long").alias("freq")
    )
