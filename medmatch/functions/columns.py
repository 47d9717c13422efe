"""Column expressions shared by the operators.

Everything here returns a pyspark Column built from Spark SQL functions, so it
stays inside whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that an export writes for a missing value.
NULL_TEXT = "NULL"

# Unicode White_Space characters, as a regular-expression character class.
WHITESPACE_CLASS = (
    "[\\t\\n\\u000B\\f\\r \\u0085\\u00A0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)

# Maximal runs of Unicode letters and digits (general categories L and N).
WORD_RUN_PATTERN = "[\\p{L}\\p{N}]+"

# Number of hash buckets for hashed term frequencies (2^18).
HASH_BUCKETS = 262144


def split_keep_inner(text: Column, separator_regex: str) -> Column:
    """Split on a separator, dropping trailing empty pieces like Java's String.split.

    A text without any non-empty piece before the trailing separators keeps one
    empty piece, as Java does for the empty string.  A text made only of
    separators gives an empty array, as Java does.
    """
    stripped = F.regexp_replace(text, f"(?:{separator_regex})+\\z", "")
    pieces = F.split(stripped, separator_regex, -1)
    only_separators = text.rlike(f"\\A(?:{separator_regex})+\\z")
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(pieces)


def null_if_sentinel(value: Column) -> Column:
    """The export's literal NULL text becomes SQL null; anything else is kept verbatim."""
    return F.nullif(value, F.lit(NULL_TEXT))


def clock_seconds(text: Column) -> Column:
    """Seconds since 1970 of a ``YYYY-MM-DD hh:mm:ss`` text, without time zones; null if it is no such time."""
    number = lambda start: F.substring(text, start, 2).try_cast("int")
    seconds = F.unix_date(F.substring(text, 1, 10).try_cast("date")).cast("long") * 86400 + number(12) * 3600 + number(15) * 60 + number(18)
    return F.when(text.rlike(r"\A\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"), seconds)


def term_bucket(term: Column, buckets: int = HASH_BUCKETS) -> Column:
    """Non-negative bucket of a term: 32-bit Murmur3 (seed 42) of its UTF-8 bytes mod n."""
    return F.pmod(F.hash(term), F.lit(buckets)).cast("int")


def dot(a: Column, b: Column) -> Column:
    """Dot product of two numeric arrays, computed in double."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def squared_norm(a: Column) -> Column:
    """Sum of squares of a numeric array, computed in double."""
    return F.aggregate(
        a, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")
    )


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, or null when the denominator is zero or null."""
    return F.when(denominator != 0, numerator / denominator)
