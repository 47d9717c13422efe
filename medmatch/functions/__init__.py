"""Reusable column expressions and small DataFrame helpers."""

from medmatch.functions.columns import (
    HASH_BUCKETS,
    NULL_TEXT,
    WHITESPACE_CLASS,
    WORD_RUN_PATTERN,
    dot,
    null_if_sentinel,
    safe_ratio,
    split_keep_inner,
    squared_norm,
    term_bucket,
)
from medmatch.functions.ranking import dense_index, top_k_per_group

__all__ = [
    "HASH_BUCKETS",
    "NULL_TEXT",
    "WHITESPACE_CLASS",
    "WORD_RUN_PATTERN",
    "dense_index",
    "dot",
    "null_if_sentinel",
    "safe_ratio",
    "split_keep_inner",
    "squared_norm",
    "term_bucket",
    "top_k_per_group",
]
