"""Byte-level byte-pair encoding and decoding with a given table of ranks.

A text is split by a pattern, and each distinct piece of a batch is encoded once: starting from single bytes, the
neighbours whose union has the lowest rank are merged until no union has a rank.  Decoding joins the tokens' bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Mapping
from functools import cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from medmatch.llm.pair_merges import PairMerges

#: Unicode white space.
_S = r"\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
#: Contractions, letters, digits, other signs (each with a space before it), and white space.
SPLIT_PATTERN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_S}\p{{L}}\p{{N}}]+|[{_S}]+(?![^{_S}])|[{_S}]+"
#: Texts worked on at a time.
SLICE = 500


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


def merges_of_ranks(ranks: Mapping[bytes, int]) -> PairMerges:
    """Two tokens are joined wherever their union is a token, in the order of its rank."""
    splits = ((token[:i], token[i:], rank) for token, rank in ranks.items() for i in range(1, len(token)))
    return PairMerges((ranks[a], ranks[b], rank, rank) for a, b, rank in splits if a in ranks and b in ranks)


@cache
def _pattern() -> regex.Pattern:
    return regex.compile(SPLIT_PATTERN)


class BytePairs:
    """Column expressions that encode text and decode token ids."""

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        tokens = [b""] * (1 + max(ranks.values(), default=-1))
        for token, rank in ranks.items():
            tokens[rank] = token
        single = np.array([ranks.get(bytes([i]), -1) for i in range(256)], np.int64)
        # All have the fixed size of the vocabulary, a few megabytes at most.
        self._shared = spark.sparkContext.broadcast((tokens, single, merges_of_ranks(ranks)))
        self._hex_tokens = ",".join(token.hex() for token in tokens)

    def encode(self, text: Column) -> Column:
        """Token ids of a whole text as ``array<int>``; a null or empty text has none."""
        shared = self._shared

        def encode_part(texts: pa.Array) -> pa.Array:
            tokens, single, merges = shared.value
            found = [_pattern().findall(text) if text else [] for text in texts.to_pylist()]
            flat = pa.array(chain.from_iterable(found), pa.string()).dictionary_encode()
            pieces = flat.dictionary.cast(pa.binary())
            # Most pieces are tokens themselves; only the others are merged.
            whole = pc.index_in(pieces, value_set=pa.array(tokens, pa.binary()))
            known, merged = whole.is_valid().to_numpy(zero_copy_only=False), pieces.filter(whole.is_null())
            data = np.frombuffer(b"".join(merged.to_pylist()), np.uint8)
            ids, of_piece = merges.merge(single[data], pc.binary_length(merged).to_numpy().astype(np.int64))
            ids = np.concatenate((whole.drop_null().to_numpy(), ids))
            order = np.argsort(np.concatenate((np.flatnonzero(known), np.flatnonzero(~known)[of_piece])), kind="stable")
            sizes = np.ones(len(pieces), np.int64)
            sizes[~known] = np.bincount(of_piece, minlength=len(merged))
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(ids[order], pa.int32()))
            found_tokens = lists.take(flat.indices)
            places = pa.array([0, *accumulate(map(len, found))])
            return pa.ListArray.from_arrays(_bounds(found_tokens).take(places).cast(pa.int32()), found_tokens.flatten())

        @F.arrow_udf("array<int>")
        def encode_texts(texts: pa.Array) -> pa.Array:
            return _by_parts(texts, encode_part)

        return encode_texts(text.cast("string"))

    def decode(self, ids: Column) -> Column:
        """The bytes that token ids stand for, joined; null ids give no bytes."""
        token = F.split(F.lit(self._hex_tokens), ",")
        pieces = F.transform(F.coalesce(ids, F.array().cast("array<int>")), lambda i: token[i])
        return F.unhex(F.array_join(pieces, ""))


def _by_parts(column: pa.Array, work: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Apply ``work`` to a few texts at a time, which bounds the memory for their pieces."""
    done = pa.concat_arrays([work(column.slice(i, SLICE)) for i in range(0, max(1, len(column)), SLICE)])
    # Workers outlive their task, and what Arrow keeps for them adds up.
    pa.default_memory_pool().release_unused()
    return done


def _bounds(lists: pa.Array) -> pa.Array:
    """Where each list starts in the flattened array, and the end."""
    return pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(pc.list_value_length(lists).cast(pa.int64()))])
