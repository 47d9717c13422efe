"""Tokenising, lexicon segmentation, tagging and stop filters.

Segmentation is greedy longest match against the lexicon: text is cut at
Unicode white space (never emitted), and inside each piece the longest
lexicon term starting at the current code point is taken, or one code point
when none matches.  Two plans compute the same result:

* ``"broadcast"``: when the lexicon has at most ``max_broadcast_terms`` usable
  terms, they are shipped once to every executor as a trie in two flat arrays
  (see ``TermTrie``).  An Arrow-batched UDF finds the longest term at every
  position of many texts side by side; only the walk from token to token is
  sequential by nature, as each token decides where the next one starts.
* ``"join"``: for an unbounded lexicon, every candidate substring is matched
  against the lexicon with a join, the longest match per position is kept,
  and the walk is done per chunk.  A position is a chunk start when no match
  from an earlier position reaches past it (a running maximum), so every
  chunk is walked independently and chunks are short.

Tagging, stop-tag, stop-word and pattern filters are joins and column
predicates over ``(id, pos, term)`` rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medmatch.functions.columns import WHITESPACE_CLASS, WORD_RUN_PATTERN

# The segmentation UDF calls helpers of this module; pickling them by value
# lets executors run it without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tags removed before similarity and vectors: punctuation, pronoun, conjunction.
DEFAULT_STOP_TAGS = ("w", "r", "c")

# Default stop pattern: tokens starting with 小.
DEFAULT_STOP_PATTERN = "小.*?"

# Largest lexicon that is shipped to every executor for segmentation.
MAX_BROADCAST_TERMS = 2_000_000

# Code points segmented at a time in a task: about 40 bytes of working memory each.
SEGMENT_BATCH = 500_000

# Unicode white space, as code points.
_WHITESPACE = np.array([*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])


def tokenize_corpus(texts: DataFrame, id_col: str = "text_id", text_col: str = "text") -> DataFrame:
    """Lower-cased maximal runs of letters and digits, in order, repeats kept."""
    tokens = F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(WORD_RUN_PATTERN), 0)
    return texts.select(id_col, F.coalesce(tokens, F.array().cast("array<string>")).alias("tokens"))


def usable_terms(lexicon: DataFrame) -> DataFrame:
    """Distinct lexicon terms that can match: non-empty and free of white space."""
    return (
        lexicon.select("term")
        .where((F.length("term") > 0) & ~F.col("term").rlike(WHITESPACE_CLASS))
        .distinct()
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)


class TermTrie:
    """Terms as a trie in flat arrays: 9 bytes a node, and at most one node a code point of the terms.

    Node ``i`` is reached by the edge ``edges[i - 1]``, its parent's number and its code point in one integer.
    Nodes are numbered level by level, so the edges ascend and a child is found by binary search.  ``flags`` says
    whether a node ends a listed term and whether that token is to be left out.
    """

    LISTED, LEFT_OUT = 1, 2

    def __init__(self, edges: np.ndarray, flags: np.ndarray):
        self.edges, self.flags = edges, flags

    @classmethod
    def of(cls, terms: Iterable[tuple[str, int]]) -> TermTrie:
        """The trie of terms and their flags."""
        words, flags = zip(*terms, strict=True) if (terms := list(terms)) else ((), ())
        lengths = np.array([len(w) for w in words], np.int64)
        starts, points = np.cumsum(lengths) - lengths, _code_points("".join(words))
        node, levels, count = np.zeros(len(words), np.int64), [], 1
        for depth in range(lengths.max(initial=0)):
            alive = np.flatnonzero(lengths > depth)
            edges, place = np.unique(node[alive] << 21 | points[starts[alive] + depth], return_inverse=True)
            node[alive] = count + place
            levels.append(edges)
            count += len(edges)
        ends = np.zeros(count, np.uint8)
        np.bitwise_or.at(ends, node, np.array(flags, np.uint8))
        return cls(np.concatenate([np.zeros(0, np.int64), *levels]), ends)

    def longest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Length and flags of the longest listed term at each position, or of its single code point."""
        length, flags = np.ones(len(points), np.int64), np.zeros(len(points), np.uint8)
        at, node, depth = np.arange(len(points)), np.zeros(len(points), np.int64), 0
        while len(at) and len(self.edges):
            edge = node << 21 | points[at + depth]
            place = np.searchsorted(self.edges, edge)
            found = self.edges[np.minimum(place, len(self.edges) - 1)] == edge
            at, node, depth = at[found], place[found] + 1, depth + 1
            ends = (self.flags[node] & self.LISTED > 0) | (depth == 1)
            length[at[ends]], flags[at[ends]] = depth, self.flags[node[ends]]
            inside = at + depth < len(points)
            at, node = at[inside], node[inside]
        return length, flags

    def segment(self, texts: list[str], keep_unlisted: bool = True) -> pa.Array:
        """The tokens of each text.  White space separates tokens and is in no term, so none crosses texts."""
        joined = "\n".join(texts)
        points = _code_points(joined)
        length, flags = self.longest(points)
        kept = ~np.isin(points, _WHITESPACE) & (flags & self.LEFT_OUT == 0)
        if not keep_unlisted:
            kept &= flags & self.LISTED > 0
        steps, starts, i = length.tolist(), [], 0
        while i < len(steps):
            starts.append(i)
            i += steps[i]
        starts = np.array(starts, np.int64)
        starts = starts[kept[starts]]
        tokens = [joined[i:j] for i, j in zip(starts.tolist(), (starts + length[starts]).tolist(), strict=True)]
        bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, bounds), pa.int32()), pa.array(tokens, pa.string()))


def _batches(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Consecutive texts, null as empty, in lists of about ``SEGMENT_BATCH`` code points; a longer text is alone."""
    batch, size = [], 0
    for text in texts:
        text = text or ""
        if batch and size + len(text) > SEGMENT_BATCH:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text) + 1
    if batch:
        yield batch


def _segment_broadcast(
    docs: DataFrame, terms: DataFrame, text_col: str, removed: DataFrame | None = None, keep_unlisted: bool = True
) -> DataFrame:
    """Add ``terms``, leaving out the removed ones and, on request, those that the lexicon lacks."""
    flagged = terms.select("term", F.lit(TermTrie.LISTED).alias("flag"))
    if removed is not None:
        flagged = flagged.union(usable_terms(removed).select("term", F.lit(TermTrie.LEFT_OUT)))
    rows = flagged.groupBy("term").agg(F.bit_or("flag").alias("flags"))
    trie = TermTrie.of((row.term, row.flags) for row in rows.toLocalIterator())
    # Plain arrays: unlike functions, broadcast values of own classes need the package on every executor.
    shared = docs.sparkSession.sparkContext.broadcast((trie.edges, trie.flags))

    @F.arrow_udf("array<string>")
    def segment(texts: pa.Array) -> pa.Array:
        trie = TermTrie(*shared.value)
        parts = [trie.segment(batch, keep_unlisted) for batch in _batches(texts.to_pylist())]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.string()))

    return docs.withColumn("terms", segment(F.col(text_col)))


def _segment_join(docs: DataFrame, terms: DataFrame, id_cols: list[str], text_col: str) -> DataFrame:
    lengths = sorted(
        r.n for r in terms.select(F.length("term").alias("n")).where("n > 1").distinct().collect()
    )
    keys = [*id_cols, "_piece"]
    pieces = docs.select(
        *id_cols,
        F.posexplode(F.split(F.col(text_col), WHITESPACE_CLASS + "+")).alias("_piece", "_text"),
    ).where(F.length("_text") > 0)
    chars = pieces.select(*keys, "_text", F.explode(F.sequence(F.lit(1), F.length("_text"))).alias("_i"))
    best_len = F.lit(1)
    if lengths:
        candidates = chars.select(
            *keys,
            "_i",
            F.explode(
                F.array(*[
                    F.struct(F.lit(n).alias("n"), F.substring(F.col("_text"), F.col("_i"), n).alias("s"))
                    for n in lengths
                ])
            ).alias("_c"),
        ).select(*keys, "_i", F.col("_c.n").alias("_n"), F.col("_c.s").alias("term"))
        candidates = candidates.where(F.length("term") == F.col("_n"))
        matched = candidates.join(terms, "term", "left_semi")
        longest = matched.groupBy(*keys, "_i").agg(F.max("_n").alias("_best"))
        chars = chars.join(longest, [*keys, "_i"], "left")
        best_len = F.coalesce(F.col("_best"), F.lit(1))
    chars = chars.withColumn("_len", best_len)
    order = Window.partitionBy(*keys).orderBy("_i")
    reach = F.max(F.col("_i") + F.col("_len")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    chars = chars.withColumn("_cut", F.when(reach.isNull() | (reach <= F.col("_i")), 1).otherwise(0))
    chars = chars.withColumn("_chunk", F.sum("_cut").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    chunks = chars.groupBy(*keys, "_chunk").agg(
        F.first("_text").alias("_text"),
        F.array_sort(F.collect_list(F.struct("_i", "_len"))).alias("_steps"),
    )
    start = F.struct(
        F.element_at("_steps", 1).getField("_i").alias("next"),
        F.array().cast("array<struct<_i:int,_len:int>>").alias("taken"),
    )
    walked = F.aggregate(
        "_steps",
        start,
        lambda acc, x: F.when(
            x["_i"] == acc["next"],
            F.struct(
                (x["_i"] + x["_len"]).alias("next"),
                F.concat(acc["taken"], F.array(x)).alias("taken"),
            ),
        ).otherwise(acc),
    )
    tokens = chunks.select(*keys, "_chunk", "_text", F.explode(walked["taken"]).alias("_t")).select(
        *id_cols,
        "_piece",
        F.col("_t._i").alias("_i"),
        F.substring(F.col("_text"), F.col("_t._i"), F.col("_t._len")).alias("term"),
    )
    lists = tokens.groupBy(*id_cols).agg(
        F.array_sort(F.collect_list(F.struct("_piece", "_i", "term"))).alias("_toks")
    )
    lists = lists.select(*id_cols, F.transform("_toks", lambda t: t["term"]).alias("terms"))
    return docs.join(lists, id_cols, "left").withColumn(
        "terms", F.coalesce(F.col("terms"), F.array().cast("array<string>"))
    )


def segment_arrays(
    docs: DataFrame,
    lexicon: DataFrame,
    id_cols: list[str],
    text_col: str = "text",
    method: str = "auto",
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Add ``terms``: the greedy longest-match segmentation of ``text_col``."""
    terms = usable_terms(lexicon)
    if method == "auto":
        method = "broadcast" if terms.count() <= max_broadcast_terms else "join"
    if method == "broadcast":
        return _segment_broadcast(docs, terms, text_col)
    if method == "join":
        # The first id column names a row; others may be null and would not join.
        return _segment_join(docs, terms, id_cols[:1], text_col)
    raise ValueError(f"unknown segmentation method {method!r}")


def segment_with_lexicon(
    texts: DataFrame,
    lexicon: DataFrame,
    id_col: str = "text_id",
    text_col: str = "text",
    method: str = "auto",
) -> DataFrame:
    """One row per token: ``(id, pos, term)``, pos counting the text's tokens from 0."""
    seg = segment_arrays(texts.select(id_col, text_col), lexicon, [id_col], text_col, method)
    return seg.select(id_col, F.posexplode("terms").alias("pos", "term")).select(
        id_col, F.col("pos").cast("int").alias("pos"), "term"
    )


def tag_tokens(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Attach the resolved lexicon tag of each token; unknown terms get null."""
    tags = lexicon.select("term", "tag")
    cols = [c for c in tokens.columns] + ["tag"]
    return tokens.join(tags, "term", "left").select(*cols)


def _tag_kept(stop_tags, keep_untagged: bool = True) -> Column:
    tag = F.lower(F.col("tag"))
    listed = tag.isin(list(stop_tags))
    if keep_untagged:
        return F.col("tag").isNull() | ~listed
    return F.col("tag").isNotNull() & ~listed


def drop_stop_tags(tagged: DataFrame, stop_tags=DEFAULT_STOP_TAGS) -> DataFrame:
    """Remove tokens whose tag is in ``stop_tags``; untagged tokens stay."""
    return tagged.where(_tag_kept(stop_tags))


def drop_stopwords(tagged: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Remove every token exactly equal to a stop entry (case-sensitive, untrimmed)."""
    stops = stopwords.select(F.col("word").alias("term"))
    return tagged.join(stops, "term", "left_anti").select(*tagged.columns)


def drop_stop_patterns(tagged: DataFrame, pattern: str = DEFAULT_STOP_PATTERN) -> DataFrame:
    """Remove tokens that the regular expression matches from first to last character."""
    whole = f"\\A(?:{pattern})\\z"
    return tagged.where(~F.col("term").rlike(whole))


def filtered_token_lists(
    docs: DataFrame,
    lexicon: DataFrame,
    stopwords: DataFrame | None,
    key_cols: list[str],
    text_col: str = "text",
    stop_tags=DEFAULT_STOP_TAGS,
    keep_untagged: bool = True,
    method: str = "auto",
) -> DataFrame:
    """Segment, tag and filter each document into ``tokens`` in text order.

    Documents left without tokens keep an empty list.  Whether a token stays
    depends on its term alone, so while lexicon and stop list are small enough to
    ship, tokens are filtered where they are cut and nothing is shuffled.  Beyond
    that, token rows are joined to both lists and regrouped by the document key.
    """
    docs = docs.select(*key_cols, text_col)
    if method == "auto":
        listed = lexicon.count() + (stopwords.count() if stopwords is not None else 0)
        method = "broadcast" if listed <= MAX_BROADCAST_TERMS else "join"
    if method == "broadcast":
        removed = lexicon.where(~_tag_kept(stop_tags, keep_untagged)).select("term")
        if stopwords is not None:
            removed = removed.union(stopwords.select("word"))
        seg = _segment_broadcast(docs, usable_terms(lexicon), text_col, removed, keep_untagged)
        return seg.select(*key_cols, F.col("terms").alias("tokens"))
    seg = segment_arrays(docs, lexicon, key_cols, text_col, method)
    rows = seg.select(*key_cols, F.posexplode_outer("terms").alias("pos", "term"))
    rows = rows.join(lexicon.select("term", "tag"), "term", "left")
    keep = F.col("term").isNotNull() & _tag_kept(stop_tags, keep_untagged)
    if stopwords is not None:
        stops = stopwords.select(F.col("word").alias("term"), F.lit(True).alias("_stop"))
        rows = rows.join(stops, "term", "left")
        keep = keep & F.col("_stop").isNull()
    grouped = rows.groupBy(*key_cols).agg(
        F.array_sort(F.collect_list(F.when(keep, F.struct("pos", "term")))).alias("_kept")
    )
    return grouped.select(*key_cols, F.transform("_kept", lambda t: t["term"]).alias("tokens"))


def token_lines(token_lists: DataFrame, key_col: str, sep: str = "\t") -> DataFrame:
    """Each document's tokens joined by ``sep`` into one line."""
    return token_lists.select(key_col, F.array_join("tokens", sep).alias("line"))
