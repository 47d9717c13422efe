"""Group documents whose word shingles largely agree.

Every document gets a HyperMinHash: the smallest hash in each of many buckets, stored as its count of leading zeros
and a few mantissa bits.  Bands of those registers propose pairs, an estimate of the Jaccard similarity that allows
for chance collisions thins them out, and the full shingle sets confirm what is left.

Documents with equal shingle sets count as one from the start.  A band that many documents share is never expanded
into pairs.  Each member is compared with one document of the band, picked at random, and its most similar pick is
confirmed.  Members far from the pick are compared with the rest of the band by their registers.  What is still apart
then, but not far from the same documents, is compared by full sets.  Both happen within blocks of bounded size, which
report one link for each document and component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from medmatch.llm.components import connected_components
from medmatch.llm.hashing import Words, hash_runs, hash_words, scramble
from medmatch.sources.tables import stage

#: 40 bands of 6 registers miss a pair at similarity 0.75 with a probability of 0.0004, and one at 0.8 of 0.000005.
BANDS, ROWS = 40, 6
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
EMPTY = np.uint16(0xFFFF)
#: Registers without a value take that of the first one in their own random order that has one (optimal densification,
#: Shrivastava, 2017); else short texts would match on what few registers they have.
DONORS = np.stack([np.random.default_rng(i).permutation(REGISTERS) for i in range(REGISTERS)])
#: Texts worked on at a time in a task, and documents in a block, about.
SLICE, BLOCK = 500, 1000


def shingle_hashes(words: Words, size: int) -> Iterator[np.ndarray]:
    """Distinct shingle hashes of each text, ascending; a text of fewer words is one shingle."""
    length = np.diff(words.bounds)
    first, hashes = hash_runs(words, size)
    at = np.searchsorted(first, words.bounds)
    short = {}
    for k in range(1, size):
        starts, runs = hash_runs(words, k)
        for i in np.flatnonzero(length == k):
            short[i] = runs[np.searchsorted(starts, words.bounds[i])][None]
    for i in range(len(length)):
        yield short[i] if i in short else np.unique(hashes[at[i] : at[i + 1]])


def registers(shingles: np.ndarray) -> np.ndarray:
    """The HyperMinHash of a set of hashes: leading zeros and mantissa of the smallest value in each bucket."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(least, (shingles % np.uint64(REGISTERS)).astype(np.int64), scramble(shingles))
    # 53 bits convert to a float exactly; its exponent gives the zeros, its top bits the mantissa.
    number = np.maximum(least >> np.uint64(11), np.uint64(1)).astype(np.float64).view(np.int64)
    zeros = 52 - ((number >> 52) - 1023)
    mantissa = (number >> (52 - MANTISSA_BITS)) & ((1 << MANTISSA_BITS) - 1)
    packed = (zeros << MANTISSA_BITS | mantissa).astype(np.uint16)
    empty = least == np.iinfo(np.uint64).max
    packed[empty] = EMPTY
    if 0 < (gaps := np.flatnonzero(empty)).size < REGISTERS:
        donors = DONORS[gaps]
        packed[gaps] = packed[donors[np.arange(len(gaps)), (~empty)[donors].argmax(axis=1)]]
    return packed


def estimate_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard estimates of rows of registers, less what chance collisions add."""
    ratio = size_a / size_b
    # Expected share of equal registers of disjoint sets (Yu and Weber, HyperMinHash, 2017).
    chance = 0.169919 * 4 * ratio / (1 + ratio) ** 2 / 2**MANTISSA_BITS
    return np.clip(((a == b).mean(axis=1) - chance) / (1 - chance), 0, 1)


def _by_slices(df: DataFrame, work: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``work`` to a few rows at a time; only those are ever held as Python strings."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), SLICE):
                yield pa.RecordBatch.from_pandas(work(batch.slice(i, SLICE).to_pandas()), arrow_schema, preserve_index=False)
            # Workers outlive their task, and what Arrow keeps for them adds up.
            pa.default_memory_pool().release_unused()

    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(apply, schema)


def _signatures(docs: DataFrame, shingle: int) -> DataFrame:
    def sign(part: pd.DataFrame) -> pd.DataFrame:
        rows = [
            (key, len(s), xxhash.xxh3_128_digest(s.tobytes()), registers(s).tobytes()) if len(s) else (key, 0, None, None)
            for key, s in zip(part["id"], shingle_hashes(hash_words(part["text"], lower=True), shingle), strict=True)
        ]
        return pd.DataFrame(rows, columns=["id", "n_shingles", "shingle_set", "registers"])

    return _by_slices(docs, sign, "id long, n_shingles long, shingle_set binary, registers binary")


def _judge(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The estimated similarity of rows of registers, and the highest that it may be: 4 standard errors more."""
    low, high = np.minimum(size_a, size_b), np.maximum(size_a, size_b)
    estimate = estimate_similarity(a, b, low, high)
    error = 4 * np.sqrt(np.maximum(estimate * (1 - estimate), 0.01) / np.minimum(high, REGISTERS))
    return np.minimum(estimate, low / high), np.minimum(estimate + error, low / high)


def _unpacked(packed: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.uint16).reshape(-1, REGISTERS)


def _judged(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """Pairs ``a, b`` with their ``estimate`` and the highest ``similarity`` that they may have."""

    @F.pandas_udf("estimate double, similarity double")
    def judge(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.DataFrame:
        estimate, highest = _judge(_unpacked(a), _unpacked(b), size_a.to_numpy(), size_b.to_numpy())
        return pd.DataFrame({"estimate": estimate, "similarity": highest})

    side = lambda x: signed.select(F.col("id").alias(x), F.col("registers").alias(f"r{x}"), F.col("n_shingles").alias(f"n{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", judge("ra", "rb", "na", "nb").alias("judged")).select("a", "b", "judged.*")


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets agree as far as asked."""

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        sides = (shingle_hashes(hash_words(part[x], lower=True), shingle) for x in ("text_a", "text_b"))
        shared = [(len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)) for a, b in zip(*sides, strict=True)]
        return part.loc[[100 * n >= percent * (total - n) for n, total in shared], ["a", "b"]]

    side = lambda x: texts.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}"))
    return _by_slices(pairs.select("a", "b").join(side("b"), "b").join(side("a"), "a"), compare, "a long, b long")


def _in_blocks(members: DataFrame, group: str) -> DataFrame:
    """Lay out each group's ``apart`` members against all its members, in cells ``row, column`` of bounded size.

    A member is in one row of cells as one of all.  Those apart are also in one column, where ``asks`` is true.  There
    are as many columns as those apart need, so few of them cost a large group few copies.
    """
    blocks = lambda n: F.ceil(n / BLOCK)
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.count_if("apart").alias("n_apart")).where("n > 1 and n_apart > 0")
    # Written first, so that Spark knows its size: if small, members are joined where they are, not moved to their group.
    sizes = stage(sizes.select(group, blocks(F.col("n")).alias("rows"), blocks(F.col("n_apart")).alias("columns")), "sizes")
    own, every = lambda n: F.pmod(F.xxhash64("id"), n), lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    cell = lambda row, column, asks: F.struct(row.alias("row"), column.alias("column"), F.lit(asks).alias("asks"))
    among_all = F.transform(every("columns"), lambda x: cell(own("rows"), x, False))
    asking = F.transform(every("rows"), lambda x: cell(x, own("columns"), True))
    cells = F.explode(F.when(F.col("apart"), F.concat(among_all, asking)).otherwise(among_all)).alias("cell")
    return members.join(sizes, group).select(*members.columns, cells).select(*members.columns, "cell.*").drop("apart")


def _near_within(members: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b, similarity`` that connect whatever may be linked in a band, given ``band, id, apart``.

    Those apart are compared with all members.  A block reports no pair that others of its pairs already connect.
    """

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        pairs = []
        ones, rest = cell[cell["asks"]], cell[~cell["asks"]]
        if len(ones) and len(rest):
            ids, others, sizes, part = rest["id"].to_numpy(), _unpacked(rest["registers"]), rest["n_shingles"].to_numpy(), np.arange(len(rest))
            for key, own, size in zip(ones["id"], _unpacked(ones["registers"]), ones["n_shingles"], strict=True):
                highest = _judge(own[None], others, np.full(len(rest), size), sizes)[1]
                linked = np.flatnonzero((highest >= percent / 100) & (ids != key))
                parts, first = np.unique(part[linked], return_index=True)
                pairs += [(key, ids[i], highest[i]) for i in linked[first] if part[i] != part[ids == key].max(initial=-1)]
                part[np.isin(part, parts) | ((ids == key) & (len(parts) > 0))] = parts.min(initial=len(rest))
        return pd.DataFrame(pairs, columns=["a", "b", "similarity"]).astype({"a": np.int64, "b": np.int64, "similarity": float})

    cells = _in_blocks(members, "band").join(signed.select("id", "n_shingles", "registers"), "id")
    return cells.groupBy("band", "row", "column").applyInPandas(compare, "a long, b long, similarity double")


def _links_within(clusters: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links between components of the same cluster, given ``cluster, component, id``.

    The documents outside a cluster's largest component are compared with all others of the cluster, a block of the
    ones against a block of the others.  For each of them, one link to each component in the block is enough.
    """
    sizes = clusters.groupBy("cluster", "component").agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("cluster").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count(F.lit(1)).alias("parts"))
    split = clusters.join(main.where("parts > 1"), "cluster").select("cluster", "component", "id", (F.col("component") != F.col("main")).alias("apart"))
    cells = _in_blocks(stage(split, "clusters"), "cluster").join(texts, "id")

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        links = []
        ones, rest = cell[cell["asks"]], cell[~cell["asks"]]
        if not len(ones) or not len(rest):
            return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)
        sets = list(shingle_hashes(hash_words(rest["text"], lower=True), shingle))
        sizes, every = np.array([len(x) for x in sets]), np.concatenate(sets)
        ids, components = rest["id"].to_numpy(), rest["component"].to_numpy()
        order = np.argsort(every, kind="stable")
        ordered, owner = every[order], np.repeat(np.arange(len(sets)), sizes)[order]
        for key, component, own in zip(ones["id"], ones["component"], shingle_hashes(hash_words(ones["text"], lower=True), shingle), strict=True):
            low, high = np.searchsorted(ordered, own, "left"), np.searchsorted(ordered, own, "right")
            n = high - low
            at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            shared = np.bincount(owner[at], minlength=len(sets))
            linked = np.flatnonzero((100 * shared >= percent * (len(own) + sizes - shared)) & (components != component))
            _, first = np.unique(components[linked], return_index=True)
            links += [(key, ids[i]) for i in linked[first]]
        return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

    return cells.groupBy("cluster", "row", "column").applyInPandas(compare, "a long, b long")


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 75) -> DataFrame:
    """Link documents that share at least ``percent`` of their distinct shingles, and follow the links.

    A shingle is ``shingle`` consecutive words with A-Z in lower case; a text of fewer words is one shingle.  Returns
    ``id, n_shingles, component_id, kept`` for each row with an id: the component is the smallest id that links lead
    to, and ``kept`` marks the document that has it.  Null texts and texts without words have no shingles and stand
    alone; rows that share an id get the same component; other columns play no part.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = stage(_signatures(texts, shingle), "signatures")
    # Size and registers follow from the set.
    same = F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers")
    classes = stage(signed.where("shingle_set is not null").groupBy("shingle_set").agg(*same), "classes")

    width = 2 * ROWS
    piece = lambda i: F.substring("registers", i * width + 1, width)
    bands = (
        classes.select("id", F.explode(F.array(*(F.when(piece(i) != F.lit(b"\xff" * width), F.xxhash64(F.lit(i), piece(i))) for i in range(BANDS)))).alias("band"))
        .where("band is not null")
    )
    picked = bands.groupBy("band").agg(F.min(F.struct(F.xxhash64("id", "band").alias("draw"), "id"))["id"].alias("a"), F.count(F.lit(1)).alias("n"))
    picked = stage(picked.where("n > 1").select("band", "a"), "bands")
    pairs = stage(bands.join(picked, "band").where("id <> a").select("a", F.col("id").alias("b")).distinct(), "pairs")
    judged = stage(_judged(pairs, classes), "judged")
    # By the triangle inequality of the Jaccard distance, whatever is linked to a document linked to the pick is at
    # least this similar to the pick.
    close = F.col("similarity") >= 2 * percent / 100 - 1
    # That does not hold for members less similar to the pick: one may be close to it and its link far from it.
    loose = judged.where(F.col("estimate") < percent / 100).select("a", F.col("b").alias("id"), (~close).alias("apart"))
    loose = stage(bands.join(picked, "band").join(loose, ["a", "id"]).select("band", "id", "apart"), "loose")
    near = judged.where(close).select("a", "b", "similarity").union(_near_within(loose, classes, percent))
    near = stage(near, "near")
    involved = near.select(F.col("a").alias("id")).union(near.select("b")).distinct()
    # The ids grow with the corpus, so they are never broadcast.
    texts = stage(texts.join(involved.hint("merge"), "id", "left_semi").dropDuplicates(["id"]), "texts")

    closest = near.groupBy("b").agg(F.max(F.struct("similarity", "a")).alias("best")).where(F.col("best.similarity") >= percent / 100)
    links = stage(_confirmed(closest.select(F.col("best.a").alias("a"), "b"), texts, shingle, percent), "links")
    component = connected_components(links)
    clusters = connected_components(near).select("id", F.col("component").alias("cluster")).join(component, "id", "left")
    clusters = stage(clusters.select("cluster", F.coalesce("component", "id").alias("component"), "id"), "clusters")
    component = connected_components(links.union(_links_within(clusters, texts, shingle, percent)))

    lead = classes.join(component, "id", "left").select("shingle_set", F.coalesce("component", "id").alias("component_id"))
    return signed.join(lead, "shingle_set", "left").select(
        "id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"), (F.coalesce("component_id", "id") == F.col("id")).alias("kept")
    )
