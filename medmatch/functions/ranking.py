"""Ordering helpers that stay distributed.

``dense_index`` numbers rows 0..n-1 in a total order without funnelling the
table through one partition: the rows are range-partitioned on the key,
sorted inside each partition and stored once in the shared folder, so the
range bounds cannot shift between the two passes.  Each
row's place inside its partition comes from ``monotonically_increasing_id``
(partition id in the upper bits, row number in the lower 33 bits) and the
partition's starting offset from a running sum over one count per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medmatch.sources.tables import stage


# Scores that agree to this many decimals rank as ties.  Sums of products
# arrive in shuffle order, so mathematically equal scores (of identical
# documents, say) can differ in their last bits; rounding before ordering keeps
# the tie-break by key deterministic.  Reported scores are not rounded.
SCORE_TIE_DIGITS = 12


def tie_rounded(score: Column) -> Column:
    """The ordering key of a floating-point score."""
    return F.round(score, SCORE_TIE_DIGITS)


def dense_index(
    df: DataFrame,
    order_col: str,
    index_col: str = "idx",
    partitions: int | None = None,
) -> DataFrame:
    """Append a zero-based position of each row when sorted by ``order_col``.

    ``order_col`` must be unique; string keys sort by Unicode code point.
    The result does not depend on the input's partitioning or file order.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n_parts, F.col(order_col))
        .sortWithinPartitions(order_col)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    ranged = stage(ranged, "dense-index")
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so this small window is bounded by the partition count.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(index_col, (F.col("_offset") + local).cast("int"))
        .drop("_part", "_mono", "_offset")
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order_by: list[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first k rows of each group in the given order, numbered 1..k.

    Spark plans a partial per-partition limit before the shuffle for this
    shape (row_number filtered by a constant), so only k rows per group and
    partition travel.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
