"""Mix sources to target weights by temperature, and lay out which documents are read when.

A source's weight is its share of all tokens to the power of an exponent between 0 (all sources alike) and 1 (as they
come).  The exponent is found by bisection: the one that meets a target entropy, or the smallest that repeats no
source more often than allowed.  Each source then reads its documents in passes.  A pass takes the source's blocks in
a new random order, and the last one stops when the source's budget of tokens is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medmatch.sources.tables import stage

STEPS = 50


def count_words(text: Column) -> Column:
    """Words of a text, as a stand-in for its tokens; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def find_exponent(sources: DataFrame, max_passes: float, entropy: float | None) -> float:
    """Bisect the exponent over a table of sources with their ``share`` of all tokens.

    Sources of equal share count together, so what one task sees is a number of shares, not of documents.
    """
    alike = sources.groupBy("share").agg(F.count(F.lit(1)).alias("n")).agg(F.collect_list(F.struct("share", "n")).alias("all"))
    total = lambda value: F.aggregate("all", F.lit(0.0), lambda sum_, x: sum_ + x["n"] * value(x["share"]))

    def too_flat(t: Column) -> Column:
        if entropy is None:
            return F.pow(F.array_max("all")["share"] / F.array_min("all")["share"], 1 - t) > max_passes
        weights = total(lambda p: F.pow(p, t))
        return F.log(weights) - t * total(lambda p: F.pow(p, t) * F.log(p)) / weights > entropy

    def halve(state: Column, _: Column) -> Column:
        middle = (state["low"] + state["high"]) / 2
        flat = too_flat(middle)
        return F.struct(F.when(flat, middle).otherwise(state["low"]).alias("low"), F.when(flat, state["high"]).otherwise(middle).alias("high"))

    start = F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("high"))
    found = alike.where(F.size("all") > 0).select(F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, halve, lambda s: s["high"])).first()
    return found[0] if found else 1.0


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    max_passes: float = 2.0,
    entropy: float | None = None,
    budget: int | None = None,
    block_tokens: int = 1_000_000,
    seed: int = 0,
) -> DataFrame:
    """One row for each time that a document is read: ``id, source, pass, position, n_tokens, weight``.

    ``entropy`` (in nats) sets the target; without it, the mix is as even as ``max_passes`` allows, the most that a
    source may be read more often than the one read least.  ``budget`` is the number of tokens in all; without it,
    the smallest that reads every document at least once.  ``pass`` counts from 0.  ``position`` (0 to 1) is the
    document's place in its source's budget: reading by position keeps to the weights throughout.

    A null source is a source of its own.  Texts without words weigh nothing, and are read in each pass of their
    source; a source of nothing else is read once.  Rows that share an id are read one by one; rows without an id
    are left out.
    """
    counted = stage(
        docs.where(F.col(id_col).isNotNull()).select(
            F.col(id_col).cast("long").alias("id"), F.col(source_col).cast("string").alias("source"), count_words(F.col(text_col).cast("string")).alias("n_tokens")
        ),
        "counted",
    )
    totals = counted.groupBy("source").agg(F.sum("n_tokens").alias("tokens"))
    all_tokens = totals.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    shares = totals.withColumn("share", F.col("tokens") / F.lit(float(max(all_tokens, 1))))
    exponent = find_exponent(shares.where("share > 0"), max_passes, entropy)
    powered = shares.withColumn("power", F.when(F.col("share") > 0, F.pow("share", F.lit(exponent))).otherwise(0.0))
    sums = powered.agg(F.sum("power").alias("all"), F.max(F.when(F.col("power") > 0, F.col("tokens") / F.col("power"))).alias("whole")).first()
    scale = budget / sums["all"] if budget is not None and sums["all"] else sums["whole"] or 0.0
    # A budget of 0 stands for a source without words.
    tokens = F.when(F.col("power") > 0, F.greatest(F.round(F.col("power") * scale).cast("long"), F.lit(1) if budget is not None else F.col("tokens"))).otherwise(0)
    sources = stage(
        powered.select(
            "source",
            (F.col("power") / F.lit(sums["all"] or 1.0)).alias("weight"),
            tokens.alias("budget"),
            "tokens",
            F.greatest(F.ceil(F.col("tokens") / block_tokens), F.lit(1)).alias("blocks"),
        ),
        "sources",
    )

    same_source = F.col("d.source").eqNullSafe(F.col("s.source"))
    block = F.pmod(F.xxhash64("id", F.lit(seed)), "blocks").alias("block")
    dealt = counted.alias("d").join(sources.alias("s"), same_source).select("d.*", block)
    passes = F.greatest(F.ceil(F.col("budget") / F.greatest("tokens", F.lit(1))), F.lit(1)) - 1
    blocks = (
        dealt.groupBy("source", "block").agg(F.sum("n_tokens").alias("in_block")).alias("d")
        .join(sources.alias("s"), same_source)
        .select("d.*", "weight", "budget", F.explode(F.sequence(F.lit(0).cast("long"), passes)).alias("pass"))
        .selectExpr("*", f"sum(in_block) over (partition by source order by pass, xxhash64({seed}, pass, block), block) - in_block as before")
        .where("before < budget or budget = 0")
    )
    blocks = stage(blocks, "blocks")
    read = dealt.alias("d").join(blocks.alias("s"), same_source & (F.col("d.block") == F.col("s.block"))).select("d.*", "s.weight", "s.budget", "s.pass", "s.before")
    placed = read.selectExpr("*", f"before + sum(n_tokens) over (partition by source, block, pass order by xxhash64({seed}, pass, id), id rows unbounded preceding) - n_tokens as at")
    return placed.where("at < budget or budget = 0 or n_tokens = 0").select(
        "id", "source", F.col("pass").cast("int").alias("pass"), F.coalesce(F.least(F.col("at") / F.nullif("budget", F.lit(0)), F.lit(1.0)), F.lit(0.0)).alias("position"), "n_tokens", "weight"
    )
