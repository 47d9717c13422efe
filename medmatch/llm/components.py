"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medmatch.sources.tables import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``id, component`` for every id in the links ``a, b``; the component is its smallest id.

    In each round every id draws a number and joins the neighbour with the smallest, or stays if its own is smaller.
    Links between ids that joined the same one are done with, the others go on as links between those joined
    (randomised contraction; Bögeholz, Brand and Todor, 2020).  So each round has fewer links than the last, however
    long the chains are.  Rounds are written to the shared folder, so a lost executor costs one round.
    """

    def ordered(a: str, b: str) -> list:
        return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]

    def drawn(side: str):
        return F.struct(F.xxhash64(side, F.lit(len(rounds))).alias("draw"), F.col(side).alias("id"))

    rounds: list[DataFrame] = []
    links = stage(links.where("a <> b").select(*ordered("a", "b")).distinct(), "links")
    while not links.isEmpty():
        nearest = links.union(links.select("b", "a")).groupBy("a").agg(F.min(drawn("b")).alias("low"))
        joined = stage(nearest.select(F.col("a").alias("id"), F.least(drawn("a"), "low")["id"].alias("lead")), "joined")
        rounds.append(joined)
        lead = lambda side: joined.select(F.col("id").alias(side), F.col("lead").alias(f"lead_{side}"))
        left = links.join(lead("a"), "a").join(lead("b"), "b").where("lead_a <> lead_b")
        links = stage(left.select(*ordered("lead_a", "lead_b")).distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))

    found = rounds.pop()
    while rounds:
        later = found.select(F.col("id").alias("lead"), F.col("lead").alias("last"))
        found = stage(rounds.pop().join(later, "lead", "left").select("id", F.coalesce("last", "lead").alias("lead")), "joined")
    smallest = found.groupBy("lead").agg(F.min("id").alias("component"))
    return stage(found.join(smallest, "lead").select("id", "component"), "components")
