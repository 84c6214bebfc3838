"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.config import Stager

#: More links than this are merged, not broadcast: in memory they take many times the file size that the planner sees.
BROADCAST_LINKS = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component): for each id of the edges (a, b), the smallest id that edges lead to.

    Every round hooks an id's larger neighbours, then its smaller ones, to the smallest id beside it. The
    edges turn into stars in a number of rounds that grows with the logarithm of the longest chain. Hot
    ids cost one partial aggregate per task. Each round is stored, so lineage stays short.
    """
    stages = Stager(edges.sparkSession, "components")
    links = stages.stage(
        edges.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links-0")
    before, done = None, 0
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before, done = state, done + 1
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        if state[0] > BROADCAST_LINKS:
            least = least.hint("merge")
        large = (
            both.filter(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .filter(F.col("a") != F.col("b")).distinct()
        )
        large = stages.stage(large, f"large-{done}")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        beside = least.hint("merge") if state[0] > BROADCAST_LINKS else least
        small = large.join(beside, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stages.stage(
            small.union(least.select("a", "m")).filter(F.col("a") != F.col("b")).distinct(), f"links-{done}")
