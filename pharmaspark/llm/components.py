"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pharmaspark.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, root) for every node of `links` (a, b) but the roots; root is the least node reachable.

    Alternates two steps until nothing changes: every node tells its larger
    neighbours, then its smaller ones, of the least neighbour it knows. The number of
    links never grows and the steps are logarithmic in the longest path. Least
    neighbours are pre-aggregated, so a node with very many links is no hot spot.
    """
    ordered = lambda df: df.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before, step = scratch.save("links-0", ordered(links)), None, 0
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1000003), F.sum(F.xxhash64("b") % 1000003)).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = scratch.save(f"least-{step}", both.groupBy("a").agg(F.min("b").alias("m")).select(
            "a", F.least("a", "m").alias("m")))
        large = scratch.save(f"large-{step}", links.select(F.col("b").alias("a"), F.col("a").alias("v")).join(
            least, "a").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())
        lesser = scratch.save(f"lesser-{step}", large.groupBy("a").agg(F.min("b").alias("m")))
        small = large.join(lesser, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = scratch.save(f"links-{step + 1}", ordered(small.unionByName(lesser.withColumnRenamed("m", "b"))))
        scratch.drop(f"links-{step}", f"least-{step}", f"large-{step}", f"lesser-{step}")
        before, step = now, step + 1
