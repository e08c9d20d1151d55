"""Connected components of a table of links, by alternating large-star and small-star steps.

Each step links the neighbours of every node to the smallest of them (Kiveris et al., "Connected Components in
MapReduce and Beyond"). All steps are joins and minimum aggregates; neither nodes nor links leave the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tabfit.llm.storage import stored


def _star(neighbours: DataFrame, larger_only: bool) -> DataFrame:
    least = neighbours.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    linked = neighbours.join(least, "a")
    if larger_only:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
    return linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least).where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every node that ``links`` (columns a and b) joins to another."""
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = stored(_star(stored(_star(both, True), "links"), False), "links")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
