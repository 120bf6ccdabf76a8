"""Connected components of a graph whose edges lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.storage import Scratch


def components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest node that each node of `edges` (a, b) can reach.

    Returns node and component, one row per node that has an edge. Each round ties every node's
    neighbours to the smallest among them, which at least halves the longest path, until all
    edges lead straight to a component's smallest node. Edges stay distributed, only per-node
    minima are joined to them, and each round is written to `scratch`.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges, seen = scratch.table(edges), None
    while True:
        # Larger neighbours of each node move to the smallest node that it knows.
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Smaller neighbours and the node itself do the same.
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        moved = F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b"))
        tied = edges.join(low, "a").select(moved.alias("a"), F.col("low").alias("b"))
        edges = scratch.table(tied.distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
