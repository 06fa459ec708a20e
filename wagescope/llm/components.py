"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagescope.llm.stored import stored


def star(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger neighbours (large) or smaller ones and itself to its smallest neighbour."""
    if large:
        edges = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    lowest = edges.groupBy(F.col("node").alias("centre")).agg(F.min("low").alias("lowest"))
    lowest = lowest.withColumn("lowest", F.least("centre", "lowest"))
    linked = edges.join(lowest, edges.node == lowest.centre)
    if large:
        linked = linked.where("low > node").select(F.col("low").alias("node"), F.col("lowest").alias("low"))
    else:
        linked = linked.select(F.explode(F.array("low", "node")).alias("node"), F.col("lowest").alias("low"))
    return linked.where("node > low").distinct()


def components(edges: DataFrame) -> DataFrame:
    """node and its component's smallest node `low`, for every node of `edges` (node > low) but the smallest ones.

    Each step keeps the number of rows at that of the edges or below, and the number of steps grows with the logarithm
    of the longest chain.
    """
    seen = None
    while True:
        edges = stored(star(star(edges, large=True), large=False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low") % 1_000_000_007)).first()
        if now == seen:
            return edges
        seen = now
