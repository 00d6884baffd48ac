"""Connected components of links, found by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.session import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``component``.

    ``links`` has two columns of whole numbers; direction, repeats and links to oneself don't
    matter. Each step hangs a node's larger neighbours, then its smaller ones, on the smallest
    neighbour of all, until every node hangs on its component's smallest. The number of steps
    grows with the logarithm of the longest path. Minima combine before the shuffle, and joins
    on a node with many links can be split, so a component may hold any share of all nodes.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
    edges = materialize(edges.filter("node > component").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        lowest = both.groupBy("node").agg(F.least("node", F.min("component")).alias("lowest"))
        hung = both.join(lowest, "node").filter("component > node").select(F.col("component").alias("node"), F.col("lowest").alias("component"))
        lowest = hung.groupBy("node").agg(F.min("component").alias("lowest"))
        moved = hung.join(lowest, "node").filter("component > lowest").select(F.col("component").alias("node"), "lowest")
        edges = materialize(moved.union(lowest).toDF("node", "component").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("component").alias("node"), "component").distinct()
    return edges.unionByName(roots)
