"""Connected components of a large graph, by repeated contraction.

In every round each node points to the smallest node around it, and edges are redrawn
between the nodes pointed at. Node ids are digests, so their order is random and the graph
shrinks by a constant factor a round, whatever its shape. All rounds are joins and grouped
minima; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.shared import save_table


def connected_components(edges: DataFrame) -> DataFrame:
    """node and root for every node of edges (a, b); root is a node of the same component."""
    hops = []
    edges = save_table(edges.where("a <> b").select("a", "b").distinct(), "edges")
    while True:
        both = edges.union(edges.select("b", "a"))
        hop = save_table(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                         .select("node", F.least("node", "least").alias("root")), "hops")
        hops.append(hop)
        left = hop.select(F.col("node").alias("a"), F.col("root").alias("x"))
        right = hop.select(F.col("node").alias("b"), F.col("root").alias("y"))
        edges = save_table(edges.join(left, "a").join(right, "b").where("x <> y")
                           .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                           .distinct(), "edges")
        if edges.isEmpty():
            break
    found = hops.pop()
    while hops:
        later = found.select(F.col("node").alias("root"), F.col("root").alias("top"))
        found = hops.pop().join(later, "root", "left").select(
            "node", F.coalesce("top", "root").alias("root"))
    return found
