"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzboard.sources.scratch import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; the smallest node names it.

    Every node takes the smallest label among its neighbours and then the label of its
    label, until nothing changes; the second step makes the number of rounds grow with the
    logarithm of the longest path. Each round is stored, so a lost executor costs one round.
    """
    both = stored(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"),
                                                                  F.col("a").alias("b")))
                       .distinct(), "edges")
    labels = stored(both.groupBy("a").agg(F.min("b").alias("_least"))
                        .select(F.col("a").alias("node"),
                                F.least("a", "_least").alias("component")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(
            F.min("component").alias("_near"))
        nearer = stored(labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("component").alias("_old"),
            F.least("component", "_near").alias("component")), "labels")
        if nearer.where("component < _old").isEmpty():
            return nearer.select("node", "component")
        jump = nearer.select(F.col("node").alias("_via"), F.col("component").alias("_next"))
        labels = stored(nearer.join(jump, nearer["component"] == jump["_via"])
                              .select("node", F.col("_next").alias("component")), "labels")
