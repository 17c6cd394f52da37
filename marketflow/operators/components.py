"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketflow.operators.iterative import cut_lineage


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` holds undirected links between the columns ``a`` and ``b``, of one
    orderable type.  The result has the columns ``node`` and ``component`` for
    every node with a link to another one; loops and repeated links are allowed.

    Each round hangs every node's neighbours on the smallest of them, first from
    above and then from below, until the links form stars around the smallest
    nodes.  The number of rounds grows with the logarithm of the longest chain.
    There is no limit on the rounds: the result is always complete.
    """
    edges = cut_lineage(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    while True:
        # Larger neighbours of each node move to its smallest neighbour (or to itself).
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = both.join(least, "u").where(F.col("v") > F.col("u")).select(
            F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        # Smaller neighbours, and the node itself, move to the smallest neighbour.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v"))
                                              .alias("u"), F.col("m").alias("v")).distinct()
        new = cut_lineage(small)
        if new.count() == edges.count() and new.join(edges, ["u", "v"], "left_anti").isEmpty():
            break
        edges = new
    hubs = edges.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(hubs)
