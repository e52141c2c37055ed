"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node reachable from it (``component``), for every node of a link.

    ``links`` has the columns ``a`` and ``b`` (long), in either order. Rounds
    alternate between linking every node's larger neighbours to its smallest
    neighbour and linking its smaller neighbours to it, which turns each
    component into a star around its smallest node after a number of rounds
    that grows with the logarithm of the component's size. Each round is
    written to the checkpoint folder. A node's neighbours are never gathered:
    they meet their minimum by a join, which Spark can split.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    shape = None
    while True:
        # Large star: every larger neighbour of a node moves to the node's smallest neighbour, or to the node itself.
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Small star: a node and its smaller neighbours all move to the smallest of them.
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = moved.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == shape:
            break
        shape = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
