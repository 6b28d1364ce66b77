"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links (a, b)``, the component being its smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, on the smallest node it
    sees. Stars form in few rounds even along chains, and no round gathers a node's neighbours in
    one place: minima are aggregated before they are shuffled.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    while True:
        both = edges.union(edges.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")))  # apart from the rows, so that those of one node can be spread
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        parent = large.groupBy("a").agg(F.min("b").alias("m"))
        small = stored(large.join(parent, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .union(parent.select("a", F.col("m").alias("b"))).where("a <> b")
                       .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
        # Only stars are left once no node has two parents and no parent has one.
        loose = (small.groupBy("a").count().where("count > 1").select("a")
                 .union(small.select(F.col("b").alias("a")).join(small.select("a"), "a", "left_semi")))
        if loose.isEmpty():
            return small.select(F.col("a").alias("node"), F.col("b").alias("component")).union(small.select("b", "b").distinct())
        edges = small
