"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: columns ``node`` and ``root``.

    ``links`` has two columns of one orderable type. Links are rewired to ever
    smaller neighbours (alternating over all and over smaller neighbours) until
    every node points straight at its root, which takes a logarithmic number of
    passes whatever the length of chains. Every pass is an aggregate and an
    equi-join, so no neighbour list is ever gathered. NULL ends and loops are
    ignored; without links the result is empty.
    """
    a, b = links.columns
    edges = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("root"))).distinct())
    edges = materialize(edges)
    while True:
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = (both.where("root > node").join(least, "node")
                  .select(F.col("root").alias("node"), F.least("least", "node").alias("root")))
        # A node's own smallest neighbour becomes the meeting point of all its smaller ones.
        larger = larger.distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = (larger.join(least, "node")
                   .select(F.explode(F.array(F.struct("node", F.col("least").alias("root")),
                                             F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("e"))
                   .select("e.*").where("node != root").distinct())
        edges = materialize(smaller)
        parents = edges.select(F.col("root").alias("node")).distinct()
        repeated = edges.groupBy("node").count().where("count > 1").select("node")
        if edges.join(parents, "node", "left_semi").select("node").union(repeated).isEmpty():
            return edges
