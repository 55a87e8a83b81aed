"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: ``links`` has columns ``a`` and ``b``, the result ``node`` and ``root``.

    Alternates two steps until nothing changes, each of which keeps every
    component connected and brings it closer to a star around its smallest node:
    link all larger neighbours of a node to the smallest node next to it, then do
    so for the smaller neighbours.  The number of steps grows with the logarithm
    of the longest chain.  Every step is written to the shared folder, so its
    lineage stays short.
    """

    def towards_least(edges: DataFrame, larger: bool) -> DataFrame:
        # a > b in every edge.
        around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        least = around.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        moved = around.join(least, "a")
        moved = moved.where("b > a") if larger else moved
        linked = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not larger:
            linked = linked.union(least.select("a", F.col("least").alias("b")))
        return linked.where("a > b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    now, before = state(edges), None
    while now != before and now[0]:
        edges = written(towards_least(towards_least(edges, True), False), "links")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
