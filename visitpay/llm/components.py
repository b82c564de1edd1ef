"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitpay.llm.tables import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    return (both.where("b > a").join(least, "a").where("b != m")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them (``a`` > ``b``)."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    others = (edges.join(least, "a").where("b != m")
              .select(F.col("b").alias("a"), F.col("m").alias("b")))
    return others.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of the links ``a``-``b``: the smallest node it reaches.

    Links may repeat, go either way and join a node to itself.  Returns ``id`` and
    ``component`` for nodes other than the component's own smallest.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        edges = stored(_small_star(_large_star(edges)), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
