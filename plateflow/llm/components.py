"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.llm.common import settle


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is its smallest node.

    Each step hangs neighbours onto the smallest node they can see: first the
    larger neighbours of every node, then the smaller ones. Chains shorten by
    a constant factor, so long chains need few steps. All work is joins and
    aggregations on node ids; no component is gathered anywhere. Links of a
    node with itself and null ids are ignored.
    """
    edges = settle(links.where(F.col("a") != F.col("b"))
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
        before = state
        edges = settle(_small_star(_large_star(edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node near it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (edges.select(F.col("b").alias("a"), F.col("a").alias("larger")).join(least, "a")
            .select(F.col("larger").alias("a"), F.col("least").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = (edges.join(least, "a").where(F.col("b") != F.col("least"))
             .select(F.col("b").alias("a"), F.col("least").alias("b")))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()
