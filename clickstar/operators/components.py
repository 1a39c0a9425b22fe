"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.session import discard, stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Join the larger neighbours of each node to its smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Join each node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` of every node of ``edges`` (a, b); the component is its smallest node.

    Large-star and small-star steps take turns until every node points at its
    component's smallest node.  Their number grows with the logarithm of the
    longest chain, and no node's neighbours are gathered in one place.
    """
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    before = None
    while True:
        stars = stored(_small_star(_large_star(edges)), "edges")
        discard(edges)
        edges = stars
        # Unchanged stars mean that no node has anything smaller to point at.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
