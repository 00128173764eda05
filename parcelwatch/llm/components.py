"""Connected components of an undirected graph, by contraction to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwatch.llm.storage import stored


def _attach_larger(edges: DataFrame) -> DataFrame:
    """Link every neighbour that is larger than a node to the least node of its neighbourhood."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _attach_smaller(edges: DataFrame) -> DataFrame:
    """Link a node and every neighbour that is smaller to the least of these neighbours."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    return down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (two columns); root is the least node of its component.

    The number of rounds grows with the logarithm of the longest chain. Only
    edges move, never a whole component.
    """
    edges = stored(edges.toDF("a", "b").where("a != b").distinct())
    before = None
    while True:
        edges = stored(_attach_smaller(_attach_larger(edges)).where("a != b").distinct())
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if state == before:
            roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.union(roots.select("root", "root").distinct())
        before = state
