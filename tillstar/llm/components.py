"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.scratch import Scratch


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest one."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b")))


def connected_components(edges: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """Columns ``node`` and ``root`` (the smallest node of its component) for
    every node of ``edges`` (a, b: long) other than the roots.

    Both steps take minima before they shuffle, and no step gathers a node's
    neighbours, so a node with very many links is no burden. The number of
    passes grows with the logarithm of the longest chain. Self-links, repeated
    links and links in both directions are fine; null ends are not.
    """
    current = scratch.keep(edges.where("a <> b").select("a", "b").distinct(), f"{name}-0")
    seen, turn = None, 0
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if state == seen or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen, turn = state, turn + 1
        stars = _small_star(_large_star(current)).where("a <> b").distinct()
        current = scratch.keep(stars, f"{name}-{turn}")
        scratch.drop(f"{name}-{turn - 1}")
