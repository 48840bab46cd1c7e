"""Connected components of a graph of links, by alternating star contraction.

Every round points each node's neighbours at the smallest node they know, first
the larger neighbours, then the smaller ones. Links only ever shrink towards
the smallest node of their component, and the number of rounds grows with the
logarithm of the component sizes. Links stay in Spark throughout; each round
is written to the checkpoint folder, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b") % F.lit(1 << 31)).alias("sum")).first()
    return row["n"], row["sum"] or 0


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(smallest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of the links (a, b); root is the smallest node of its component."""
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    state = _state(links)
    while state[0]:
        links = _smaller_to_smallest(_larger_to_smallest(links)).checkpoint()
        before, state = state, _state(links)
        if before == state:
            break
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
