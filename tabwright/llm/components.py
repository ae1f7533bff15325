"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.common import staged


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (two bigint columns a and b).

    Each round hangs the larger neighbours of a node on its smallest neighbour, then the smaller
    ones; the number of rounds grows with the logarithm of the longest chain. Every round is a
    few aggregations and joins, written to a table; it ends when a round changes nothing.
    """
    tidy = lambda df: df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    state = lambda df: df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    edges = staged(tidy(links), "links")
    before, now = None, state(edges)
    while now != before:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        hung = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("low"))
        moved = hung.join(least, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = staged(tidy(moved.union(least)), "links")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
