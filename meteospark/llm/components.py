"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.llm.runtime import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every end of the links (a, b).

    Alternates two steps until nothing changes: every node's larger neighbours are linked to
    its least neighbour, then its smaller ones are.  Each leaves the components as they are
    and shortens the paths in them, so the number of steps grows with the logarithm of the
    largest component.  Hot nodes are aggregated before they are joined.
    """

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before, now = None, state(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("least", "a").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(smaller, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
        edges = stored(small.unionByName(smaller.select("a", F.col("least").alias("b"))).distinct(), "edges")
        before, now = now, state(edges)
    # Every node but the least of its component now has one link, to that least one.
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
