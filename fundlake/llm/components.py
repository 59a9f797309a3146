"""Connected components of an undirected graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.sources.storage import materialize


def _with_lowest(edges: DataFrame) -> DataFrame:
    """Each edge ``a, b`` with the lowest node next to ``a``."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(lowest, "a").withColumn("low", F.least("low", "a"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (columns ``a``, ``b``).

    A component is named by its lowest node. Each round links the higher
    neighbours of every node to its lowest neighbour, then the lower ones, until
    the links no longer change; the number of rounds grows with the logarithm of
    the graph's size. Rounds are written to the shared checkpoint folder.
    Self-links and repeated links are fine; links with a null end are ignored.
    """
    edges = links.select("a", "b").filter("a is not null and b is not null").distinct()
    edges = materialize(edges, "links")
    nodes = edges.select("a").union(edges.select("b")).distinct()
    edges = edges.filter("a != b")
    before = None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_lowest(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b")
        stars = _with_lowest(down)
        small = stars.select(F.col("b").alias("a"), F.col("low").alias("b")).union(stars.select("a", F.col("low").alias("b")))
        edges = materialize(small.filter("a != b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
    return nodes.withColumnRenamed("a", "node").join(roots, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
