"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.session import checkpoint_root


def connected(edges: DataFrame) -> DataFrame:
    """(node, component) for the nodes of (a, b): the smallest node that each one reaches.

    Works by turns on every node's larger and smaller neighbours, tying them to
    the smallest, until nothing changes. Only minima are gathered per node, so a
    node may have any number of edges. The smallest node of a component is not
    listed; without edges there are no rows.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
