"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.session import checkpoint_dir


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Each node with the least of itself and its neighbours."""
    return edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b, both long); the
    component is the least node that can be reached.

    Edges are re-hung onto ever smaller neighbours, first from larger ones,
    then from smaller ones, until every node hangs on the least of its
    component.  Each round is a few joins and aggregates over the edges; the
    number of rounds grows with the logarithm of the longest chain.
    Edges are checkpointed after each round.  No edges give no rows.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Larger neighbours of a node hang on its least neighbour.
        up = both.join(_least_neighbour(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # A node and its smaller neighbours hang on the least of them.
        least = _least_neighbour(up)
        edges = up.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").unionByName(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select("b", "b").toDF("node", "component").distinct())
        before = now
