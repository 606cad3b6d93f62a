"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.session import checkpoint_dir


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Hang the neighbours of every node on the smallest of them.

    A large star moves the neighbours above the node, a small star those below
    it and the node itself. Both keep the components as they are.
    """
    ways = edges.select("a", "b")
    if large:
        ways = ways.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = ways.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    joined = ways.join(least, "a")
    moved = joined.filter(F.col("b") > F.col("a")) if large else joined
    moved = moved.select(F.col("b").alias("a"), F.col("root").alias("b"))
    if not large:
        moved = moved.union(least.select("a", F.col("root").alias("b")))
    return (moved.filter("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``: the smallest node that each node of an edge can reach.

    ``edges`` has columns ``a`` and ``b`` of one type with an order; direction, repeats and
    loops don't matter, and edges with a null end are ignored. Nodes without
    an edge are not returned. Large and small stars alternate until no edge
    moves; each step reads and writes a table of at most as many edges, and
    the smallest neighbour is found by partial aggregation, so a node with
    very many edges is no burden for one task.
    """
    checkpoint_dir(edges.sparkSession)
    edges = (edges.filter("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        edges = _stars(_stars(edges, large=True), large=False).checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
