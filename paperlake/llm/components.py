"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.session import fresh_table


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them and the node.

    With ``larger_only`` only neighbours above the node move (large star);
    otherwise the node and its smaller neighbours do (small star). A node with
    very many neighbours is aggregated before the shuffle, and its rows in
    the join can be split by adaptive execution.
    """
    if larger_only:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    moved = edges.join(smallest, "a")
    if larger_only:
        return moved.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return (moved.select("b", "low").unionByName(moved.select(F.col("a").alias("b"), "low"))
            .select(F.col("b").alias("a"), F.col("low").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``edges (a, b)``; the component is its smallest id.

    Alternates large and small stars until the edges no longer change; each
    round is a table in the shared folder, so a lost executor costs one round
    at most. Ids must not be null.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    edges, before = fresh_table(edges), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component"))).distinct()
        before = state
        for larger_only in (True, False):
            edges = _to_smallest(edges, larger_only).filter("a > b").distinct()
        edges = fresh_table(edges)
