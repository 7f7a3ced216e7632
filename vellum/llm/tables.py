"""Intermediate tables of long jobs and connected components of links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.session import stored

#: Materialized tables of up to this many short rows may be broadcast.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcast if it has at most ``rows`` rows; else Spark chooses the join."""
    return F.broadcast(table) if table.count() <= rows else table


def components(links: DataFrame) -> DataFrame:
    """Connected components of the undirected ``links(a, b)``: ``node, component`` (its smallest node).

    Every round points each node's larger neighbours, then each node itself, to the smallest
    neighbour, until only stars are left; the number of rounds grows with the logarithm of the
    longest chain. Neighbourhoods are only aggregated and joined, never gathered, and each
    round's links are written to the shared folder. Nodes without links have no row.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("low"))

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = smallest(both).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        low = smallest(large)
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        following = stored(small.unionAll(low.select("a", F.col("low").alias("b"))).distinct(), "links")
        # Stars: no node is both a centre and a member, and no member has two centres.
        members = following.groupBy("a").agg(F.count("*").alias("n"), F.min("b").alias("b"))
        open_ends = reduce(DataFrame.unionAll, [members.where("n > 1").select("a"),
                                                following.select(F.col("b").alias("a")).distinct().join(members, "a", "left_semi")])
        edges = following
        if open_ends.isEmpty():
            break
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(centres)
