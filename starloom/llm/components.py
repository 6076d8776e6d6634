"""Connected components of an edge table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import written


#: A node with more than this share of all edges is a hub, so there are at most 2,000 of them.
HUB_SHARE = 1 / 1000


def _with_least(both: DataFrame, least: DataFrame, many: float) -> DataFrame:
    """Every row (u, v) with the least neighbour `m` of u. A hub's rows stay where they are and only its least neighbour moves."""
    hubs = F.broadcast(least.where(F.col("n") > many))
    others = both.join(hubs, F.col("u") == F.col("w"), "left_anti")
    return both.join(hubs, F.col("u") == F.col("w")).union(others.join(least.where(F.col("n") <= many), F.col("u") == F.col("w")))


def _towards_least(edges: DataFrame, larger: bool, many: float) -> DataFrame:
    """Hang the larger (or else the smaller and own) neighbours of each node under its least neighbour."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if larger:
        both = both.union(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    else:
        both = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    least = both.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n")).select(F.col("u").alias("w"), F.least("u", "m").alias("m"), "n")
    moved = _with_least(both, least, many)
    if larger:
        return moved.where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    moved = moved.select(F.col("v").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select(F.col("w").alias("a"), F.col("m").alias("b"))).where(F.col("a") != F.col("b"))


def least_members(edges: DataFrame) -> DataFrame:
    """For edges (a, b), give each node that is not the least of its component with that least node: (node, least).

    Alternates large-star and small-star steps, which keep the components and shrink their
    depth, until no edge changes. Every step is a grouped minimum and a join; the edges of a hub
    are combined before they move and joined where they are. Repeated edges and loops are allowed.
    """
    edges = written(edges.where(F.col("a") != F.col("b")).select("a", "b"), "edges")
    known, many = None, HUB_SHARE * edges.count()
    while True:
        # Written between the steps too: a step reads its edges several times, and plans of both would hold the first as often.
        edges = written(_towards_least(edges, True, many), "edges")
        edges = written(_towards_least(edges, False, many).distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("least"))
        known = state
