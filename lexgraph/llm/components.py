"""Connected components by alternating large-star and small-star steps.

Every step is a grouping and a join over the edge table, so no component is ever
gathered in one place.  Minima are summed up before the shuffle, and adaptive
execution splits the join of a vertex with very many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest of the vertex and its neighbours."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    linked = both.join(_lowest(both), "u").filter("v > u")
    return linked.select(F.col("v").alias("u"), F.least("u", "low").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them."""
    low = _lowest(edges)
    others = edges.join(low, "u").filter("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return others.unionByName(low.withColumnRenamed("low", "v")).distinct()


def _state(edges: DataFrame) -> tuple:
    """Equal for two edge tables if they hold the same edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """The component of every vertex that has an edge to another vertex.

    ``edges`` has the columns ``u`` and ``v``, in either direction, repeated or not;
    edges with a null end and edges from a vertex to itself are ignored.  Returns
    ``u`` and ``v``, the smallest vertex of its component, for every other vertex.
    """
    edges = (
        edges.filter("u <> v")
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
        .checkpoint()
    )
    state = _state(edges)
    while True:
        edges = _small_star(_large_star(edges)).checkpoint()
        # The edges no longer change when every vertex points at its component's smallest.
        now = _state(edges)
        if now == state:
            return edges
        state = now
