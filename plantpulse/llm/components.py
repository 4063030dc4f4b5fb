"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.llm.storage import staged


def _linked_to_least(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Each edge's far end, linked to the least neighbour of its near end."""
    return edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _state(edges: DataFrame) -> tuple:
    return tuple(
        edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.max("a")
        ).first()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """The least member of its component for every node but that member itself.

    ``edges`` has the columns ``a`` and ``b`` (long, not null), in any order and with
    repeats. The result has ``node`` and ``root``.

    Alternates two steps until nothing changes. In the first, a node links its
    greater neighbours to its least one; in the second, its smaller ones and itself.
    Both reduce to a minimum per node and a join, so a node with very many neighbours
    is never gathered in one place, and the number of edges never grows.
    """
    edges = edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    edges = staged(edges.distinct(), "component-edges")
    before = None
    while (now := _state(edges)) != before:
        before = now
        if now[0] == 0:
            break
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        greater = _linked_to_least(both.where("b > a"), least).where("a != b").distinct()
        edges = staged(greater, "component-edges")
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        smaller = _linked_to_least(edges, least).unionByName(least.withColumnRenamed("m", "b"))
        edges = staged(smaller.where("a != b").distinct(), "component-edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
