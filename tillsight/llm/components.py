"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.tables import keep


def _least(edges: DataFrame, name: str) -> DataFrame:
    """Smallest neighbour of each ``u``, itself included; summed up before the shuffle and stored."""
    return keep(edges.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least")), name)


def _settled(stars: DataFrame) -> bool:
    """Whether every node has either larger neighbours only, or one neighbour, which is smaller."""
    ends = stars.select(F.explode(F.array(F.struct(F.col("u").alias("x"), F.lit(1).alias("low"), F.lit(0).alias("high")),
                                          F.struct(F.col("v").alias("x"), F.lit(0).alias("low"), F.lit(1).alias("high")))).alias("e")).select("e.*")
    return ends.groupBy("x").agg(F.sum("low").alias("low"), F.max("high").alias("high")).filter("low + high > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of the (a, b) edges; the component is its smallest node.

    Alternates two steps until the edges are stars around the smallest nodes: each node links its
    larger neighbours to its smallest one, then its smaller neighbours too. Both keep connected
    what is connected. Edges with a null, and those from a node to itself, are ignored.
    """
    stars = keep(edges.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    while not _settled(stars):
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = keep(both.join(_least(both, "least"), "u").filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct(), "stars")
        small = large.join(_least(large, "least"), "u").select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("least").alias("v")), F.struct("u", F.col("least").alias("v")))).alias("e")).select("e.*")
        stars = keep(small.filter("u <> v").distinct(), "stars")
    return stars.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        stars.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
