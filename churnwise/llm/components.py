"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.tables import materialised


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node is either a centre or linked to one centre only."""
    ends = edges.select(F.col("high").alias("node"), F.lit(1).alias("links"), F.lit(0).alias("centre")).unionByName(
        edges.select(F.col("low").alias("node"), F.lit(0).alias("links"), F.lit(1).alias("centre")))
    return ends.groupBy("node").agg(F.sum("links").alias("links"), F.max("centre").alias("centre")).where(
        "links + centre > 1").isEmpty()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of an edge, the component being its smallest node.

    Each round links every node's larger neighbours, then all its neighbours, to the smallest
    one nearby, which halves the longest path, until only stars are left. A round's edges are
    at most those before it, and are written so that plans stay short and sizes are known.
    Nodes with many edges are pre-aggregated before the shuffle. No edges give an empty result.
    """
    now = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct()
    now = materialised(now, "component-edges")
    while not _all_stars(now):
        both = now.unionByName(now.select(F.col("low").alias("high"), F.col("high").alias("low")))
        nearest = both.groupBy("high").agg(F.min("low").alias("nearest"))
        larger = both.join(nearest, "high").where("low > high").select(
            F.col("low").alias("high"), F.least("high", "nearest").alias("low")).distinct()
        nearest = larger.groupBy("high").agg(F.min("low").alias("nearest"))
        now = materialised(
            larger.join(nearest, "high").where("low != nearest").select(F.col("low").alias("high"), F.col("nearest").alias("low"))
            .unionByName(nearest.withColumnRenamed("nearest", "low")).distinct(), "component-edges")
    stars = now.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
