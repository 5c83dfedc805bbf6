"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.storage import saved


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node, component``: every linked node with the smallest node reachable from it.

    Alternates two rewriting steps (each node's larger neighbours, then its smaller ones, are
    linked to the smallest) until every component is a star; the number of steps grows with
    the logarithm of the longest path. Nodes without links, self-links and null ends are left
    out. State is one row per link; nothing is gathered on the driver but three counts a step.
    """
    a, b = F.col(left), F.col(right)
    links = saved(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    while not _is_star_forest(links):
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = saved(smaller.union(least).distinct())
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _is_star_forest(links: DataFrame) -> bool:
    """Whether every node has one smaller neighbour at most, which has none itself."""
    if links.groupBy("u").count().where("count > 1").limit(1).count():
        return False
    centres, leaves = links.select("v").distinct(), links.select(F.col("u").alias("v"))
    return not centres.join(leaves, "v", "left_semi").limit(1).count()
