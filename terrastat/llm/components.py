"""Connected components of link tables, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _contract(edges: DataFrame, everyone: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node of its neighbourhood: all
    larger neighbours in a large star, the node itself and smaller ones in a small star."""
    links = edges.union(edges.select("low", "high")).toDF("node", "other") if everyone else edges.toDF("node", "other")
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    moved = links.join(least, "node")
    if everyone:
        moved = moved.where(F.col("other") > F.col("node")).select(F.col("other").alias("high"), F.col("least").alias("low"))
    else:
        moved = moved.select(F.col("other").alias("high"), F.col("least").alias("low")).union(
            least.select(F.col("node").alias("high"), F.col("least").alias("low")))
    return moved.where(F.col("high") > F.col("low")).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node that ``edges`` (``high`` > ``low``) link to a
    smaller one; ``root`` is the smallest node that it is connected to.

    Each round is cut from its lineage in the shared checkpoint folder. The rounds grow
    with the logarithm of the longest chain; no node's neighbours are ever gathered.
    """
    edges = edges.select("high", "low").distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.toDF("node", "root")
        before = state
        edges = _contract(_contract(edges, everyone=True), everyone=False).checkpoint()
