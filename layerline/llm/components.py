"""Connected components of a large graph by star contraction on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.llm.words import stored


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """One row (``node``, ``root``) per node of the edges (``a``, ``b``); the root is the
    lowest node of its component.

    Each pass ties every node's larger neighbours to its lowest neighbour, then every node and
    its smaller neighbours likewise. Neighbours are only compared by minimum, never gathered,
    so a node may have any number of them.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = stored(spark, edges, "component-edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b")).distinct()
        before = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        edges = lowest.select("a", F.col("low").alias("b")).union(small.where("b <> low").select("b", "low")).distinct()
