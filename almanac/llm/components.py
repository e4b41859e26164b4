"""Connected components of a link table, with Spark joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.scratch import written


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that links reach.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and
    self-links don't matter. Returns ``node`` and ``component`` for each node
    that isn't the smallest of its component; all other nodes label themselves.
    No link gives no rows.

    Each round points every larger neighbour of a node to the node's smallest
    neighbour, then every node and its smaller neighbours to the smallest of
    them. The links thereby turn into one star per component, in a number of
    rounds that grows with the logarithm of the longest path. A node of very
    many links is an aggregate's key or the skewed side of a join. The other
    side is written first: Spark then broadcasts it if it is small, and can
    split the skewed side if not, so the links needn't meet in one task.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    edges = written(spark, links.select(high.alias("u"), low.alias("v"))
                    .where("u > v").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        nearer = written(spark, _to_smallest(spark, edges), "links")
        edges = written(spark, _to_smaller(spark, nearer).distinct(), "links")


def _to_smallest(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = written(spark, both.groupBy(F.col("u").alias("v")).agg(F.least(F.min("v"), "u").alias("m")), "least")
    return edges.join(least, "v").select("u", F.col("m").alias("v"))


def _to_smaller(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = written(spark, edges.groupBy("u").agg(F.min("v").alias("m")), "least")
    moved = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least)
