"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import staged


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``id`` and ``root`` (the smallest reachable id) of every id in ``links`` (columns a, b).

    Alternates two steps that hang larger neighbours, then smaller ones, on the smallest
    neighbour known, until each component is a star.  Each step's edges are written to
    the shared folder; nothing is collected but their count and checksum.
    """
    edges = staged(spark, links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "components")
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = staged(spark, large.where("a != b"), "components")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest)
        edges = staged(spark, small.where("a != b").distinct(), "components")
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        seen = state
