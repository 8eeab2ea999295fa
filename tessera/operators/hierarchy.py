"""Totals over a hierarchy in which every node names at most one parent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import stored


def _climbing(jumps: DataFrame) -> bool:
    return not jumps.where("jump IS NOT NULL").isEmpty()


def _doubled(jumps: DataFrame, *rest: str) -> DataFrame:
    """Every node's jump twice as far up; NULL beyond the top."""
    further = jumps.select(F.col("id").alias("jump"), F.col("jump").alias("next"))
    return jumps.join(further, "jump", "left").select("id", F.col("next").alias("jump"), *rest)


def loop_heads(parents: DataFrame) -> DataFrame:
    """``id, head`` for every node on a loop of parents; the head is the loop's smallest id.

    Each round doubles the distance of every node's jump.  After as many steps as there are
    nodes, a jump that still lands somewhere lands on a loop, and has passed all of it.
    """
    size, steps = parents.count(), 1
    jumps = stored(parents.select("id", F.col("parent").alias("jump"), F.col("id").alias("least")), "hierarchy")
    while steps < size and _climbing(jumps):
        further = jumps.select(F.col("id").alias("jump"), F.col("jump").alias("next"), F.col("least").alias("other"))
        jumps = stored(jumps.join(further, "jump", "left").select(
            "id", F.col("next").alias("jump"), F.least("least", "other").alias("least")), "hierarchy")
        steps *= 2
    landed = jumps.where("jump IS NOT NULL").select(F.col("jump").alias("id")).distinct()
    return jumps.join(landed, "id").select("id", F.col("least").alias("head"))


def roll_up(nodes: DataFrame, values: Sequence[str]) -> DataFrame:
    """Per ``id`` the sum of ``values`` over the node and all nodes below it, at any depth.

    ``nodes`` has one row per ``id`` with its ``parent``; a NULL or unknown parent ends the way
    up, and the nodes of a loop are all below each other.  The sums of the nodes 1, 2, 4, ...
    steps below are added round by round, so a chain of n nodes takes log2(n) rounds over n rows,
    never n * n pairs.
    """
    known = nodes.select(F.col("id").alias("parent"))
    parents = nodes.select("id", "parent").join(known, "parent", "left_semi")
    parents = stored(nodes.select("id").join(parents, "id", "left"), "hierarchy")
    heads = stored(loop_heads(parents), "hierarchy")
    # Each loop becomes one node at the top, named by its head.
    up = parents.join(heads.withColumnRenamed("id", "parent").withColumnRenamed("head", "loop"), "parent", "left").select(
        "id", F.coalesce("loop", "parent").alias("jump"))
    merged = nodes.select("id", *values).join(up, "id").join(heads, "id", "left").groupBy(
        F.coalesce("head", "id").alias("id")).agg(
        F.max(F.when(F.col("head").isNull(), F.col("jump"))).alias("jump"), *[F.sum(v).alias(v) for v in values])
    merged = stored(merged, "hierarchy")
    while _climbing(merged):
        below = merged.where("jump IS NOT NULL").groupBy(F.col("jump").alias("id")).agg(
            *[F.sum(v).alias(f"{v}_below") for v in values])
        added = merged.join(below, "id", "left").select("id", "jump", *[
            (F.col(v) + F.coalesce(f"{v}_below", F.lit(0))).alias(v) for v in values])
        merged = stored(_doubled(added, *values), "hierarchy")
    named = nodes.select("id").join(heads, "id", "left").select("id", F.coalesce("head", "id").alias("head"))
    return named.join(merged.select(F.col("id").alias("head"), *values), "head").select("id", *values)
