"""Outcome rates of every group that a few attributes can form."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import stored


def segment_rates(df: DataFrame, attributes: Sequence[str], outcome: str, depth: int = 3, least: int = 100) -> DataFrame:
    """``*attributes, size, hits, rate, gain`` of every segment that sets one to ``depth`` attributes.

    A segment holds all rows with its values; the attributes it leaves open are NULL, and rows
    with NULL in an attribute join no segment that sets it.  ``hits`` are rows with 1 in
    ``outcome``.  ``gain`` is the rate above the best of the segments with one attribute fewer
    (above the rate of all rows for a single attribute).  Segments below ``least`` rows are left out.

    Rows are counted per combination of all attributes first, so only these counts are repeated
    for each grouping, never the rows.
    """
    attributes = list(attributes)
    cells = df.groupBy(*attributes).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(outcome) == 1).alias("k"))
    groupings = [list(names) for size in range(depth + 1) for names in combinations(attributes, size)]
    sizes = cells.groupingSets(groupings, *attributes).agg(
        F.sum("n").alias("size"), F.sum("k").alias("hits"), *[F.grouping(name).alias(f"open_{name}") for name in attributes])
    for name in attributes:  # a NULL must mean "any value", not "value missing"
        sizes = sizes.where((F.col(f"open_{name}") == 1) | F.col(name).isNotNull())

    def key(left_out: str | None = None):
        return F.to_json(F.struct(*[name for name in attributes if name != left_out]))  # without NULL fields

    rates = stored(sizes.where(F.col("size") >= least).select(
        *attributes, "size", "hits", (F.col("hits") / F.col("size")).alias("rate"), key().alias("key")), "segments")
    broader = F.array_compact(F.array(*[F.when(F.col(name).isNotNull(), key(name)) for name in attributes]))
    best = (rates.select("key", F.explode(broader).alias("broader"))
            .join(rates.select(F.col("key").alias("broader"), "rate"), "broader")
            .groupBy("key").agg(F.max("rate").alias("best")))
    return rates.join(best, "key").select(*attributes, "size", "hits", "rate", (F.col("rate") - F.col("best")).alias("gain"))
