"""Sets of items that occur together often."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import stored


def frequent_sets(baskets: DataFrame, items: str, share: str = "0.003", least: int = 5) -> DataFrame:
    """``members, size, n, share, lift`` of each set of two or more items that enough baskets hold.

    ``items`` is an array of distinct strings.  A set needs at least ``least`` baskets and at
    least ``share`` of them all, given as decimal text so that a set on the limit is not lost to
    rounding.  ``members`` is sorted.  ``lift`` is the set's share over the product of its items'
    shares: 1 means chance.  Sets of any size are found by FP-growth, which spreads them over tasks by item.
    """
    baskets = stored(baskets.select(items).where(F.size(items) > 0), "baskets")
    total = baskets.count()
    needed = max(least, -int(-Fraction(share) * total // 1))
    support = min((needed - 0.5) / total, 1.0) if total else 1.0
    found = FPGrowth(itemsCol=items, minSupport=support).fit(baskets).freqItemsets
    sets = stored(found.where(F.col("freq") >= needed).select(F.array_sort("items").alias("members"), F.col("freq").alias("n")),
                  "itemsets")
    single = sets.where(F.size("members") == 1).select(F.col("members")[0].alias("item"), (F.col("n") / total).alias("own"))
    return (sets.where(F.size("members") > 1).select("members", "n", F.explode("members").alias("item")).join(single, "item")
            .groupBy("members", "n").agg(F.product("own").alias("chance"))
            .select("members", F.size("members").alias("size"), "n", (F.col("n") / total).alias("share"),
                    (F.col("n") / total / F.col("chance")).alias("lift")))
