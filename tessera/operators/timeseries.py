"""Time-series operators: trailing moving averages and calendar resampling.

Windows are always partitioned by the series key (a city, a sensor), so
each task holds one series, never the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def moving_average(df: DataFrame, key: str, order: str, value: str, window: int = 7,
                   name: str = "moving_avg") -> DataFrame:
    """Mean of ``value`` over this row and up to ``window - 1`` preceding rows of the same key.

    Counts rows, not days: gaps in the order column are skipped and the
    first rows average fewer values.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    w = Window.partitionBy(key).orderBy(order).rowsBetween(1 - window, 0)
    return df.withColumn(name, F.avg(value).over(w))


def period_label(date: Column, freq: str) -> Column:
    """Calendar bucket label: the date itself ('D'), the Sunday ending its Monday-to-Sunday week
    ('W'), or the last day of its month ('M')."""
    if freq == "D":
        return date
    if freq == "W":
        return F.next_day(F.date_sub(date, 1), "Sun")
    if freq == "M":
        return F.last_day(date)
    raise ValueError("freq must be 'D', 'W' or 'M'")


def resample(df: DataFrame, key: str, date: str, freq: str, means: Sequence[str] = (),
             sums: Sequence[str] = (), renames: dict[str, str] | None = None) -> DataFrame:
    """Aggregate each key's rows into calendar periods and fill the gaps between its first and last.

    Means of ``means`` and sums of ``sums`` per (key, period); a period with
    no rows has NULL means and zero sums.  'D' returns the rows unchanged.
    The gap-free spine is a per-key ``sequence`` of periods, so it is built
    without any join between keys.
    """
    renames = renames or {}
    label = period_label(F.col(date), freq)
    aggs = ([F.avg(c).alias(renames.get(c, c)) for c in means]
            + [F.sum(c).alias(renames.get(c, c)) for c in sums])
    if freq == "D":
        return df.select(key, F.col(date).alias("period"),
                         *[F.col(c).cast("double").alias(renames.get(c, c)) for c in [*means, *sums]])
    grouped = df.groupBy(key, label.alias("period")).agg(*aggs)
    bounds = grouped.groupBy(key).agg(F.min("period").alias("__a"), F.max("period").alias("__b"))
    if freq == "W":
        spine = bounds.select(key, F.explode(F.sequence("__a", "__b", F.expr("INTERVAL 7 DAYS"))).alias("period"))
    else:
        starts = F.sequence(F.trunc("__a", "month"), F.trunc("__b", "month"), F.expr("INTERVAL 1 MONTH"))
        spine = bounds.select(key, F.explode(starts).alias("__m")).select(key, F.last_day("__m").alias("period"))
    out = spine.join(grouped, [key, "period"], "left")
    return out.select(key, "period", *[F.col(renames.get(c, c)) for c in means],
                      *[F.coalesce(F.col(renames.get(c, c)), F.lit(0.0)).alias(renames.get(c, c)) for c in sums])
