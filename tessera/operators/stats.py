"""Distribution statistics: exact quantiles, box statistics, histograms, densities.

Exact quantiles are found from counts per value.  The counts of coarse blocks of
values tell which blocks hold the needed ranks, and only the values of those blocks
are put in order.  So no task sorts a group as a whole, and a value repeated in a third
of all rows is a single count.  Linear interpolation follows ``position = p * (n - 1)``
like NumPy's default and DuckDB's ``quantile_cont``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import column
from tessera.session import stored

_V = "__value"


def _join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on group keys treating NULL as a value; keeps one copy of each key column."""
    if not keys:
        return _join_constant(left, right, how)
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def _join_constant(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Attach the one-row result of a global aggregate to every row.

    ``right`` is a global (ungrouped) aggregate, so it has exactly one row;
    it is broadcast, because a shuffled join on the constant key would send
    every row of ``left`` to a single task.
    """
    return (left.withColumn("__one", F.lit(1))
            .join(F.broadcast(right.withColumn("__one", F.lit(1))), "__one", how).drop("__one"))


def _values(df: DataFrame, value: str | Column, by: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Group keys and the value as a double, NULL and NaN values removed."""
    v = F.col(value) if isinstance(value, str) else value
    out = df.select(*[F.col(k) for k in by], v.cast("double").alias(_V), *[F.col(c) for c in extra])
    return out.where(F.col(_V).isNotNull() & ~F.isnan(F.col(_V)))


def value_block(value: Column) -> Column:
    """Coarse position of a number on a logarithmic scale; it never falls while the number rises.

    Numbers of one block are within about 0.02% of each other.
    """
    return (F.signum(value) * F.floor(F.log1p(F.abs(value)) * F.lit(4096.0))).cast("long")


def exact_quantiles(df: DataFrame, value: str | Column, probs: Sequence[float],
                    by: Sequence[str] = ()) -> DataFrame:
    """Exact linearly interpolated quantiles per group.

    Returns ``*by, p, value, n``; a group with no non-NULL value is absent.
    """
    by = list(by)
    counts = _values(df, value, by).groupBy(*by, _V).agg(F.count(F.lit(1)).alias("__n"))
    counts = counts.withColumn("__block", value_block(F.col(_V)))
    group = Window.partitionBy(*by)
    blocks = counts.groupBy(*by, "__block").agg(F.sum("__n").alias("__n")).select(
        *by, "__block", "__n", F.sum("__n").over(group).alias("n"),
        (F.sum("__n").over(group.orderBy("__block")) - F.col("__n")).alias("__before"))

    def need(p: float, end: str) -> Column:
        at = F.lit(float(p)) * (F.col("n") - F.lit(1)).cast("double")
        return F.struct(F.lit(float(p)).alias("p"), F.lit(end).alias("end"), (at - F.floor(at).cast("double")).alias("frac"),
                        (F.floor(at) if end == "lo" else F.ceil(at)).cast("long").alias("rank"))

    def held(needs: Column) -> Column:
        """The needs whose rank lies among the ``__n`` values after the first ``__before``."""
        return F.filter(needs, lambda need: (need["rank"] >= F.col("__before")) & (
            need["rank"] < F.col("__before") + F.col("__n")))

    needs = F.array(*[need(p, end) for p in probs for end in ("lo", "hi")])
    wanted = blocks.select(*by, "__block", "n", "__before", held(needs).alias("__needs")).where(F.size("__needs") > 0)
    inside = _join_on_keys(counts, wanted, [*by, "__block"])
    earlier = F.sum("__n").over(Window.partitionBy(*by, "__block").orderBy(_V)) - F.col("__n")
    hits = inside.withColumn("__before", F.col("__before") + earlier).select(*by, "n", _V, F.inline(held(F.col("__needs"))))
    ends = hits.groupBy(*by, "p", "n", "frac").agg(
        F.max(F.when(F.col("end") == "lo", F.col(_V))).alias("__lo"), F.max(F.when(F.col("end") == "hi", F.col(_V))).alias("__hi"))
    return ends.select(*by, "p", (F.col("__lo") + (F.col("__hi") - F.col("__lo")) * F.col("frac")).alias("value"), "n")


def quantile_wide(df: DataFrame, value: str | Column, probs: dict[str, float],
                  by: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles as named columns, one row per group: ``*by, n, <name>...``."""
    by = list(by)
    q = exact_quantiles(df, value, list(probs.values()), by)
    aggs = [F.max(F.when(F.col("p") == F.lit(float(p)), F.col("value"))).alias(name)
            for name, p in probs.items()]
    return q.groupBy(*by).agg(F.max("n").alias("n"), *aggs)


def box_stats(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers at the furthest values inside the fences, and outlier count.

    Columns: ``*by, n, minimum, q1, median, q3, maximum, lower_whisker,
    upper_whisker, outliers``.  Values below the lower fence are exactly the
    values below the lower whisker, so one pass over the data after the
    quartiles suffices.
    """
    by = list(by)
    quart = quantile_wide(df, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, by)
    fences = quart.select(
        *by, "q1", "median", "q3",
        (F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("__lf"),
        (F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("__uf"))
    counts = _values(df, value, by).groupBy(*by, _V).agg(F.count(F.lit(1)).alias("__n"))
    joined = _join_on_keys(counts, fences, by)
    v = F.col(_V)
    outside = (v < F.col("__lf")) | (v > F.col("__uf"))
    return joined.groupBy(*by).agg(
        F.coalesce(F.sum("__n"), F.lit(0)).alias("n"), F.min(v).alias("minimum"), F.first("q1").alias("q1"),
        F.first("median").alias("median"), F.first("q3").alias("q3"), F.max(v).alias("maximum"),
        F.min(F.when(v >= F.col("__lf"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("__uf"), v)).alias("upper_whisker"),
        F.coalesce(F.sum(F.when(outside, F.col("__n")).otherwise(0)), F.lit(0)).alias("outliers"))


def equal_width_histogram(df: DataFrame, value: str, bins: int = 30, by: Sequence[str] = ()) -> DataFrame:
    """``bins`` equal-width bins between the minimum and maximum; the last bin includes the maximum.

    Columns: ``*by, bin, lower, upper, n``; every bin appears, empty ones
    with n = 0.  When all values are equal every value is in bin 1 and the
    width is 0.
    """
    by = list(by)
    values = _values(df, value, by)
    stats = values.groupBy(*by).agg(F.min(_V).alias("__lo"), F.max(_V).alias("__hi"))
    stats = stats.withColumn("__w", (F.col("__hi") - F.col("__lo")) / F.lit(float(bins)))
    joined = _join_on_keys(values, stats, by)
    raw = F.floor(F.try_divide(F.col(_V) - F.col("__lo"), F.col("__w"))).cast("int") + F.lit(1)
    b = F.when(F.col("__w") == 0, F.lit(1)).otherwise(F.least(raw, F.lit(bins)))
    counts = joined.groupBy(*by, b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = stats.select(*by, "__lo", "__w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = _join_on_keys(grid, counts, [*by, "bin"], "left")
    return out.select(
        *by, "bin",
        (F.col("__lo") + (F.col("bin") - 1).cast("double") * F.col("__w")).alias("lower"),
        (F.col("__lo") + F.col("bin").cast("double") * F.col("__w")).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def auto_bin_edges(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Bin count chosen from the data, as NumPy's ``bins='auto'``.

    width = min(max(Freedman-Diaconis, sqrt-rule / 2), Sturges); bins =
    ceil(range / width), 1 for a zero range.  Columns: ``*by, __lo, __range,
    bins``.
    """
    by = list(by)
    quart = quantile_wide(df, value, {"__q1": 0.25, "__q3": 0.75}, by)
    ext = (_values(df, value, by).groupBy(*by).agg(F.min(_V).alias("__lo"), F.max(_V).alias("__max")))
    st = _join_on_keys(quart, ext, by)
    n = F.col("n").cast("double")
    r = F.col("__max") - F.col("__lo")
    fd = F.try_divide(F.lit(2.0) * (F.col("__q3") - F.col("__q1")), F.pow(n, F.lit(1.0 / 3.0)))
    sturges = F.try_divide(r, F.log2(n) + F.lit(1.0))
    sqrtw = F.try_divide(r, F.sqrt(n))
    width = F.least(F.greatest(fd, sqrtw / F.lit(2.0)), sturges)
    bins = F.when(r == 0, F.lit(1)).otherwise(F.greatest(F.lit(1), F.ceil(F.try_divide(r, width)).cast("int")))
    return st.select(*by, "__lo", r.alias("__range"), bins.alias("bins"))


def auto_histogram(df: DataFrame, value: str, by: Sequence[str] = (), hue: str | None = None) -> DataFrame:
    """Histogram on automatically chosen shared edges, optionally split by a class column.

    A value is in bin i when ``edge(i-1) <= v < edge(i)`` with ``edge(i) =
    min + i * range / bins``; the last bin also takes the maximum.  Columns:
    ``*by, bin, [hue], lower, upper, n``, zero counts included for every
    class present.
    """
    by = list(by)
    edges = auto_bin_edges(df, value, by)
    values = _values(df, value, by, [hue] if hue else [])
    joined = _join_on_keys(values, edges, by)
    bins_d = F.col("bins").cast("double")

    def edge(i: Column) -> Column:
        return F.col("__lo") + F.try_divide(i.cast("double") * F.col("__range"), bins_d)

    guess = F.when(F.col("__range") == 0, F.lit(1)).otherwise(
        F.floor(F.try_divide((F.col(_V) - F.col("__lo")) * bins_d, F.col("__range"))).cast("int") + F.lit(1))
    guess = F.least(F.greatest(guess, F.lit(1)), F.col("bins"))
    joined = joined.withColumn("__g", guess)
    g = F.col("__g")
    fixed = (F.when((g > 1) & (F.col(_V) < edge(g - 1)), g - 1)
             .when((g < F.col("bins")) & (F.col(_V) >= edge(g)), g + 1)
             .otherwise(g))
    keys = [*by, "bin"] + ([hue] if hue else [])
    counts = joined.withColumn("bin", fixed).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    grid = edges.select(*by, "__lo", "__range", "bins",
                        F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    if hue:
        classes = values.select(*by, hue).distinct()
        grid = _join_on_keys(grid, classes, by)
    out = _join_on_keys(grid, counts, keys, "left")
    return out.select(
        *by, "bin", *([hue] if hue else []),
        edge(F.col("bin") - 1).alias("lower"), edge(F.col("bin")).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def gaussian_kde(df: DataFrame, value: str, by: Sequence[str] = (), grid: int = 200) -> DataFrame:
    """Gaussian kernel density per group on an evenly spaced grid.

    Bandwidth ``h = s * n^(-1/5)`` (Scott's rule, sample standard deviation);
    the grid runs from ``min - 3h`` to ``max + 3h``.  Values are first gathered in
    cells of a fiftieth of the bandwidth, each standing for its mean, and a cell adds
    only to grid points within eight bandwidths.  The density is within 0.01% of the
    exact one, and exact where a cell holds one distinct value.  Groups with fewer than
    2 values or zero spread are absent.  Columns: ``*by, point, x, density``.
    """
    by = list(by)
    values = _values(df, value, by)
    st = values.groupBy(*by).agg(
        F.count(_V).alias("__n"), F.stddev_samp(_V).alias("__s"),
        F.min(_V).alias("__min"), F.max(_V).alias("__max"))
    st = st.where((F.col("__n") >= 2) & (F.col("__s") > 0))
    h = F.col("__s") * F.pow(F.col("__n").cast("double"), F.lit(-0.2))
    st = st.select(*by, "__n", "__min", h.alias("__h"), (F.col("__min") - F.lit(3.0) * h).alias("__a"), (
        (F.col("__max") - F.col("__min") + F.lit(6.0) * h) / F.lit(float(max(grid - 1, 1)))).alias("__step"))
    cell = F.floor((F.col(_V) - F.col("__min")) / (F.col("__h") / F.lit(50.0)))
    cells = _join_on_keys(values, st, by).groupBy(*by, "__n", "__h", "__a", "__step", cell.alias("__cell")).agg(
        F.count(F.lit(1)).alias("__w"), F.avg(_V).alias(_V))

    def point(v: Column) -> Column:
        return (v - F.col("__a")) / F.col("__step") + F.lit(1.0)

    reach = F.lit(8.0) * F.col("__h")
    first = F.greatest(F.ceil(point(F.col(_V) - reach)), F.lit(1)).cast("int")
    last = F.least(F.floor(point(F.col(_V) + reach)), F.lit(grid)).cast("int")
    x = F.col("__a") + (F.col("point") - 1).cast("double") * F.col("__step")
    z = (x - F.col(_V)) / F.col("__h")
    sums = cells.select("*", F.explode(F.when(first <= last, F.sequence(first, last))).alias("point")).groupBy(
        *by, "point").agg(F.sum(F.col("__w") * F.exp(-(z * z) / F.lit(2.0))).alias("__k"))
    points = st.select("*", F.explode(F.sequence(F.lit(1), F.lit(grid))).alias("point"))
    norm = F.col("__n").cast("double") * F.col("__h") * F.lit(math.sqrt(2.0 * math.pi))
    return _join_on_keys(points, sums, [*by, "point"], "left").select(
        *by, "point", x.alias("x"), (F.coalesce("__k", F.lit(0.0)) / norm).alias("density"))


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: non-NULL count, mean, exact median and sample standard deviation.

    Columns: ``column_name, non_null, mean, median, stddev``.  One scan
    computes the moments of all columns, another one all medians.
    """
    if not cols:
        raise ValueError("no numeric columns")
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), column(c).cast("double").alias(_V)) for c in cols
    ])).alias("__kv")).select("__kv.*")
    moments = long.groupBy("column_name").agg(
        F.count(_V).alias("non_null"), F.avg(_V).alias("mean"), F.stddev_samp(_V).alias("stddev"))
    med = exact_quantiles(long, _V, [0.5], ["column_name"]).select("column_name", F.col("value").alias("median"))
    return moments.join(med, "column_name", "left")


def with_global_position(df: DataFrame, order: Sequence[str], name: str = "position") -> DataFrame:
    """Add a 1-based position of each row in the global order of ``order`` (ties kept in scan order).

    The rows are sorted in range partitions and stored once in the shared folder.
    Their positions come from the stored row ids and the sizes of the stored partitions, so
    both belong to the same run of the sort, whatever Spark recomputes later.
    """
    order = list(order)
    ordered = df.withColumn("__tie", F.monotonically_increasing_id()).repartitionByRange(
        *order, "__tie").sortWithinPartitions(*order, "__tie").drop("__tie")
    kept = stored(ordered.withColumn("__row", F.monotonically_increasing_id()), "positions")
    kept = kept.withColumn("__part", F.shiftrightunsigned("__row", 33))
    sizes = kept.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = F.coalesce(F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.select("__part", before.alias("__offset"))
    position = F.col("__offset") + F.col("__row") - F.shiftleft("__part", 33) + 1
    return kept.join(F.broadcast(offsets), "__part").withColumn(name, position).select(*df.columns, name)
