"""Table profiles: shape, null counts, distinct values and frequency tables.

Each profile is one aggregate over the table (all measures in the same
``agg``), so a profile costs a single scan regardless of the column count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.stats import with_global_position


def missing(field: T.StructField) -> Column:
    """NULL test for a column; a floating NaN counts as missing too."""
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column in table order: ``position, column_name, data_type, nulls, rows``."""
    fields = [f for f in df.schema.fields if cols is None or f.name in cols]
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(missing(f)).alias(f"__n{i}") for i, f in enumerate(fields)])
    entries = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"__n{i}").alias("nulls"))
               for i, f in enumerate(fields)]
    return agg.select(F.explode(F.array(*entries)).alias("e"), F.col("__rows").alias("rows")).select(
        "e.position", "e.column_name", "e.data_type", "e.nulls", "rows")


def distinct_values(df: DataFrame, col: str, limit: int | None = None) -> DataFrame:
    """Sorted distinct non-NULL values with a 1-based ``position``; ``limit`` keeps the first ones."""
    d = df.where(F.col(col).isNotNull()).select(col).distinct()
    if limit is None:
        # Distinct values may be as many as the rows: number them without one task.
        return with_global_position(d, [col], "position").withColumn(
            "position", F.col("position").cast("int"))
    d = d.orderBy(col).limit(limit)
    return d.withColumn("position", F.row_number().over(Window.orderBy(col)).cast("int"))


def value_counts(df: DataFrame, col: str | Column, name: str = "value") -> DataFrame:
    """Frequency of each value, with its percentage of all counted rows: ``value, n, pct``."""
    c = F.col(col) if isinstance(col, str) else col
    counts = df.groupBy(c.alias(name)).agg(F.count(F.lit(1)).alias("n"))
    # The total is a scalar subquery, evaluated once: a column may hold as
    # many distinct values as rows, so no unpartitioned window over them.
    total = counts.agg(F.sum("n")).scalar()
    return counts.withColumn("pct", F.lit(100.0) * F.col("n") / total)


def cross_counts(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Row count per combination of keys present."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def pivot_mean(df: DataFrame, index: str, columns: str, value: str, column_values: Sequence,
               index_order: DataFrame | None = None) -> DataFrame:
    """Mean of ``value`` per (index, column) cell as a wide table with an explicit column list.

    Passing ``column_values`` avoids the extra pass Spark would make to
    discover them.  With ``index_order`` (a table of the wanted index values
    in an ``order`` column), listed rows that are absent appear with NULL
    cells and unlisted ones are dropped, like a reindex.
    """
    wide = df.groupBy(index).pivot(columns, list(column_values)).agg(F.avg(value))
    if index_order is None:
        return wide
    return index_order.join(wide, index, "left").orderBy("order").drop("order")


_NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_DATETIME_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)


def column_kind(dtype: T.DataType) -> str:
    """'numeric' for integer, floating and decimal types, 'datetime' for dates and timestamps, else 'text'."""
    if isinstance(dtype, _NUMERIC_TYPES):
        return "numeric"
    if isinstance(dtype, _DATETIME_TYPES):
        return "datetime"
    return "text"


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Only the columns of one kind ('numeric', 'datetime' or 'text'), in table order."""
    return df.select(*[f.name for f in df.schema.fields if column_kind(f.dataType) == kind])


def rate_by(df: DataFrame, keys: Sequence[str], flag_col: str, percent: bool = False) -> DataFrame:
    """Mean of a 0/1 column per group, with the group size; as a 2-decimal percentage when asked."""
    rate = F.avg(flag_col)
    if percent:
        rate = F.round(F.lit(100.0) * rate, 2)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), rate.alias("rate"))
