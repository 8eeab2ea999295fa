"""Profiling of uploaded delimited files: shape, column kinds, statistics, histograms, pairs.

Each function takes the DataFrame of a file as read by
``tessera.sources.csv`` (with types inferred, and for ``xy_series`` with
line numbers), so one reader serves all views.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import column
from tessera.operators.profile import column_kind
from tessera.operators.stats import auto_histogram, describe_numeric, exact_quantiles, with_global_position
from tessera.session import stored, work_dir
from tessera.sources.csv import DATE_KEYWORDS, MISSING, as_number, uploaded_records
from tessera.sources.tables import read_table

DATE_TEXT = r"^(([0-9]{2})/([0-9]{2})/([0-9]{4})|[0-9]{4}-[0-9]{2}-[0-9]{2})( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$"


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if column_kind(f.dataType) == "numeric"]


def csv_profile(df: DataFrame) -> DataFrame:
    """One row per column in file order: kind, data lines, non-empty values; mean, median, stddev if numeric."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(column(f.name)).alias(f"__c{i}")
                                                         for i, f in enumerate(fields)])
    meta = counts.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(column_kind(f.dataType)).alias("kind"), F.col(f"__c{i}").alias("non_null"))
        for i, f in enumerate(fields)])).alias("m"), F.col("__rows").alias("rows")).select("m.*", "rows")
    nums = numeric_columns(df)
    if not nums:
        return meta.select("position", "column_name", "kind", "rows", "non_null",
                           *[F.lit(None).cast("double").alias(c) for c in ("mean", "median", "stddev")])
    stats = describe_numeric(df, nums).drop("non_null")
    return meta.join(stats, "column_name", "left").select(
        "position", "column_name", "kind", "rows", "non_null", "mean", "median", "stddev")


def csv_histograms(df: DataFrame) -> DataFrame:
    """Automatically binned histogram of every numeric column: column_name, bin, lower, upper, n."""
    values = [F.struct(F.lit(c).alias("column_name"), column(c).cast("double").alias("v")) for c in numeric_columns(df)]
    nothing = F.array().cast("array<struct<column_name: string, v: double>>")
    long = df.select(F.explode(F.array(*values) if values else nothing).alias("kv")).select("kv.*")
    return auto_histogram(long, "v", ["column_name"]).select("column_name", "bin", "lower", "upper", "n")


def _axis(df: DataFrame, name: str) -> Column:
    """A number column as it is; dates and times in seconds since 1970."""
    kind = df.select(column(name)).schema[0].dataType.typeName()
    if kind == "date":
        return F.unix_date(column(name)).cast("double") * 86400
    if kind.startswith("timestamp"):
        return F.unix_micros(column(name).cast("timestamp")).cast("double") / 1e6
    return column(name).cast("double")


def xy_series(df: DataFrame, x: str, y: str, line: str = "line") -> DataFrame:
    """Complete (x, y) pairs with their line number, positioned by x then line; empty unless 2+ rows.

    Both columns are numbers or dates; dates and times are given in seconds since 1970.
    """
    if x == y:
        return df.sparkSession.createDataFrame([], "line bigint, position bigint, x double, y double")
    pairs = df.where(column(x).isNotNull() & column(y).isNotNull()).select(
        F.col(line).alias("line"), _axis(df, x).alias("x"), _axis(df, y).alias("y"))
    placed = with_global_position(pairs, ["x", "line"], "position")
    return placed.where(placed.agg(F.count(F.lit(1))).scalar() >= F.lit(2)).select("line", "position", "x", "y")


def is_date_text(text: Column) -> Column:
    """A valid ``MM/dd/yyyy`` or ``yyyy-MM-dd`` date, with or without ``HH:mm:ss``."""
    day = F.regexp_replace(F.left(text, F.lit(10)), "^([0-9]{2})/([0-9]{2})/([0-9]{4})$", "$3-$1-$2")
    return F.coalesce(text.rlike(DATE_TEXT) & day.try_cast("date").isNotNull(), F.lit(False))


def csv_upload_profiles(spark: SparkSession, source_dir: str, histograms: str | None = None) -> DataFrame:
    """Profile of every column of every uploaded file: kind, missing values and number statistics.

    Files are parsed once into stored records.  A column is ``numeric`` if all its values are
    numbers, ``datetime`` if its name speaks of a date or time and some value is one, else ``text``,
    or ``empty`` without values.  Histograms of the numeric columns are written to ``histograms``.
    """
    records = stored(uploaded_records(read_table(spark, source_dir, "csv_uploads")), "uploaded_records")
    names = records.where("line = 0").select("upload_id", F.posexplode("fields").alias("at", "column_name"))
    cells = records.where("line > 0").select("upload_id", "encoding", F.posexplode("fields").alias("at", "text")).select(
        "upload_id", "encoding", "at", F.when(~F.col("text").isin(*MISSING), F.col("text")).alias("text"))
    cells = cells.withColumns({"number": as_number(F.col("text")), "is_date": is_date_text(F.col("text"))})
    key = ["upload_id", "at"]
    counts = cells.groupBy(*key).agg(
        F.first("encoding").alias("encoding"), F.count(F.lit(1)).alias("rows"), F.count("text").alias("values"),
        F.count("number").alias("numbers"), F.count_if("is_date").alias("dates"),
        F.avg("number").alias("mean"), F.stddev_samp("number").alias("stddev"))
    dated = F.lower("column_name").rlike("|".join(DATE_KEYWORDS)) & (F.col("dates") > 0)
    kind = (F.when(F.col("values") == 0, "empty").when(F.col("numbers") == F.col("values"), "numeric")
            .when(dated, "datetime").otherwise("text"))
    profiles = stored(names.join(counts, key).withColumn("kind", kind), "upload_profiles")
    numbers = cells.join(profiles.where("kind = 'numeric'").select(*key), key, "left_semi").select(*key, "number")
    bins = auto_histogram(numbers, "number", key).join(names, key)
    bins.select("upload_id", (F.col("at") + 1).alias("position"), "column_name", "bin", "lower", "upper", "n").write.mode(
        "overwrite").parquet(histograms or work_dir(spark, "upload_histograms"))
    medians = exact_quantiles(numbers, "number", [0.5], key).select(*key, F.col("value").alias("median"))
    valid = F.when(F.col("kind") == "datetime", F.col("dates")).otherwise(F.col("values"))
    figure = {name: F.when(F.col("kind") == "numeric", F.col(name)).alias(name) for name in ("mean", "median", "stddev")}
    return profiles.join(medians, key, "left").select(
        "upload_id", (F.col("at") + 1).alias("position"), "column_name", "encoding", "rows", "kind",
        (F.col("rows") - valid).alias("missing"), *figure.values())
