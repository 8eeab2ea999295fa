"""Sinks: Parquet (overwrite or append, optionally partitioned) and delimited text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Save a result as Parquet; with partitions and dynamic overwrite only touched partitions change."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a Parquet table, creating it on first use."""
    write_parquet(df, path, partition_by, mode="append")


def write_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "overwrite") -> None:
    """Write delimited text with a header line, one file per partition."""
    df.write.mode(mode).option("header", True).option("sep", sep) \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def write_single_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write a small, already ordered result as exactly one delimited file with a header.

    Only for results whose size is bounded (a calendar, a handful of
    groups): the rows pass through one task.
    """
    df.coalesce(1).write.mode("overwrite").option("header", True).option("sep", sep) \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
