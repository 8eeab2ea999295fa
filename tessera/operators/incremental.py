"""Keyed deduplication and idempotent merges into a partitioned Parquet table.

Plain Parquet has no MERGE.  ``merge_new_keys`` keeps the first row of a key: it appends
the rows whose key is new.  ``merge_latest`` and ``replace_rows`` change stored rows by
rewriting partitions.  Both ways touch only the partitions present in the batch, and
replaying a batch changes nothing, so a job that dies and is rerun converges to the same table.

A rewritten partition is first written whole beside the table and noted in the table's journal,
then copied over the old one.  A job that stops in between leaves the copy and the note; the next
merge, or ``finish_swaps``, repeats the copying.  Folders under ``<table>_staging`` that the
journal calls done may be deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import stored

JOURNAL = "staging string, partition_col string, done boolean"


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per key, the row that is smallest by ``order`` (ties impossible when ``order`` is unique).

    Implemented as a ``min_by`` aggregate, which combines map-side, so the
    shuffle carries at most one candidate per key and map task instead of
    every row, unlike a ranking window.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys]
    best = F.min_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(best.alias("__best")).select(*keys, "__best.*")


def dedup(df: DataFrame, keys: Sequence[str], seq: Sequence[str], keep: str = "first") -> DataFrame:
    """One row per key: the first (smallest ``seq``) or last (largest) by an explicit sequence."""
    if keep == "first":
        return earliest_per_key(df, keys, seq)
    if keep != "last":
        raise ValueError("keep must be 'first' or 'last'")
    rest = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in seq]))
    return df.groupBy(*keys).agg(best.alias("__best")).select(*keys, "__best.*")


def month_of(date_col: str | Column) -> Column:
    """Partition value: first day of the month of a date."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.trunc(c, "month")


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def merge_new_keys(spark: SparkSession, batch: DataFrame, target: str, keys: Sequence[str],
                   partition_col: str = "month") -> None:
    """Append the batch rows whose key is absent from the table at ``target``.

    The batch must already hold one row per key.  The months in a batch are
    a calendar-bounded list; it is collected to prune the key check to the
    partitions the batch touches, and the append writes only into those.
    """
    keys = list(keys)
    if table_exists(spark, target):
        months = [r[0] for r in batch.select(partition_col).distinct().collect()]
        if not months:
            return
        existing = (spark.read.parquet(target).where(F.col(partition_col).isin(months))
                    .select(*keys, partition_col))
        fresh = batch.join(existing, [*keys, partition_col], "left_anti")
    else:
        fresh = batch
    fresh.write.mode("append").partitionBy(partition_col).parquet(target)


def _note(spark: SparkSession, target: str, staging: str, partition_col: str, done: bool) -> None:
    spark.createDataFrame([(staging, partition_col, done)], JOURNAL).coalesce(1).write.mode("append").parquet(f"{target}_journal")


def _copy_partitions(spark: SparkSession, staging: str, target: str, partition_col: str) -> None:
    """Replace the partitions of ``target`` that ``staging`` holds; repeating it changes nothing."""
    spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        partition_col).parquet(target)


def finish_swaps(spark: SparkSession, target: str) -> None:
    """Complete the partition swaps of ``target`` that an earlier job began and did not end."""
    if not table_exists(spark, f"{target}_journal"):
        return
    notes = spark.read.schema(JOURNAL).parquet(f"{target}_journal").groupBy("staging", "partition_col").agg(F.max("done").alias("done"))
    for staging, partition_col in notes.where("NOT done").drop("done").orderBy("staging").collect():
        _copy_partitions(spark, staging, target, partition_col)
        _note(spark, target, staging, partition_col, True)


def replace_rows(spark: SparkSession, updates: DataFrame, target: str, keys: Sequence[str], partition_col: str) -> None:
    """Put ``updates`` (one row per key) in the place of the rows of ``target`` with the same key.

    The partitions of a batch are a short list (days or months); it is collected to read
    only those.  A key must stay in its partition.
    """
    finish_swaps(spark, target)
    updates = stored(updates, "merge")
    parts = [row[0] for row in updates.select(partition_col).distinct().collect()]
    if not parts:
        return
    merged = updates
    if table_exists(spark, target):
        current = spark.read.schema(updates.schema).parquet(target).where(F.col(partition_col).isin(parts))
        merged = current.join(updates.select(*keys), list(keys), "left_anti").select(*updates.columns).unionByName(updates)
    staging = f"{target}_staging/{uuid.uuid4().hex}"
    merged.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(staging)  # few files a partition
    _note(spark, target, staging, partition_col, False)
    _copy_partitions(spark, staging, target, partition_col)
    _note(spark, target, staging, partition_col, True)


def merge_latest(spark: SparkSession, batch: DataFrame, target: str, keys: Sequence[str], order: Sequence[str],
                 partition_col: str = "month") -> None:
    """Merge so that every key keeps its row of largest ``order``, whichever batch brings it.

    Stored rows without an ``order`` are older than any other.  Partitions in which the batch
    brings nothing newer are not rewritten.
    """
    finish_swaps(spark, target)
    newest = dedup(batch, keys, order, keep="last")
    if table_exists(spark, target):
        known = spark.read.schema(batch.schema).parquet(target).select(
            partition_col, *keys, F.struct(*order).alias("__known"))
        newest = newest.join(known, [*keys, partition_col], "left").where(
            F.col("__known").isNull() | (F.struct(*order) > F.col("__known"))).select(*batch.columns)
    replace_rows(spark, newest, target, keys, partition_col)
