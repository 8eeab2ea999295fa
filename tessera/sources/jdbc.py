"""Relational sources: a table or a query result read over JDBC, in parallel ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_database(spark: SparkSession, url: str, table_or_query: str, properties: dict[str, str] | None = None,
                  partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                  num_partitions: int | None = None) -> DataFrame:
    """Read a table, or the result of a query given as ``(SELECT ...) AS t``, through JDBC.

    With ``partition_column`` and its bounds, Spark opens ``num_partitions``
    connections, each reading one stride of the column, instead of pulling
    the whole table through one connection.  Credentials belong in
    ``properties`` (or the URL) supplied by the caller.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table_or_query, properties=props)
    if lower is None or upper is None or not num_partitions:
        raise ValueError("partitioned reads need lower, upper and num_partitions")
    return spark.read.jdbc(url, table_or_query, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=props)
