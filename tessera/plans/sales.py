"""Ticket-sales dashboard: revenue trend, revenue by class and total, for one origin city.

The origin filter is pushed into the Parquet scan.  Copies of a ticket
(same ``ticket_id``) are identical and counted once; money is summed
exactly as decimal(38,2).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import work_dir
from tessera.sources.sinks import write_single_csv
from tessera.sources.tables import read_table

DEFAULT_ORIGIN = "Moscow"


def origin_tickets(spark: SparkSession, source_dir: str, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """Distinct tickets sold from ``origin`` (exact match)."""
    sales = read_table(spark, source_dir, "ticket_sales")
    return (sales.where(F.col("origin") == origin)
            .select("ticket_id", "sold_at", "travel_class", "amount")
            .dropDuplicates(["ticket_id"]))


def _revenue() -> F.Column:
    return F.sum("amount").cast("decimal(38,2)").alias("sales")


def sales_daily_trend(spark: SparkSession, source_dir: str, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """Revenue per calendar day of sale; refunds are negative and reduce it."""
    t = origin_tickets(spark, source_dir, origin)
    return t.groupBy(F.to_date("sold_at").alias("date")).agg(_revenue())


def sales_by_class(spark: SparkSession, source_dir: str, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """Revenue per travel class as stored (NULL and spelling variants are their own groups)."""
    return origin_tickets(spark, source_dir, origin).groupBy("travel_class").agg(_revenue())


def sales_total_revenue(spark: SparkSession, source_dir: str, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """One revenue figure for the origin; NULL when it sold nothing."""
    return origin_tickets(spark, source_dir, origin).agg(_revenue())


def sales_export_csv(spark: SparkSession, source_dir: str, origin: str = DEFAULT_ORIGIN,
                     target: str | None = None) -> DataFrame:
    """Write the daily revenue as one ``date,sales`` CSV file and read it back.

    The daily table has one row per calendar day, so gathering it into a
    single output file is bounded by the calendar, not by the ticket count.
    """
    target = target or work_dir(spark, "sales_export")
    daily = sales_daily_trend(spark, source_dir, origin)
    out = daily.select(F.date_format("date", "yyyy-MM-dd").alias("date"),
                       F.col("sales").cast("decimal(38,2)").cast("string").alias("sales"))
    write_single_csv(out.orderBy("date"), target)
    return (spark.read.schema("date date, sales decimal(38,2)").option("header", True)
            .option("dateFormat", "yyyy-MM-dd").csv(target))


_BASE = "(SELECT DISTINCT * FROM ticket_sales WHERE origin = 'Moscow')"
SALES_DAILY_TREND_SQL = (f"SELECT CAST(sold_at AS DATE) AS date, CAST(sum(amount) AS DECIMAL(38,2)) AS sales "
                         f"FROM {_BASE} GROUP BY 1")
SALES_BY_CLASS_SQL = (f"SELECT travel_class, CAST(sum(amount) AS DECIMAL(38,2)) AS sales FROM {_BASE} "
                      f"GROUP BY travel_class")
SALES_TOTAL_REVENUE_SQL = f"SELECT CAST(sum(amount) AS DECIMAL(38,2)) AS sales FROM {_BASE}"
SALES_EXPORT_CSV_SQL = SALES_DAILY_TREND_SQL


def sales_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and distinct tickets per origin and calendar month (month given by its first day)."""
    sales = read_table(spark, source_dir, "ticket_sales").select(
        "ticket_id", "origin", "sold_at", "amount").dropDuplicates(["ticket_id"])
    return sales.groupBy("origin", F.trunc(F.to_date("sold_at"), "month").alias("month")).agg(
        _revenue(), F.count(F.lit(1)).alias("tickets"))


SALES_MONTHLY_REVENUE_SQL = """
SELECT origin, CAST(date_trunc('month', sold_at) AS DATE) AS month, CAST(sum(amount) AS DECIMAL(38,2)) AS sales,
       count(*) AS tickets
FROM (SELECT DISTINCT * FROM ticket_sales) GROUP BY 1, 2"""
