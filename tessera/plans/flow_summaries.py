"""Traffic statistics of any span of days, answered from one small stored summary per day.

A summary holds, for benign and for attack flows, the number of flows, a sketch of the distinct
sources and a sketch of the flow sizes.  Sketches merge, so a week, a month or any range of dates
is answered without reading flows again, and a new day is added without touching the others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.flows import is_attack, load
from tessera.session import work_dir

SUMMARY = "is_attack tinyint, flows bigint, sources binary, sized bigint, sizes binary, day date"
SOURCE_BITS = 14  # 16,384 registers: a standard error of 0.8% of the distinct sources
SIZE_ITEMS = 2000  # values a size sketch keeps per level: ranks are off by about 0.25% of the flows


def store_days(flows: DataFrame, target: str) -> None:
    """Summarise ``flows`` per date of FLOW_START and put the summaries into the table at ``target``.

    ``flows`` must hold all records of the dates it touches; these dates are replaced, so a
    repeated run changes nothing, and all other dates stay unread.  Copies of a flow count once.
    Flows without a start belong to no date and are left out.
    """
    once = flows.where(F.col("FLOW_START").isNotNull()).select(
        "FLOW_ID", F.to_date("FLOW_START").alias("day"), F.coalesce(is_attack(), F.lit(False)).cast("tinyint").alias("is_attack"),
        "IPV4_SRC_ADDR", "IN_BYTES").dropDuplicates(["FLOW_ID"])
    summaries = once.groupBy("day", "is_attack").agg(
        F.count(F.lit(1)).alias("flows"), F.hll_sketch_agg("IPV4_SRC_ADDR", SOURCE_BITS).alias("sources"),
        F.count("IN_BYTES").alias("sized"), F.kll_sketch_agg_bigint("IN_BYTES", SIZE_ITEMS).alias("sizes"))
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(target)


def stored_summaries(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(SUMMARY).parquet(target)


def _merged(summaries: DataFrame, *by: str) -> DataFrame:
    merged = summaries.groupBy(*by, "is_attack").agg(
        F.min("day").alias("first_day"), F.sum("flows").alias("flows"),
        F.hll_sketch_estimate(F.hll_union_agg("sources")).alias("sources"), F.sum("sized").alias("sized"),
        F.kll_merge_agg_bigint(F.when(F.col("sized") > 0, F.col("sizes")), SIZE_ITEMS).alias("sizes"))

    def size_at(share: float) -> Column:
        return F.when(F.col("sized") > 0, F.kll_sketch_get_quantile_bigint("sizes", F.lit(share)))

    return merged.select(*by, "first_day", "is_attack", "flows", "sources",
                         size_at(0.5).alias("median_bytes"), size_at(0.95).alias("p95_bytes"))


def range_statistics(summaries: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Benign and attack traffic from ``start`` to ``end``, both included; only these days are read."""
    return _merged(summaries.where(F.col("day").between(start, end))).drop("first_day")


def period_statistics(summaries: DataFrame) -> DataFrame:
    """Traffic of every date, Monday-to-Sunday week and calendar month, and of the whole table."""
    dated = summaries.withColumn("table_start", summaries.agg(F.min("day")).scalar())
    starts = {"day": F.col("day"), "week": F.trunc("day", "week"), "month": F.trunc("day", "month"), "all": F.col("table_start")}
    spans = F.array(*[F.struct(F.lit(name).alias("span"), start.alias("start_date")) for name, start in starts.items()])
    return _merged(dated.select("*", F.inline(spans)), "span", "start_date").drop("first_day")


def flow_period_statistics(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Store the daily summaries of all flows and answer every day, week, month and the total from them."""
    target = target or work_dir(spark, "flow_summaries")
    store_days(load(spark, source_dir), target)
    return period_statistics(stored_summaries(spark, target))
