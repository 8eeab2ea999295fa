"""Port scans: sources that contact many distinct ports within an hour.

An hour is the span of 60 minutes from any flow of a source.  A flow counts a port for the hours
that begin after the port's previous flow and up to 60 minutes before the flow itself, so the ports
of every hour are a running sum over time and no set of ports is ever built per flow.

The work is split by source and clock hour.  Each part also holds the flows of the next clock hour,
which is as far as its own hours reach; the busiest source is thus spread over all its hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

HOUR = 3_600_000_000  # microseconds
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# Naive times as numbers and back, whatever the session's time zone.
MICROSECONDS = f"CAST(CAST(CAST(FLOW_START - {EPOCH} AS INTERVAL SECOND) AS DECIMAL(18, 6)) * 1000000 AS BIGINT)"
NAIVE_TIME = f"{EPOCH} + make_dt_interval(0, 0, 0, start / 1000000BD)"


def clock_hour(at: str | Column) -> Column:
    return F.floor((F.col(at) if isinstance(at, str) else at) / F.lit(HOUR))


def port_scans(flows: DataFrame, least: int = 10) -> DataFrame:
    """One row per source with an hour of ``least`` or more distinct destination ports.

    The row describes the source's hour with most ports, the earliest on ties: ``src_addr,
    window_start, ports, hosts, flows``.  Copies of a flow count once, and late records count at
    their start.
    """
    rows = flows.select(F.col("IPV4_SRC_ADDR").alias("src_addr"), F.col("L4_DST_PORT").alias("port"), F.col("IPV4_DST_ADDR").alias("host"),
                        "FLOW_ID", F.expr(MICROSECONDS).alias("at"))
    parts = rows.select("src_addr", "port", "at", F.explode(F.array(clock_hour("at"), clock_hour("at") - 1)).alias("part"))
    # Most parts have too few ports for any of their hours and end here.
    busy = parts.groupBy("src_addr", "part").agg(F.count_distinct("port").alias("n")).where(F.col("n") >= least).drop("n")
    near = parts.join(busy, ["src_addr", "part"])
    part = Window.partitionBy("src_addr", "part")
    previous = F.lag("at").over(Window.partitionBy("src_addr", "part", "port").orderBy("at"))
    begins = F.greatest(F.col("at") - HOUR, previous)
    steps = near.select("src_addr", "part", "at", begins.alias("begins")).select("src_addr", "part", F.inline(F.array(
        F.struct(F.col("begins").alias("at"), F.lit(1).alias("step"), F.lit(False).alias("starts")),
        F.struct("at", F.lit(-1).alias("step"), (clock_hour("at") == F.col("part")).alias("starts")))))
    ports = F.sum("step").over(part.orderBy("at").rangeBetween(Window.unboundedPreceding, -1))
    hours = steps.withColumn("ports", ports).where(F.col("starts") & (F.col("ports") >= least))
    best = hours.groupBy("src_addr").agg(F.max(F.struct("ports", (-F.col("at")).alias("start"))).alias("best")).select(
        "src_addr", "best.ports", (-F.col("best.start")).alias("start"))
    spans = best.select("*", F.explode(F.array(clock_hour("start"), clock_hour("start") + 1)).alias("part"))
    inside = rows.withColumn("part", clock_hour("at")).join(spans, ["src_addr", "part"]).where(
        (F.col("at") >= F.col("start")) & (F.col("at") < F.col("start") + HOUR))
    return inside.groupBy("src_addr", "start", "ports").agg(
        F.count_distinct("host").alias("hosts"), F.count_distinct("FLOW_ID").alias("flows")).select(
        "src_addr", F.expr(NAIVE_TIME).alias("window_start"), "ports", "hosts", "flows")


def flow_port_scan_suspects(spark: SparkSession, source_dir: str, least: int = 10) -> DataFrame:
    """Sources at the network edge that look like port scanners."""
    return port_scans(read_table(spark, source_dir, "perimeter_flows"), least)


# ------------------------------------------------------------ reference SQL

FLOW_PORT_SCAN_SUSPECTS_SQL = """
WITH f AS (SELECT DISTINCT * FROM perimeter_flows),
s AS (SELECT DISTINCT IPV4_SRC_ADDR, FLOW_START FROM f),
h AS (SELECT s.IPV4_SRC_ADDR AS src_addr, s.FLOW_START AS window_start, count(DISTINCT L4_DST_PORT) AS ports,
             count(DISTINCT IPV4_DST_ADDR) AS hosts, count(DISTINCT FLOW_ID) AS flows
      FROM s JOIN f ON f.IPV4_SRC_ADDR = s.IPV4_SRC_ADDR AND f.FLOW_START >= s.FLOW_START
                   AND f.FLOW_START < s.FLOW_START + INTERVAL 60 MINUTE
      GROUP BY 1, 2)
SELECT DISTINCT ON (src_addr) * FROM h WHERE ports >= 10 ORDER BY src_addr, ports DESC, window_start"""
