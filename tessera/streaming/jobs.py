"""Structured Streaming jobs over landed files.

All three jobs read a folder of Parquet files with a declared schema,
record progress in a checkpoint folder (so a restart neither loses nor
repeats a micro-batch) and write through ``foreachBatch`` with an
idempotent keyed merge, so a micro-batch replayed after a failure leaves
the target unchanged.

* Weather: payload files become daily rows merged keep-first into the
  month-partitioned weather table.  Archive rows reach 90 days back, so
  no watermark is used: the table itself is the state.
* Flows: hourly windows of FLOW_START per destination with a 7-day
  watermark (records arrive up to 7 days late); copies are dropped within
  the watermark, and updated window counts are upserted into a table
  partitioned by day.
* Currency bot: each new message gets its reply once; replies are
  inserted by message_id into a table partitioned by sent date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.incremental import merge_new_keys, replace_rows
from tessera.plans.flows import is_attack, suspicious_rule
from tessera.plans.fx import convert_all, parse_requests, rates_table, reply_texts
from tessera.plans.weather import load_weather
from tessera.session import stored
from tessera.sources.tables import SCHEMAS


def _file_stream(spark: SparkSession, landing: str, table: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _start(df: DataFrame, fn, checkpoint: str, output_mode: str = "append", name: str | None = None,
           available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ------------------------------------------------------------------ weather

def start_weather_ingest(spark: SparkSession, landing: str, target: str, checkpoint: str,
                         files_per_batch: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch of landed weather payloads into the weather table at ``target``."""
    def merge(batch: DataFrame, epoch_id: int) -> None:
        load_weather(batch.sparkSession, batch, target)

    stream = _file_stream(spark, landing, "weather_payloads", files_per_batch)
    return _start(stream, merge, checkpoint, name=None, available_now=available_now)


# -------------------------------------------------------------------- flows

def flow_windows(stream: DataFrame, lateness: str = "7 days") -> DataFrame:
    """Hourly counts per destination of distinct flows, rule hits and labelled attacks."""
    if stream.sparkSession.conf.get("spark.sql.session.timeZone") not in ("UTC", "Etc/UTC", "Z", "+00:00"):
        raise ValueError("flow windows need spark.sql.session.timeZone=UTC")
    events = stream.withColumn("__event", F.col("FLOW_START").cast("timestamp"))
    events = events.withWatermark("__event", lateness).dropDuplicates(["FLOW_ID", "__event"])
    return events.groupBy(F.window("__event", "1 hour").alias("w"), F.col("IPV4_DST_ADDR").alias("dst_addr")).agg(
        F.count(F.lit(1)).alias("flows"), F.count_if(suspicious_rule()).alias("suspicious"),
        F.count_if(is_attack()).alias("attacks"))


def start_flow_screening(spark: SparkSession, landing: str, target: str, checkpoint: str,
                         files_per_batch: int | None = 1, lateness: str = "7 days",
                         available_now: bool = True) -> StreamingQuery:
    """Maintain hourly screening counts per destination in the table at ``target``."""
    def upsert(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.select(
            F.col("w.start").cast("timestamp_ntz").alias("window_start"), "dst_addr", "flows", "suspicious",
            "attacks").withColumn("day", F.to_date("window_start"))
        replace_rows(batch.sparkSession, rows, target, ["window_start", "dst_addr"], "day")

    windows = flow_windows(_file_stream(spark, landing, "netflows", files_per_batch), lateness)
    return _start(windows, upsert, checkpoint, output_mode="update", available_now=available_now)


def read_flow_screening(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select("window_start", "dst_addr", "flows", "suspicious", "attacks")


# ------------------------------------------------------------- currency bot

def start_fx_replies(spark: SparkSession, landing: str, rate_payloads: str, target: str, checkpoint: str,
                     files_per_batch: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Reply once to every message that arrives, at the rates landed in ``rate_payloads`` by then.

    The folder of rate payloads is listed anew for every micro-batch, so a running bot uses rates
    that arrived after it started.
    """
    def answer(batch: DataFrame, epoch_id: int) -> None:
        s = batch.sparkSession
        rates = rates_table(s.read.schema(SCHEMAS["fx_rate_payloads"]).parquet(rate_payloads))
        replies = stored(reply_texts(convert_all(parse_requests(batch), rates)).select(
            "message_id", "chat_id", "reply", F.to_date("sent_at").alias("sent_date")), "fx_replies")
        merge_new_keys(s, replies, target, ["message_id"], "sent_date")

    stream = _file_stream(spark, landing, "fx_messages", files_per_batch)
    return _start(stream, answer, checkpoint, available_now=available_now)


# ------------------------------------------------------------ reference SQL

FLOW_STREAM_SCREENING_SQL = """
SELECT date_trunc('hour', FLOW_START) AS window_start, IPV4_DST_ADDR AS dst_addr, count(*) AS flows,
       count(*) FILTER (WHERE CAST(IN_BYTES AS DOUBLE) / (OUT_BYTES + 1) > 10 AND FLOW_DURATION_MILLISECONDS < 500
                        AND IN_PKTS > 10) AS suspicious,
       count(*) FILTER (WHERE Label <> 0) AS attacks
FROM (SELECT DISTINCT * FROM netflows) GROUP BY 1, 2"""
