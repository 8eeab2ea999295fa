"""Jobs over the stored weather table: refreshing it, and the dashboard that reads it.

``weather_days`` is the table as earlier loads left it, with some days stored twice.  Neither the
dashboard nor any of its panels reads payloads.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.incremental import earliest_per_key, month_of
from tessera.operators.stats import box_stats
from tessera.operators.timeseries import moving_average
from tessera.plans import weather
from tessera.plans.weather import DAILY_COLUMNS, METRICS
from tessera.session import work_dir
from tessera.sources.tables import read_table


def stored_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per city and date of the stored table: the one that was inserted first."""
    days = read_table(spark, source_dir, "weather_days").withColumn("is_rainy", F.col("is_rainy").cast("tinyint"))
    return earliest_per_key(days, ["city", "date"], ["row_id"]).select(*DAILY_COLUMNS)


def weather_refresh_table(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Bring the stored table up to date: per city and date the row of the latest payload wins.

    Rows without a payload of their own stay.  An archive payload is fetched after its days and a
    forecast not later than its own, so observations always replace forecasts.
    """
    target = target or work_dir(spark, "weather_refresh")
    origin = {"payload_id": F.lit(None).cast("bigint"), "fetched_at": F.lit(None).cast("timestamp_ntz"), "month": month_of("date")}
    stored_days(spark, source_dir).withColumns(origin).write.partitionBy("month").parquet(target)
    return weather.load_weather(spark, weather.load_payloads(spark, source_dir), target, keep="last").select(*DAILY_COLUMNS)


def open_dates(days: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Unbroken runs of dates that are missing in ``days`` or lack one of ``measures``: one row per city and run.

    Dates count from a city's first row to the latest date of all cities.  Each complete row ends a
    run, so a run is what lies between two complete rows; no calendar is built.
    """
    complete = reduce(and_, [F.col(name).isNotNull() for name in measures])
    by_date = Window.partitionBy("city").orderBy("date")
    last = days.agg(F.max("date")).scalar()
    blocks = (days.select("city", "date", complete.alias("complete"))
              .withColumn("block", F.count_if("complete").over(by_date))
              .groupBy("city", "block").agg(F.min("date").alias("first"), F.bool_or("complete").alias("closed"),
                                            F.count_if(~F.col("complete")).alias("incomplete")))
    after = F.lead("first").over(Window.partitionBy("city").orderBy("block"))
    runs = blocks.select("city", F.date_add("first", F.col("closed").cast("int")).alias("start_date"),
                         F.coalesce(F.date_sub(after, 1), last).alias("end_date"), "incomplete")
    length = (F.date_diff("end_date", "start_date") + 1).cast("bigint")
    return runs.where(F.col("start_date") <= F.col("end_date")).select(
        "city", "start_date", "end_date", length.alias("days"), (length - F.col("incomplete")).alias("absent"))


def weather_backfill_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date ranges per city that the next load should fetch, as the stored table has no complete day there."""
    return open_dates(stored_days(spark, source_dir).where(F.col("date").isNotNull()), ["avg_temp", "total_precip", "avg_wind"])


def _items(rows: DataFrame, panel: str, values: Sequence[str], city: str | None = None, date: str | None = None,
           names: Sequence[str] | None = None) -> DataFrame:
    """One row per value column, as rows of the panel table."""
    items = F.array(*[F.struct(F.lit(name).alias("item"), F.col(value).cast("double").alias("value"))
                      for name, value in zip(names or values, values, strict=True)])
    return rows.select(F.lit(panel).alias("panel"), (F.col(city) if city else F.lit(None).cast("string")).alias("city"),
                       (F.col(date) if date else F.lit(None).cast("date")).alias("date"), F.inline(items))


def dashboard_panels(rows: DataFrame) -> DataFrame:
    """Every chart and headline figure of the selected ``rows``: ``panel, city, date, item, value``."""
    bins = weather.metric_histograms(rows).select(
        F.lit("histogram").alias("panel"), F.lit(None).cast("string").alias("city"), F.lit(None).cast("date").alias("date"),
        F.concat_ws(":", "metric", "bin").alias("item"), F.col("n").cast("double").alias("value"))
    cities = weather.metric_means(rows).select(
        F.lit("cities").alias("panel"), "city", F.lit(None).cast("date").alias("date"), F.col("metric").alias("item"), "value")
    box, periods, summary = box_stats(rows, "avg_temp"), weather.period_means(rows), weather.headline_figures(rows)
    trends = rows
    for metric in METRICS:
        trends = moving_average(trends, "city", "date", metric, 7, f"{metric}_trend")
    panels = [
        _items(box, "box", box.columns),
        _items(trends, "trend", [f"{metric}_trend" for metric in METRICS], "city", "date", METRICS),
        _items(periods, "periods", ["avg_temp", "total_precip", "avg_wind", "rainy_share"], "city", "period"),
        _items(summary, "summary", summary.columns),
    ]
    out = bins.unionByName(cities)
    for panel in panels:
        out = out.unionByName(panel)
    return out


def weather_dashboard(spark: SparkSession, source_dir: str, cities: Sequence[str] | None = None,
                      start: dt.date | None = None, end: dt.date | None = None, target: str | None = None) -> DataFrame:
    """Select days once, store them as the dashboard's data table, and write all panels from it.

    The tables are ``<target>/data`` and ``<target>/panels``.
    """
    target = target or work_dir(spark, "weather_dashboard")
    enriched = weather.enrich(stored_days(spark, source_dir))
    chosen = weather.select_weather(enriched, cities, start, end, all_cities=cities is None)
    chosen.write.parquet(f"{target}/data")
    panels = dashboard_panels(spark.read.schema(chosen.schema).parquet(f"{target}/data"))
    panels.write.parquet(f"{target}/panels")
    return spark.read.schema(panels.schema).parquet(f"{target}/panels")


# ------------------------------------------------------------ reference SQL

_DAYS_SQL = f"""SELECT DISTINCT ON (city, date) {", ".join(DAILY_COLUMNS)} FROM weather_days ORDER BY city, date, row_id"""
WEATHER_REFRESH_TABLE_SQL = f"""WITH {weather._HOURLY_SQL},
latest AS (SELECT DISTINCT ON (city, date) {", ".join(DAILY_COLUMNS)} FROM dc WHERE {weather._BOTH}
           ORDER BY city, date, fetched_at DESC, payload_id DESC),
old AS ({_DAYS_SQL})
SELECT * FROM latest UNION ALL SELECT * FROM old WHERE (city, date) NOT IN (SELECT (city, date) FROM latest)"""


def _panel_sql(query: str) -> str:
    """A dashboard query over all stored days instead of the first city of the loaded payloads."""
    enriched = weather._ENRICHED_SQL
    source = f"WITH w AS ({_DAYS_SQL})" + enriched.removeprefix(weather._W_SQL)
    every_city = source.replace("SELECT * FROM en WHERE city = (SELECT min(city) FROM en)", "SELECT * FROM en")
    return every_city + query.removeprefix(enriched)


def _items_sql(panel: str, query: str, values: Sequence[str], place: str = "NULL, NULL") -> str:
    items = ", ".join(f"('{value}', CAST({value} AS DOUBLE))" for value in values)
    return f"SELECT '{panel}', {place}, i.item, i.value FROM ({_panel_sql(query)}) q, LATERAL (VALUES {items}) i(item, value)"


WEATHER_DASHBOARD_SQL = "SELECT * FROM (" + "\nUNION ALL ".join([
    f"SELECT 'histogram', NULL, NULL, metric || ':' || bin, CAST(n AS DOUBLE) FROM ({_panel_sql(weather.WEATHER_HISTOGRAMS_SQL)})",
    f"SELECT 'cities', city, NULL, metric, value FROM ({_panel_sql(weather.WEATHER_CITY_COMPARISON_SQL)})",
    *[f"SELECT 'trend', city, date, '{metric}', moving_avg FROM ({_panel_sql(weather.WEATHER_TREND_SQL.replace(tail, new))})"
      for metric in METRICS for tail, new in [("avg(avg_temp) OVER", f"avg({metric}) OVER")]],
    _items_sql("box", weather.WEATHER_TEMPERATURE_BOX_SQL,
               ["n", "minimum", "q1", "median", "q3", "maximum", "lower_whisker", "upper_whisker", "outliers"]),
    _items_sql("periods", weather.WEATHER_PERIODS_SQL, ["avg_temp", "total_precip", "avg_wind", "rainy_share"], "city, period"),
    _items_sql("summary", weather.WEATHER_SUMMARY_SQL,
               ["avg_temp", "total_precip", "avg_wind", "rainy_share", "avg_comfort", "max_comfort"]),
]) + ") t(panel, city, date, item, value)"
WEATHER_BACKFILL_REQUESTS_SQL = f"""
WITH w AS ({_DAYS_SQL}),
wanted AS (SELECT city, CAST(unnest(generate_series(min(date), (SELECT max(date) FROM w), INTERVAL 1 DAY)) AS DATE) AS date
           FROM w WHERE date IS NOT NULL GROUP BY city),
missing AS (SELECT d.city, d.date, w.date IS NULL AS absent,
                   d.date - CAST(row_number() OVER (PARTITION BY d.city ORDER BY d.date) AS INTEGER) AS run
            FROM wanted d LEFT JOIN w ON w.date = d.date AND w.city IS NOT DISTINCT FROM d.city
            WHERE w.date IS NULL OR avg_temp IS NULL OR total_precip IS NULL OR avg_wind IS NULL)
SELECT city, min(date) AS start_date, max(date) AS end_date, count(*) AS days, count(*) FILTER (WHERE absent) AS absent
FROM missing GROUP BY city, run"""
