"""Weather ingestion and dashboards.

Ingestion: landed hourly API payloads (``weather_payloads``) are validated,
flattened and rolled up to one row per payload and UTC date.  Archive
payloads contribute the days before their fetch date, forecasts the days
from it on.  The weather table keeps, per city and date, the row of the
earliest payload (by fetched_at, then payload_id); it is a Parquet table
partitioned by month, and every load is an idempotent keyed append.

Dashboards: the daily table is enriched (NULLs filled with whole-table
medians, temperature and rain bands, a comfort verdict), then filtered to
chosen cities and dates, then summarised.

Readings are parsed as decimals, so daily sums are exact and the rainy
flag (total rain above 1.0 mm) never flips on a floating-point residue;
means are the exact decimal sum divided by the count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import cut, flag
from tessera.operators.incremental import earliest_per_key, merge_latest, merge_new_keys, month_of
from tessera.operators.stats import box_stats, equal_width_histogram, exact_quantiles
from tessera.operators.timeseries import moving_average, resample
from tessera.session import stored, work_dir
from tessera.sources.payloads import flatten_hourly, parse_weather_payloads, weather_quarantine
from tessera.sources.tables import read_table

RAINY_MM = 1.0
METRICS = ("avg_temp", "total_precip", "avg_wind")
# Temperature bands (right-closed, degrees C) and rain bands (right-closed, mm).
TEMP_EDGES, TEMP_LABELS = (-100.0, 5.0, 20.0, 50.0), ("cold", "moderate", "hot")
RAIN_EDGES, RAIN_LABELS = (-0.1, 0.1, 5.0, 100.0), ("none", "light", "heavy")
COMFORT_LABELS = ("comfortable", "not comfortable")
DAILY_COLUMNS = ("city", "date", "avg_temp", "total_precip", "avg_wind", "is_rainy", "comfort_index")
ENRICHED_COLUMNS = DAILY_COLUMNS + ("temp_category", "precip_level", "comfort", "comfort_label")
# The stored weather table: daily columns, the provenance of each row and the month partition.
TABLE_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("avg_temp", T.DoubleType()), T.StructField("total_precip", T.DoubleType()),
    T.StructField("avg_wind", T.DoubleType()), T.StructField("is_rainy", T.ByteType()),
    T.StructField("comfort_index", T.DoubleType()), T.StructField("payload_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("month", T.DateType()),
])


def load_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "weather_payloads")


# ----------------------------------------------------------------- ingestion

def comfort_index(temp: Column, precip: Column, wind: Column) -> Column:
    """-3 * rain - 0.7 * wind - 0.6 * |temperature - 20|; higher is more comfortable."""
    return (F.lit(-3.0) * precip - F.lit(0.7) * wind - F.lit(0.6) * F.abs(temp - F.lit(20.0)))


def daily_per_payload(hourly: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Roll hourly rows up to one row per payload and UTC date.

    The input arrives hash-partitioned by payload_id (from the copy
    removal), which already clusters every (payload, date) group, so this
    aggregate adds no shuffle.
    """
    def mean(c: str) -> Column:
        return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))

    keys = ["payload_id", "city", "kind", "fetched_at", *extra_keys]
    agg = hourly.groupBy(*keys, F.to_date("ts").alias("date")).agg(
        mean("temperature").alias("avg_temp"),
        F.coalesce(F.sum("precipitation"), F.lit(0)).alias("__rain"),
        mean("wind_speed").alias("avg_wind"))
    return agg.select(
        *keys, "date", "avg_temp",
        F.col("__rain").cast("double").alias("total_precip"), "avg_wind",
        flag(F.col("__rain") > F.lit(RAINY_MM)).alias("is_rainy"))


def daily_with_rejects(parsed: DataFrame) -> DataFrame:
    """One pass over parsed payloads: daily rows of good ones and one marker row per rejected one.

    Rejected payloads keep their ``status`` and ``reason`` and have no date,
    so a single scan of the bodies feeds both the quarantine and the daily
    table.
    """
    base = parsed.select("payload_id", "city", "kind", "fetched_at", "status", "reason",
                         F.col("h.time").alias("t"), F.col("h.temperature_2m").alias("temperature"),
                         F.col("h.precipitation").alias("precipitation"),
                         F.col("h.wind_speed_10m").alias("wind_speed"))
    zipped = F.when(F.col("reason").isNull(), F.arrays_zip("t", "temperature", "precipitation", "wind_speed"))
    rows = base.select("payload_id", "city", "kind", "fetched_at", "status", "reason",
                       F.explode_outer(zipped).alias("z"))
    hourly = rows.select("payload_id", "city", "kind", "fetched_at", "status", "reason",
                         F.col("z.t").try_cast("timestamp_ntz").alias("ts"), F.col("z.temperature").alias("temperature"),
                         F.col("z.precipitation").alias("precipitation"), F.col("z.wind_speed").alias("wind_speed"))
    return daily_per_payload(hourly, ("status", "reason"))


def with_comfort(daily: DataFrame) -> DataFrame:
    return daily.withColumn("comfort_index", comfort_index(F.col("avg_temp"), F.col("total_precip"),
                                                           F.col("avg_wind")))


def candidate_rows(daily: DataFrame, kinds: Sequence[str] = ("archive", "forecast")) -> DataFrame:
    """Archive rows before the fetch date and forecast rows from it on."""
    fetch_date = F.to_date("fetched_at")
    keep = F.lit(False)
    if "archive" in kinds:
        keep = keep | ((F.col("kind") == "archive") & (F.col("date") < fetch_date))
    if "forecast" in kinds:
        keep = keep | ((F.col("kind") == "forecast") & (F.col("date") >= fetch_date))
    return with_comfort(daily.where(keep))


def weather_table(candidates: DataFrame) -> DataFrame:
    """Per city and date the candidate of the earliest payload, with its provenance and month."""
    cols = [*DAILY_COLUMNS, "payload_id", "fetched_at"]
    best = earliest_per_key(candidates.select(*cols), ["city", "date"], ["fetched_at", "payload_id"])
    return best.withColumn("month", month_of("date"))


def daily_candidates(payloads: DataFrame, kinds: Sequence[str] = ("archive", "forecast")) -> DataFrame:
    parsed = parse_weather_payloads(payloads)
    return candidate_rows(daily_per_payload(flatten_hourly(parsed)), kinds)


def load_weather(spark: SparkSession, payloads: DataFrame, target: str,
                 kinds: Sequence[str] = ("archive", "forecast"), keep: str = "first") -> DataFrame:
    """Merge the daily rows of ``payloads`` into the weather table at ``target``; returns the table.

    Per city and date the row of the earliest payload stays, and a stored row is never replaced.
    With ``keep="last"`` the latest payload wins instead, over stored rows too.  Rerunning the
    same payloads changes nothing either way.  Rejected payloads are added, once each, to
    ``<target>_quarantine``.  The daily rows are stored first, so the bodies are parsed once for
    both, and not again if an executor is lost.
    """
    payloads = payloads.where(F.col("kind").isin(*kinds))
    combined = stored(daily_with_rejects(parse_weather_payloads(payloads)), "weather_daily")
    rejected = combined.where(F.col("reason").isNotNull())
    quarantine = rejected.select("payload_id", "city", "kind", "fetched_at", "status", "reason",
                                 month_of(F.to_date("fetched_at")).alias("month"))
    merge_new_keys(spark, quarantine, f"{target}_quarantine", ["payload_id"])
    good = combined.where(F.col("reason").isNull() & F.col("date").isNotNull()).drop("status", "reason")
    if keep == "last":
        rows = candidate_rows(good, kinds).withColumn("month", month_of("date"))
        merge_latest(spark, rows.select(*TABLE_SCHEMA.names), target, ["city", "date"], ["fetched_at", "payload_id"])
    else:
        merge_new_keys(spark, weather_table(candidate_rows(good, kinds)), target, ["city", "date"])
    return spark.read.schema(TABLE_SCHEMA).parquet(target)


def _fresh_load(spark: SparkSession, source_dir: str, kinds: Sequence[str], job: str) -> DataFrame:
    table = load_weather(spark, load_payloads(spark, source_dir), work_dir(spark, job), kinds)
    return table.select(*DAILY_COLUMNS)


def weather_load_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive payloads into an empty weather table: past days, first payload per city and date."""
    return _fresh_load(spark, source_dir, ("archive",), "weather_history")


def weather_load_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast payloads into an empty weather table: days from the fetch date on."""
    return _fresh_load(spark, source_dir, ("forecast",), "weather_forecast")


def weather_load_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """History and forecast rows of every payload merged into one weather table."""
    return _fresh_load(spark, source_dir, ("archive", "forecast"), "weather_all")


def weather_merge_batch(spark: SparkSession, source_dir: str,
                        cut_time: dt.datetime = dt.datetime(2025, 4, 1)) -> DataFrame:
    """Load payloads fetched before ``cut_time``, then merge the later ones as one new batch."""
    payloads = load_payloads(spark, source_dir)
    target = work_dir(spark, "weather_merge")
    before = F.col("fetched_at") < F.lit(cut_time).cast("timestamp_ntz")
    load_weather(spark, payloads.where(before), target)
    table = load_weather(spark, payloads.where(~before), target)
    return table.select(*DAILY_COLUMNS)


def weather_hourly_rows(spark: SparkSession, source_dir: str, quarantine: str | None = None) -> DataFrame:
    """Hourly rows of good payloads (readings as doubles); rejected payloads written aside."""
    parsed = parse_weather_payloads(load_payloads(spark, source_dir))
    weather_quarantine(parsed).write.mode("overwrite").parquet(
        quarantine or work_dir(spark, "weather_quarantine"))
    h = flatten_hourly(parsed)
    return h.select("payload_id", "city", "kind", "fetched_at", "ts",
                    *[F.col(c).cast("double").alias(c) for c in ("temperature", "precipitation", "wind_speed")])


def weather_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily weather per payload and date, without date split or merging."""
    daily = daily_per_payload(flatten_hourly(parse_weather_payloads(load_payloads(spark, source_dir))))
    return daily.select("payload_id", "city", "kind", "date", "avg_temp", "total_precip", "avg_wind", "is_rainy")


def weather_comfort_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comfort index per payload and date, as computed at ingest."""
    daily = with_comfort(daily_per_payload(flatten_hourly(parse_weather_payloads(load_payloads(spark, source_dir)))))
    return daily.select("payload_id", "date", "comfort_index")


def weather_ingest_window(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2025, 4, 1),
                          cities: Sequence[str] | None = None, back_days: int = 90,
                          ahead_days: int = 6) -> DataFrame:
    """Hourly rows of listed cities between ``as_of - back_days`` and ``as_of + ahead_days``."""
    payloads = load_payloads(spark, source_dir)
    if cities is not None:
        payloads = payloads.where(F.col("city").isin(list(cities)))
    h = flatten_hourly(parse_weather_payloads(payloads))
    day = F.to_date("ts")
    h = h.where(day.between(F.date_sub(F.lit(as_of), back_days), F.date_add(F.lit(as_of), ahead_days)))
    return h.select("payload_id", "city", "ts",
                    *[F.col(c).cast("double").alias(c) for c in ("temperature", "precipitation", "wind_speed")])


def weather_temperature_quantiles_approx(spark: SparkSession, source_dir: str,
                                         accuracy: int = 10000) -> DataFrame:
    """Approximate hourly-temperature deciles per city over every good payload hour."""
    h = flatten_hourly(parse_weather_payloads(load_payloads(spark, source_dir)))
    probs = F.array(*[F.lit(round(0.1 * i, 1)) for i in range(1, 10)])
    agg = (h.where(F.col("temperature").isNotNull())
           .groupBy("city").agg(F.percentile_approx(F.col("temperature").cast("double"), probs, accuracy).alias("v")))
    return agg.select("city", F.inline(F.arrays_zip(probs.alias("p"), F.col("v").alias("value"))))


# ---------------------------------------------------------------- dashboards

def enrich(weather: DataFrame) -> DataFrame:
    """Fill NULL metrics with exact whole-table medians and add bands and the comfort verdict.

    The three medians come from one distributed ranked sort over the
    unpivoted metrics; the three resulting numbers enter the plan as
    literals.
    """
    long = weather.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("v")) for m in METRICS])).alias("kv")).select("kv.*")
    medians = {r["metric"]: r["value"] for r in exact_quantiles(long, "v", [0.5], ["metric"]).collect()}
    filled = weather
    for m in METRICS:
        filled = filled.withColumn(m, F.coalesce(F.col(m), F.lit(medians.get(m)).cast("double")))
    filled = filled.withColumn("is_rainy", F.coalesce(F.col("is_rainy"), F.lit(0)).cast("tinyint"))
    t, r, w = F.col("avg_temp"), F.col("total_precip"), F.col("avg_wind")
    comfort = F.coalesce((t > 15) & (t < 25) & (w < 5) & (F.col("is_rainy") == 0), F.lit(False))
    return filled.select(
        *DAILY_COLUMNS,
        cut(t, TEMP_EDGES, TEMP_LABELS).alias("temp_category"),
        cut(r, RAIN_EDGES, RAIN_LABELS).alias("precip_level"),
        comfort.alias("comfort"),
        F.when(comfort, F.lit(COMFORT_LABELS[0])).otherwise(F.lit(COMFORT_LABELS[1])).alias("comfort_label"))


def daily_weather(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Run the full load into a weather table and read it back for the dashboards.

    The dashboards read the stored table, as they would in production, so
    their plans start at a Parquet scan instead of re-parsing payloads.
    """
    table = load_weather(spark, load_payloads(spark, source_dir), target or work_dir(spark, "weather_table"))
    return table.select(*DAILY_COLUMNS)


def weather_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily weather with medians filled and bands and comfort verdict added."""
    return enrich(daily_weather(spark, source_dir))


def select_weather(enriched: DataFrame, cities: Sequence[str] | None = None,
                   start: dt.date | None = None, end: dt.date | None = None,
                   all_cities: bool = False) -> DataFrame:
    """Rows of chosen cities (default: the first city in binary order) between inclusive dates."""
    out = enriched
    if cities is not None:
        out = out.where(F.col("city").isin(list(cities))) if cities else out.where(F.lit(False))
    elif not all_cities:
        first = enriched.agg(F.min("city")).first()[0]
        out = out.where(F.col("city") == F.lit(first))
    if start is not None:
        out = out.where(F.col("date") >= F.lit(start))
    if end is not None:
        out = out.where(F.col("date") <= F.lit(end))
    return out


def weather_selection(spark: SparkSession, source_dir: str, cities: Sequence[str] | None = None,
                      start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Enriched rows for chosen cities and an inclusive date range."""
    return select_weather(weather_enriched(spark, source_dir), cities, start, end)


def _metric_long(sel: DataFrame) -> DataFrame:
    return sel.select("city", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS])).alias("kv")).select(
        "city", "kv.metric", "kv.value")


def metric_histograms(rows: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width bins of each metric."""
    return equal_width_histogram(_metric_long(rows), "value", bins, ["metric"])


def metric_means(rows: DataFrame) -> DataFrame:
    """Mean of each metric per city, in long form."""
    return _metric_long(rows).groupBy("city", "metric").agg(F.avg("value").alias("value"))


def metric_trend(rows: DataFrame, metric: str = "avg_temp", window: int = 7) -> DataFrame:
    """A daily metric per city with its trailing moving average over rows."""
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}")
    if not 3 <= window <= 30:
        raise ValueError("window must be between 3 and 30")
    return moving_average(rows.select("city", "date", F.col(metric).alias("value")), "city", "date", "value", window)


def period_means(rows: DataFrame, freq: str = "W") -> DataFrame:
    """Weather per city and day, Sunday-labelled week or month end."""
    out = resample(rows.withColumn("rainy_share", F.col("is_rainy").cast("double")), "city", "date", freq,
                   means=["avg_temp", "avg_wind", "rainy_share"], sums=["total_precip"])
    return out.select("city", "period", "avg_temp", "total_precip", "avg_wind", "rainy_share")


def headline_figures(rows: DataFrame) -> DataFrame:
    """Means, total rain, rainy share, mean and best comfort over all rows."""
    return rows.agg(F.avg("avg_temp").alias("avg_temp"), F.sum("total_precip").alias("total_precip"),
                    F.avg("avg_wind").alias("avg_wind"), F.avg("is_rainy").alias("rainy_share"),
                    F.avg("comfort_index").alias("avg_comfort"), F.max("comfort_index").alias("max_comfort"))


def weather_histograms(spark: SparkSession, source_dir: str, bins: int = 30, **selection) -> DataFrame:
    """Thirty equal-width bins per metric over the selected days."""
    return metric_histograms(weather_selection(spark, source_dir, **selection), bins)


def weather_temperature_box(spark: SparkSession, source_dir: str, **selection) -> DataFrame:
    """Box statistics of daily mean temperature over the selected days."""
    return box_stats(weather_selection(spark, source_dir, **selection), "avg_temp")


def weather_city_comparison(spark: SparkSession, source_dir: str, cities: Sequence[str] | None = None,
                            start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Mean of each metric per selected city (default all cities), in long form."""
    return metric_means(select_weather(weather_enriched(spark, source_dir), cities, start, end, all_cities=cities is None))


def weather_trend(spark: SparkSession, source_dir: str, metric: str = "avg_temp", window: int = 7,
                  **selection) -> DataFrame:
    """A daily metric per selected city with its trailing moving average over rows."""
    return metric_trend(weather_selection(spark, source_dir, **selection), metric, window)


def weather_periods(spark: SparkSession, source_dir: str, freq: str = "W", **selection) -> DataFrame:
    """Selected weather per city resampled to days, Sunday-labelled weeks or month ends."""
    return period_means(weather_selection(spark, source_dir, **selection), freq)


def weather_summary(spark: SparkSession, source_dir: str, **selection) -> DataFrame:
    """Headline figures of the selection: means, total rain, rainy share, mean and best comfort."""
    return headline_figures(weather_selection(spark, source_dir, **selection))


# ------------------------------------------------------------ reference SQL

_HOURLY_SQL = """
p AS (SELECT DISTINCT * FROM weather_payloads),
j AS (SELECT payload_id, city, kind, fetched_at, status,
             CASE WHEN json_valid(body) THEN from_json(json_extract(body, '$.hourly'),
               '{"time": ["VARCHAR"], "temperature_2m": ["DECIMAL(18,6)"], "precipitation": ["DECIMAL(18,6)"],
                 "wind_speed_10m": ["DECIMAL(18,6)"]}') END AS h
      FROM p),
g AS (SELECT * FROM j WHERE status = 200 AND h.time IS NOT NULL AND h.temperature_2m IS NOT NULL
        AND h.precipitation IS NOT NULL AND h.wind_speed_10m IS NOT NULL
        AND len(h.time) = len(h.temperature_2m) AND len(h.time) = len(h.precipitation)
        AND len(h.time) = len(h.wind_speed_10m)),
hr AS (SELECT payload_id, city, kind, fetched_at, strptime(t, '%Y-%m-%dT%H:%M') AS ts,
              temperature, precipitation, wind_speed
       FROM (SELECT payload_id, city, kind, fetched_at, unnest(h.time) AS t, unnest(h.temperature_2m) AS temperature,
                    unnest(h.precipitation) AS precipitation, unnest(h.wind_speed_10m) AS wind_speed FROM g)),
d AS (SELECT payload_id, city, kind, fetched_at, CAST(ts AS DATE) AS date,
             CAST(sum(temperature) AS DOUBLE) / count(temperature) AS avg_temp,
             CAST(coalesce(sum(precipitation), 0) AS DOUBLE) AS total_precip,
             CAST(sum(wind_speed) AS DOUBLE) / count(wind_speed) AS avg_wind,
             CAST(coalesce(sum(precipitation), 0) > 1.0 AS TINYINT) AS is_rainy
      FROM hr GROUP BY payload_id, city, kind, fetched_at, CAST(ts AS DATE)),
dc AS (SELECT *, -3.0::DOUBLE * total_precip - 0.7::DOUBLE * avg_wind
                 - 0.6::DOUBLE * abs(avg_temp - 20.0::DOUBLE) AS comfort_index FROM d)"""


def _table_sql(kinds: str) -> str:
    return f"""
c AS (SELECT * FROM dc WHERE {kinds}),
w AS (SELECT DISTINCT ON (city, date) city, date, avg_temp, total_precip, avg_wind, is_rainy, comfort_index
      FROM c ORDER BY city, date, fetched_at, payload_id)"""


_BOTH = ("(kind = 'archive' AND date < CAST(fetched_at AS DATE)) "
         "OR (kind = 'forecast' AND date >= CAST(fetched_at AS DATE))")
_W_SQL = "WITH " + _HOURLY_SQL + "," + _table_sql(_BOTH)
_ENRICHED_SQL = _W_SQL + """,
m AS (SELECT quantile_cont(avg_temp, 0.5) AS mt, quantile_cont(total_precip, 0.5) AS mp,
             quantile_cont(avg_wind, 0.5) AS mw FROM w),
f AS (SELECT city, date, coalesce(avg_temp, mt) AS avg_temp, coalesce(total_precip, mp) AS total_precip,
             coalesce(avg_wind, mw) AS avg_wind, CAST(coalesce(is_rainy, 0) AS TINYINT) AS is_rainy, comfort_index
      FROM w, m),
e AS (SELECT *,
        CASE WHEN avg_temp > -100 AND avg_temp <= 5 THEN 'cold' WHEN avg_temp > 5 AND avg_temp <= 20 THEN 'moderate'
             WHEN avg_temp > 20 AND avg_temp <= 50 THEN 'hot' END AS temp_category,
        CASE WHEN total_precip > -0.1 AND total_precip <= 0.1 THEN 'none'
             WHEN total_precip > 0.1 AND total_precip <= 5 THEN 'light'
             WHEN total_precip > 5 AND total_precip <= 100 THEN 'heavy' END AS precip_level,
        coalesce(avg_temp > 15 AND avg_temp < 25 AND avg_wind < 5 AND is_rainy = 0, false) AS comfort
      FROM f),
en AS (SELECT *, CASE WHEN comfort THEN 'comfortable' ELSE 'not comfortable' END AS comfort_label FROM e),
sel AS (SELECT * FROM en WHERE city = (SELECT min(city) FROM en))"""

WEATHER_HOURLY_ROWS_SQL = ("WITH " + _HOURLY_SQL + """
SELECT payload_id, city, kind, fetched_at, ts, CAST(temperature AS DOUBLE) AS temperature,
       CAST(precipitation AS DOUBLE) AS precipitation, CAST(wind_speed AS DOUBLE) AS wind_speed FROM hr""")
WEATHER_DAILY_SQL = ("WITH " + _HOURLY_SQL +
                     "\nSELECT payload_id, city, kind, date, avg_temp, total_precip, avg_wind, is_rainy FROM d")
WEATHER_COMFORT_INDEX_SQL = "WITH " + _HOURLY_SQL + "\nSELECT payload_id, date, comfort_index FROM dc"
WEATHER_INGEST_WINDOW_SQL = ("WITH " + _HOURLY_SQL + """
SELECT payload_id, city, ts, CAST(temperature AS DOUBLE) AS temperature,
       CAST(precipitation AS DOUBLE) AS precipitation, CAST(wind_speed AS DOUBLE) AS wind_speed FROM hr
WHERE CAST(ts AS DATE) BETWEEN DATE '2025-04-01' - 90 AND DATE '2025-04-01' + 6""")
WEATHER_LOAD_HISTORY_SQL = ("WITH " + _HOURLY_SQL + "," + _table_sql(
    "kind = 'archive' AND date < CAST(fetched_at AS DATE)") + "\nSELECT * FROM w")
WEATHER_LOAD_FORECAST_SQL = ("WITH " + _HOURLY_SQL + "," + _table_sql(
    "kind = 'forecast' AND date >= CAST(fetched_at AS DATE)") + "\nSELECT * FROM w")
WEATHER_LOAD_ALL_SQL = _W_SQL + "\nSELECT * FROM w"
WEATHER_MERGE_BATCH_SQL = WEATHER_LOAD_ALL_SQL
WEATHER_ENRICHED_SQL = _ENRICHED_SQL + "\nSELECT * EXCLUDE (comfort_label), comfort_label FROM en"
WEATHER_SELECTION_SQL = _ENRICHED_SQL + "\nSELECT * FROM sel"
WEATHER_HISTOGRAMS_SQL = _ENRICHED_SQL + """,
lv AS (SELECT 'avg_temp' AS metric, avg_temp AS v FROM sel UNION ALL SELECT 'total_precip', total_precip FROM sel
       UNION ALL SELECT 'avg_wind', avg_wind FROM sel),
st AS (SELECT metric, min(v) AS lo, (max(v) - min(v)) / 30.0::DOUBLE AS wd FROM lv WHERE v IS NOT NULL GROUP BY metric),
bn AS (SELECT lv.metric, CASE WHEN st.wd = 0 THEN 1 ELSE least(CAST(floor((v - lo) / wd) AS INTEGER) + 1, 30) END AS bin
       FROM lv JOIN st USING (metric) WHERE v IS NOT NULL),
ct AS (SELECT metric, bin, count(*) AS n FROM bn GROUP BY metric, bin)
SELECT st.metric, CAST(b AS INTEGER) AS bin, lo + (b - 1) * wd AS lower, lo + b * wd AS upper, coalesce(ct.n, 0) AS n
FROM st, generate_series(1, 30) g(b) LEFT JOIN ct ON ct.metric = st.metric AND ct.bin = g.b"""
WEATHER_TEMPERATURE_BOX_SQL = _ENRICHED_SQL + """,
v AS (SELECT avg_temp AS x FROM sel WHERE avg_temp IS NOT NULL),
q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM v)
SELECT count(x) AS n, min(x) AS minimum, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       max(x) AS maximum, min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(x) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM v, q"""
WEATHER_CITY_COMPARISON_SQL = _ENRICHED_SQL + """
SELECT city, 'avg_temp' AS metric, avg(avg_temp) AS value FROM en GROUP BY city
UNION ALL SELECT city, 'total_precip', avg(total_precip) FROM en GROUP BY city
UNION ALL SELECT city, 'avg_wind', avg(avg_wind) FROM en GROUP BY city"""
WEATHER_TREND_SQL = _ENRICHED_SQL + """
SELECT city, date, avg_temp AS value,
       avg(avg_temp) OVER (PARTITION BY city ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg
FROM sel"""
WEATHER_PERIODS_SQL = _ENRICHED_SQL + """,
wk AS (SELECT city, CAST(date + ((7 - dayofweek(date)) % 7) * INTERVAL 1 DAY AS DATE) AS period,
              avg_temp, total_precip, avg_wind, is_rainy FROM sel),
gr AS (SELECT city, period, avg(avg_temp) AS avg_temp, sum(total_precip) AS total_precip, avg(avg_wind) AS avg_wind,
              avg(CAST(is_rainy AS DOUBLE)) AS rainy_share FROM wk GROUP BY city, period),
sp AS (SELECT city, CAST(unnest(generate_series(min(period), max(period), INTERVAL 7 DAY)) AS DATE) AS period
       FROM gr GROUP BY city)
SELECT sp.city, sp.period, gr.avg_temp, coalesce(gr.total_precip, 0.0) AS total_precip, gr.avg_wind, gr.rainy_share
FROM sp LEFT JOIN gr ON gr.city = sp.city AND gr.period = sp.period"""
WEATHER_SUMMARY_SQL = _ENRICHED_SQL + """
SELECT avg(avg_temp) AS avg_temp, sum(total_precip) AS total_precip, avg(avg_wind) AS avg_wind,
       avg(is_rainy) AS rainy_share, avg(comfort_index) AS avg_comfort, max(comfort_index) AS max_comfort FROM sel"""


def city_extremes(weather: DataFrame) -> DataFrame:
    """Per city the hottest, coldest, wettest and windiest day (earliest date on ties; NULLs ignored)."""
    measures = [("hottest", "avg_temp", True), ("coldest", "avg_temp", False),
                ("wettest", "total_precip", True), ("windiest", "avg_wind", True)]
    long = weather.select("city", "date", F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(col).alias("value"),
                 (-F.col(col) if high else F.col(col)).alias("key"))
        for name, col, high in measures])).alias("m")).select("city", "date", "m.*")
    best = long.where(F.col("value").isNotNull()).groupBy("city", "measure").agg(
        F.min_by(F.struct("date", "value"), F.struct("key", "date")).alias("b"))
    return best.select("city", "measure", "b.date", "b.value")


def forecast_error(daily: DataFrame) -> DataFrame:
    """Per city and lead day, how far forecast daily values fall from the observed ones.

    ``daily`` holds one row per payload and date.  The observed day is the
    archive row of the earliest payload fetched after that day (the row
    the weather table keeps); every forecast payload's row for a day at
    ``lead_days`` after its fetch date is paired with it.  Errors are
    forecast minus observed; NULL readings drop out of their measure only.
    The observed side is a map-side combined aggregate, so a city and day
    covered by many fetches never gathers its rows in one task.
    """
    fetch_date = F.to_date("fetched_at")
    observed = daily.where((F.col("kind") == "archive") & (F.col("date") < fetch_date)).groupBy(
        "city", "date").agg(F.min_by(F.struct(*METRICS), F.struct("fetched_at", "payload_id")).alias("o"))
    forecast = daily.where((F.col("kind") == "forecast") & (F.col("date") >= fetch_date)).select(
        "city", "date", F.datediff("date", fetch_date).alias("lead_days"), *METRICS)
    pairs = forecast.join(observed, ["city", "date"])
    measures = []
    for metric, short in zip(METRICS, ("temp", "precip", "wind")):
        err = F.col(metric) - F.col(f"o.{metric}")
        measures += [F.avg(err).alias(f"{short}_bias"), F.avg(F.abs(err)).alias(f"{short}_mae")]
    return pairs.groupBy("city", "lead_days").agg(F.count(F.lit(1)).alias("n"), *measures)


def weather_forecast_error(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast error by city and lead day over every good payload.

    The payload bodies are parsed once: the daily rows, far smaller than the
    bodies, are stored in the shared folder and feed both sides of
    the comparison.
    """
    parsed = parse_weather_payloads(load_payloads(spark, source_dir))
    return forecast_error(stored(daily_per_payload(flatten_hourly(parsed)), "weather_daily"))


def weather_city_extremes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each city's extreme days over the whole weather table."""
    return city_extremes(daily_weather(spark, source_dir))


WEATHER_CITY_EXTREMES_SQL = _W_SQL + """,
l AS (SELECT city, date, 'hottest' AS measure, avg_temp AS value, -avg_temp AS k FROM w
      UNION ALL SELECT city, date, 'coldest', avg_temp, avg_temp FROM w
      UNION ALL SELECT city, date, 'wettest', total_precip, -total_precip FROM w
      UNION ALL SELECT city, date, 'windiest', avg_wind, -avg_wind FROM w),
r AS (SELECT *, row_number() OVER (PARTITION BY city, measure ORDER BY k, date) AS rn FROM l WHERE value IS NOT NULL)
SELECT city, measure, date, value FROM r WHERE rn = 1"""

WEATHER_FORECAST_ERROR_SQL = "WITH " + _HOURLY_SQL + """,
ob AS (SELECT DISTINCT ON (city, date) city, date, avg_temp, total_precip, avg_wind FROM d
       WHERE kind = 'archive' AND date < CAST(fetched_at AS DATE) ORDER BY city, date, fetched_at, payload_id),
fc AS (SELECT city, date, CAST(date_diff('day', CAST(fetched_at AS DATE), date) AS INTEGER) AS lead_days,
              avg_temp, total_precip, avg_wind FROM d
       WHERE kind = 'forecast' AND date >= CAST(fetched_at AS DATE))
SELECT fc.city, fc.lead_days, count(*) AS n,
       avg(fc.avg_temp - ob.avg_temp) AS temp_bias, avg(abs(fc.avg_temp - ob.avg_temp)) AS temp_mae,
       avg(fc.total_precip - ob.total_precip) AS precip_bias,
       avg(abs(fc.total_precip - ob.total_precip)) AS precip_mae,
       avg(fc.avg_wind - ob.avg_wind) AS wind_bias, avg(abs(fc.avg_wind - ob.avg_wind)) AS wind_mae
FROM fc JOIN ob ON fc.city = ob.city AND fc.date = ob.date
GROUP BY fc.city, fc.lead_days"""
