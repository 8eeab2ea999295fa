"""Landed API responses: validation, quarantine and flattening.

A landed payload is one HTTP response per row (status code plus JSON
body).  Bodies are parsed once with a declared schema; a payload is either
flattened completely or set aside whole with the first reason that applies,
so a consumer never sees part of a response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Readings are parsed as decimals, so that daily sums are exact (a day of 0.1 mm readings sums to
# exactly 1.0) and no written digit is lost.
READING = T.DecimalType(38, 18)
HOURLY_ARRAYS = ("time", "temperature_2m", "precipitation", "wind_speed_10m")
HOURLY_BODY_SCHEMA = T.StructType([T.StructField("hourly", T.StructType([
    T.StructField("time", T.ArrayType(T.StringType())),
    T.StructField("temperature_2m", T.ArrayType(READING)),
    T.StructField("precipitation", T.ArrayType(READING)),
    T.StructField("wind_speed_10m", T.ArrayType(READING)),
]))])
RATES_BODY_SCHEMA = T.StructType([
    T.StructField("base", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("rates", T.MapType(T.StringType(), T.DoubleType())),
])


def parse_body(body: Column, schema: T.StructType) -> Column:
    """Struct of ``value``, the parsed body, and ``valid``: whether all of the text is one JSON value.

    A JSON reader stops at the end of the first value.  So the body is read as the only element of
    an array inside another object; any text after it breaks that object.
    """
    outer = T.StructType([T.StructField("body", T.ArrayType(schema)), T.StructField("end", T.IntegerType())])
    read = F.from_json(F.concat(F.lit('{"body":['), body, F.lit('],"end":1}')), outer)
    valid = F.coalesce((read["end"] == 1) & (F.size(read["body"]) == 1), F.lit(False))
    return F.struct(F.when(valid, F.get(read["body"], F.lit(0))).alias("value"), valid.alias("valid"))


def parse_weather_payloads(payloads: DataFrame) -> DataFrame:
    """Deduplicate copies by ``payload_id``, parse bodies and attach a rejection ``reason``.

    ``reason`` is NULL for a good payload, else the first of 'http_status',
    'bad_json', 'missing_arrays', 'unequal_lengths'.
    """
    unique = payloads.dropDuplicates(["payload_id"])
    parsed = unique.select(
        "payload_id", "city", "kind", "fetched_at", "status", parse_body(F.col("body"), HOURLY_BODY_SCHEMA).alias("parsed"))
    parsed = parsed.select("*", "parsed.valid", F.col("parsed.value.hourly").alias("h")).drop("parsed")
    arrays = [F.col("h").getField(a) for a in HOURLY_ARRAYS]
    missing = None
    for a in arrays:
        term = a.isNull()
        missing = term if missing is None else missing | term
    unequal = None
    for a in arrays[1:]:
        term = F.size(a) != F.size(arrays[0])
        unequal = term if unequal is None else unequal | term
    reason = (F.when(F.col("status") != 200, F.lit("http_status"))
              .when(~F.col("valid"), F.lit("bad_json"))
              .when(missing, F.lit("missing_arrays"))
              .when(unequal, F.lit("unequal_lengths")))
    return parsed.withColumn("reason", reason).drop("valid")


def weather_quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected payloads with their reason."""
    return parsed.where(F.col("reason").isNotNull()).select("payload_id", "city", "kind", "fetched_at",
                                                             "status", "reason")


def flatten_hourly(parsed: DataFrame) -> DataFrame:
    """One row per array position of each good payload; readings stay decimal.

    Columns: payload_id, city, kind, fetched_at, ts (naive UTC), temperature,
    precipitation, wind_speed.  JSON nulls become NULL.
    """
    good = parsed.where(F.col("reason").isNull()).select(
        "payload_id", "city", "kind", "fetched_at",
        F.col("h.time").alias("t"), F.col("h.temperature_2m").alias("temperature"),
        F.col("h.precipitation").alias("precipitation"), F.col("h.wind_speed_10m").alias("wind_speed"))
    rows = good.select("payload_id", "city", "kind", "fetched_at",
                       F.inline(F.arrays_zip("t", "temperature", "precipitation", "wind_speed")))
    return rows.select("payload_id", "city", "kind", "fetched_at",
                       F.col("t").try_cast("timestamp_ntz").alias("ts"),
                       "temperature", "precipitation", "wind_speed")


def parse_rate_payloads(payloads: DataFrame) -> DataFrame:
    """Parse exchange-rate bodies; ``reason`` is NULL for status 200 with a rates object."""
    parsed = payloads.select("payload_id", "base", "fetched_at", "status",
                             parse_body(F.col("body"), RATES_BODY_SCHEMA).alias("parsed"))
    parsed = parsed.select("*", "parsed.valid", F.col("parsed.value.rates").alias("rates")).drop("parsed")
    reason = (F.when(F.col("status") != 200, F.lit("http_status"))
              .when(~F.col("valid"), F.lit("bad_json")).when(F.col("rates").isNull(), F.lit("missing_rates")))
    return parsed.withColumn("reason", reason).drop("valid")


def flatten_rates(parsed: DataFrame) -> DataFrame:
    """One row per good payload and quote currency: payload_id, base, fetched_at, quote, rate."""
    good = parsed.where(F.col("reason").isNull())
    return good.select("payload_id", "base", "fetched_at",
                       F.explode("rates").alias("quote", "rate"))
