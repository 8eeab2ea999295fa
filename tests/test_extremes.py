"""Bodies with leftovers, readings with many digits, extreme rates and amounts; all made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.plans import fx, loans, weather
from tessera.sources.payloads import flatten_hourly, parse_rate_payloads, parse_weather_payloads
from tessera.sources.tables import SCHEMAS

HOURLY = '{"hourly": {"time": ["2025-01-01T00:00", "2025-01-01T01:00"], "temperature_2m": [1, null], ' \
         '"precipitation": [1.0000004, 0], "wind_speed_10m": [3.123456789012, 4]}}'
RATES = '{"base": "USD", "rates": {"RUB": 90.5}}'
LEFTOVERS = {"": None, " \n": None, "]": "bad_json", "}": "bad_json", " trailing": "bad_json", "{}": "bad_json", ",{}": "bad_json"}


def test_only_one_json_value_is_a_body(spark):
    at = dt.datetime(2025, 1, 2)
    bodies = dict(enumerate([*[HOURLY + rest for rest in LEFTOVERS], "", "[]", "{\"hourly\": 5}", "{\"error\": true}", None]))
    reasons = [*LEFTOVERS.values(), "bad_json", None, "missing_arrays", "missing_arrays", "bad_json"]
    rows = [(k, "a", 1.0, 1.0, "archive", at, 200, body) for k, body in bodies.items()]
    parsed = parse_weather_payloads(spark.createDataFrame(rows, SCHEMAS["weather_payloads"]))
    got = {row.payload_id: row.reason for row in parsed.collect()}
    assert all(got[k] == reason for k, reason in enumerate(reasons) if bodies[k] != "[]") and got[8]
    rates = spark.createDataFrame([(k, "USD", at, 200, RATES + rest) for k, rest in enumerate(LEFTOVERS)], SCHEMAS["fx_rate_payloads"])
    assert [row.reason for row in parse_rate_payloads(rates).orderBy("payload_id").collect()] == list(LEFTOVERS.values())


def test_no_digit_of_a_reading_is_lost(spark):
    row = (1, "a", 1.0, 1.0, "archive", dt.datetime(2025, 1, 2), 200, HOURLY)
    hourly = flatten_hourly(parse_weather_payloads(spark.createDataFrame([row], SCHEMAS["weather_payloads"])))
    day = weather.daily_per_payload(hourly).first()
    assert (day.total_precip, day.is_rainy, day.avg_temp) == (1.0000004, 1, 1.0)
    assert float(hourly.orderBy("ts").first().wind_speed) == 3.123456789012


@pytest.mark.parametrize("kind", ["Аннуитетный", "Дифференцированный"])
def test_schedules_at_extreme_rates(spark, kind):
    rows = [(k, dt.datetime(2025, 1, 1), 100_000.0, rate, term, kind, dt.date(2025, 1, 31))
            for k, (rate, term) in enumerate([(1e-13, 12), (1e-320, 12), (12_000.0, 360), (10.0, 12)])]
    valid = loans.validate(spark.createDataFrame(rows, SCHEMAS["loan_requests"]))
    found = {row.loan_id: row for row in loans.totals(loans.rounded(loans.schedule(valid))).collect()}
    assert float(found[0].total_paid) == float(found[1].total_paid) == pytest.approx(100_000, abs=0.1)
    assert float(found[2].first_payment) >= 1_000_000 and found[2].total_paid is not None
    assert float(found[3].total_paid) == (105_499.08 if kind == "Аннуитетный" else 105_416.67)


def test_replies_to_very_large_amounts(spark):
    at = dt.datetime(2025, 1, 2)
    texts = ["доллар рубль 1e16", "доллар рубль 3.3e200", "доллар рубль 0.5"]
    messages = spark.createDataFrame([(k, 1, at, text) for k, text in enumerate(texts)], SCHEMAS["fx_messages"])
    rates = spark.createDataFrame([(1, "USD", dt.datetime(2025, 1, 1), 200, RATES)], SCHEMAS["fx_rate_payloads"])
    converted = fx.convert_all(fx.parse_requests(messages), fx.rates_table(rates))
    got = {row.message_id: row.reply for row in fx.reply_texts(converted).collect()}
    assert got == {0: f"1e+16 доллар = {90.5 * 1e16!r} рубль", 1: f"3.3e+200 доллар = {90.5 * 3.3e200!r} рубль", 2: "0.5 доллар = 45.25 рубль"}
