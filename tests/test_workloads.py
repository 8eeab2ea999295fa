"""Worked examples and properties of the workloads, on small rows built here."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from tessera.plans import fx, loans, weather
from tessera.sources.payloads import flatten_hourly, parse_weather_payloads
from tessera.sources.tables import SCHEMAS
from tessera.streaming.jobs import start_weather_ingest


def _payload(pid, city, kind, fetched, status, hourly=None, body=None):
    if body is None:
        body = json.dumps({"latitude": 1.0, "hourly": hourly} if hourly is not None else {"error": True})
    return (pid, city, 1.0, 2.0, kind, fetched, status, body)


def _hours(day: str, temps, rains, winds):
    return {"time": [f"{day}T{h:02d}:00" for h in range(len(temps))], "temperature_2m": temps,
            "precipitation": rains, "wind_speed_10m": winds}


def test_payload_rejection_reasons(spark):
    t = dt.datetime(2025, 1, 2, 3, 0)
    good = _hours("2025-01-01", [1.0, 2.0], [0.5, 0.5], [3.0, 4.0])
    short = dict(good, precipitation=[0.5])
    rows = [_payload(1, "A", "archive", t, 200, good), _payload(2, "A", "archive", t, 500, good),
            _payload(3, "A", "archive", t, 200, body="{not json"), _payload(4, "A", "archive", t, 200),
            _payload(5, "A", "archive", t, 200, short), _payload(1, "A", "archive", t, 200, good)]
    parsed = parse_weather_payloads(spark.createDataFrame(rows, SCHEMAS["weather_payloads"]))
    assert {r.payload_id: r.reason for r in parsed.collect()} == {
        1: None, 2: "http_status", 3: "bad_json", 4: "missing_arrays", 5: "unequal_lengths"}
    assert flatten_hourly(parsed).count() == 2


def test_rainy_flag_uses_exact_sums_and_comfort_example(spark):
    t = dt.datetime(2025, 1, 5, 0, 0)
    rows = [
        _payload(1, "A", "archive", t, 200, _hours("2025-01-01", [20.0] * 10, [0.1] * 10, [1.0] * 10)),
        _payload(2, "B", "archive", t, 200, _hours("2025-01-01", [25.0], [1.01], [1.0])),
        _payload(3, "C", "archive", t, 200, _hours("2025-01-01", [None], [None], [None])),
        _payload(4, "D", "archive", t, 200, _hours("2025-01-01", [25.0, 25.0], [1.0, 1.0], [10.0, 10.0])),
    ]
    parsed = parse_weather_payloads(spark.createDataFrame(rows, SCHEMAS["weather_payloads"]))
    daily = {r.city: r for r in weather.with_comfort(weather.daily_per_payload(flatten_hourly(parsed))).collect()}
    assert (daily["A"].total_precip, daily["A"].is_rainy) == (1.0, 0)
    assert daily["B"].is_rainy == 1
    assert (daily["C"].total_precip, daily["C"].is_rainy, daily["C"].avg_temp) == (0.0, 0, None)
    assert abs(daily["D"].comfort_index - (-16.0)) < 1e-9


def test_forecast_is_never_replaced_by_later_observation(spark, tmp_path):
    target = str(tmp_path / "weather")
    fc = _payload(1, "A", "forecast", dt.datetime(2025, 1, 1, 6), 200, _hours("2025-01-02", [5.0], [0.0], [1.0]))
    ob = _payload(2, "A", "archive", dt.datetime(2025, 1, 3, 6), 200, _hours("2025-01-02", [9.0], [0.0], [1.0]))
    schema = SCHEMAS["weather_payloads"]
    weather.load_weather(spark, spark.createDataFrame([fc], schema), target)
    weather.load_weather(spark, spark.createDataFrame([ob], schema), target)
    table = weather.load_weather(spark, spark.createDataFrame([ob, fc], schema), target).collect()
    assert [(r.date, r.avg_temp) for r in table] == [(dt.date(2025, 1, 2), 5.0)]


def test_stream_restart_and_redelivery_match_batch(spark, tmp_path):
    schema = SCHEMAS["weather_payloads"]
    rows = [_payload(i, "A" if i % 2 else "B", "archive", dt.datetime(2025, 1, 10 + i, 6), 200,
                     _hours(f"2025-01-0{i}", [float(i)], [0.2 * i], [1.0])) for i in range(1, 6)]
    landing, ckpt, target = str(tmp_path / "in"), str(tmp_path / "ckpt"), str(tmp_path / "table")
    for r in rows[:2]:
        spark.createDataFrame([r], schema).write.mode("append").parquet(landing)
    start_weather_ingest(spark, landing, target, ckpt).awaitTermination()
    for r in rows[2:] + rows[:1]:
        spark.createDataFrame([r], schema).write.mode("append").parquet(landing)
    start_weather_ingest(spark, landing, target, ckpt).awaitTermination()
    streamed = sorted(tuple(r) for r in spark.read.parquet(target).select(*weather.DAILY_COLUMNS).collect())
    batch = weather.weather_table(weather.daily_candidates(spark.createDataFrame(rows, schema)))
    assert streamed == sorted(tuple(r) for r in batch.select(*weather.DAILY_COLUMNS).collect())


def test_loan_worked_example(spark):
    req = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), 100000.0, 10.0, 12, "Аннуитетный", dt.date(2024, 1, 31)),
         (2, dt.datetime(2024, 1, 1), 100000.0, 10.0, 12, " дифференцированный ", dt.date(2024, 1, 31)),
         (3, dt.datetime(2024, 1, 1), 0.0, 10.0, 12, "Аннуитетный", dt.date(2024, 1, 31)),
         (4, dt.datetime(2024, 1, 1), 10.0, 10.0, 0, None, dt.date(2024, 1, 31))], SCHEMAS["loan_requests"])
    checked = {r.loan_id: (r.status, r.kind) for r in loans.validate(req).collect()}
    assert checked == {1: ("ok", "annuity"), 2: ("ok", "differentiated"), 3: ("amount", "annuity"),
                       4: ("term", None)}
    sched = loans.rounded(loans.schedule(loans.validate(req).where("status = 'ok'")))
    first = {r.loan_id: r for r in sched.where("period = 1").collect()}
    a = first[1]
    assert (a.payment, a.interest, a.principal, a.closing) == (
        Decimal("8791.59"), Decimal("833.33"), Decimal("7958.26"), Decimal("92041.74"))
    assert first[2].payment == Decimal("9166.67")
    last = {r.loan_id: r for r in sched.where("period = 12").collect()}
    assert last[2].payment == Decimal("8402.78") and last[1].closing == Decimal("0.00")
    dates = [r.payment_date for r in sched.where("loan_id = 1").orderBy("period").limit(3).collect()]
    assert dates == [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)]
    totals = {r.loan_id: r.total_paid for r in loans.totals(sched).collect()}
    assert totals == {1: Decimal("105499.08"), 2: Decimal("105416.67")}


def test_bot_parsing_conversion_and_replies(spark):
    sent = dt.datetime(2025, 1, 2, 12, 0)
    # made-up chat messages
    msgs = spark.createDataFrame([
        (1, 7, sent, "Доллар ЕВРО 100"), (2, 7, sent, "доллар евро"), (3, 7, sent, "доллар евро 1,5"),
        (4, 7, sent, "фунт евро -1"), (5, 7, sent, "фунт евро 1"), (6, 7, sent, "евро фунт 2"),
        (7, 7, sent, "рубль евро 1e400"), (8, 7, sent, "рубль евро 3"), (9, 7, dt.datetime(2024, 12, 1), "евро евро 2"),
        (10, 7, dt.datetime(2025, 1, 9), "доллар евро 2"), (11, 7, dt.datetime(2025, 1, 2, 9), "доллар евро 1"),
    ], SCHEMAS["fx_messages"])
    parsed = fx.parse_requests(msgs)
    status = {r.message_id: r.status for r in parsed.collect()}
    assert status == {1: "ok", 2: "token_count", 3: "not_a_number", 4: "not_positive", 5: "unknown_base",
                      6: "unknown_quote", 7: "not_a_number", 8: "ok", 9: "ok", 10: "ok", 11: "ok"}
    rates = spark.createDataFrame(
        [(10, "USD", dt.datetime(2025, 1, 1, 9), "EUR", 0.9), (11, "USD", dt.datetime(2025, 1, 2, 13), "EUR", 0.5),
         (12, "RUB", dt.datetime(2025, 1, 1, 9), "USD", 0.01), (13, "EUR", dt.datetime(2025, 1, 1, 9), "EUR", 1.0)],
        "payload_id bigint, base string, fetched_at timestamp_ntz, quote string, rate double")
    conv = {r.message_id: r for r in fx.convert(parsed, rates).collect()}
    assert (conv[1].rate_payload_id, conv[1].result, conv[1].status) == (10, Decimal("90.00"), "ok")
    assert conv[8].status == "pair_missing" and conv[9].status == "no_rate"
    assert (conv[10].rate_payload_id, conv[10].result) == (11, Decimal("1.00"))
    assert conv[11].rate_payload_id == 10
    replies = {r.message_id: r.reply for r in fx.reply_texts(fx.convert_all(parsed, rates)).collect()}
    assert replies[1] == "100.0 Доллар = 90.0 ЕВРО"
    assert replies[5] == "Ошибка: Неизвестная валюта: фунт"
    assert replies[8] == "Ошибка: Невозможно сконвертировать рубль в евро"
    assert replies[9] == "Ошибка: Ошибка при получении данных от API"


def test_churn_pivot_holds_the_matrix_cells(spark, data_root):
    from tessera.plans import churn

    folder = f"{data_root}/sf0.01"
    long = {(r.band, r.tenure): r.churn_rate for r in churn.churn_score_tenure_matrix(spark, folder).collect()}
    wide = churn.churn_score_tenure_pivot(spark, folder).collect()
    assert [r.band for r in wide] == list(churn.SHOWN_BANDS)
    cells = {(r.band, int(k.split("_")[1])): v for r in wide for k, v in r.asDict().items() if k != "band"}
    assert cells == long


def test_temperature_deciles_within_rank_bound(spark, data_root):
    import numpy as np

    folder = f"{data_root}/sf0.01"
    got = weather.weather_temperature_quantiles_approx(spark, folder).collect()
    hourly = weather.weather_hourly_rows(spark, folder).where(F.col("temperature").isNotNull())
    values: dict[str, list[float]] = {}
    for r in hourly.select("city", "temperature").collect():
        values.setdefault(r.city, []).append(r.temperature)
    assert {r.city for r in got} == set(values)
    for r in got:
        vals = np.sort(np.array(values[r.city]))
        n = len(vals)
        ranks = np.nonzero(vals == r.value)[0] + 1
        assert ranks.size and np.min(np.abs(ranks - r.p * n)) <= 0.01 * n + 1


def _canonical(row: dict) -> str:
    return json.dumps(row, sort_keys=True, ensure_ascii=False)


def test_answer_sheet_holds_every_answer(spark, data_root):
    from tessera.plans import vacancies

    folder = f"{data_root}/sf0.01"
    sheet = vacancies.job_market_answers(spark, folder)
    by_q: dict[str, list[dict]] = {}
    for r in sheet.collect():
        by_q.setdefault(r.question, []).append(json.loads(r.answer))
    for name in ("top_employers", "ds_skill_counts", "employer_city_breakdown", "vacancy_count"):
        direct = [json.loads(j) for j in getattr(vacancies, name)(spark, folder).select(
            F.to_json(F.struct("*"))).toPandas().iloc[:, 0]]
        assert sorted(map(_canonical, by_q[name])) == sorted(map(_canonical, direct))
    assert len(by_q) == 19


def test_forecast_error_pairs_forecasts_with_first_observation(spark):
    d, t = dt.date, dt.datetime
    cols = ("payload_id bigint, city string, kind string, fetched_at timestamp_ntz, date date, "
            "avg_temp double, total_precip double, avg_wind double")
    rows = [
        # Forecasts fetched on 1 March: lead 0 and lead 2, one with a NULL temperature.
        (1, "A", "forecast", t(2025, 3, 1, 6), d(2025, 3, 1), 10.0, 1.0, 5.0),
        (1, "A", "forecast", t(2025, 3, 1, 6), d(2025, 3, 3), None, 0.0, 7.0),
        # A forecast row for the day before its fetch date is not a forecast.
        (1, "A", "forecast", t(2025, 3, 1, 6), d(2025, 2, 28), 99.0, 9.0, 9.0),
        # A later forecast of 3 March (lead 1) and one with nothing observed yet.
        (2, "A", "forecast", t(2025, 3, 2, 6), d(2025, 3, 3), 14.0, 2.0, 6.0),
        (2, "A", "forecast", t(2025, 3, 2, 6), d(2025, 3, 9), 14.0, 2.0, 6.0),
        # Two archives cover 1 and 3 March: the earliest fetch is the observation.
        (3, "A", "archive", t(2025, 3, 5, 6), d(2025, 3, 1), 12.0, 0.0, 4.0),
        (3, "A", "archive", t(2025, 3, 5, 6), d(2025, 3, 3), 11.0, 1.0, 5.0),
        (4, "A", "archive", t(2025, 3, 6, 6), d(2025, 3, 1), 50.0, 50.0, 50.0),
        # An archive row for its own fetch date is incomplete and never observed.
        (5, "A", "archive", t(2025, 3, 9, 6), d(2025, 3, 9), 0.0, 0.0, 0.0),
        # Another city with a forecast at lead 0 only.
        (6, "B", "forecast", t(2025, 3, 1, 6), d(2025, 3, 1), 5.0, 0.0, 1.0),
        (7, "B", "archive", t(2025, 3, 4, 6), d(2025, 3, 1), 3.0, 0.5, 2.0),
    ]
    got = {(r.city, r.lead_days): r.asDict() for r in
           weather.forecast_error(spark.createDataFrame(rows, cols)).collect()}
    assert set(got) == {("A", 0), ("A", 1), ("A", 2), ("B", 0)}
    a0 = got[("A", 0)]
    assert (a0["n"], a0["temp_bias"], a0["temp_mae"], a0["precip_bias"], a0["wind_bias"]) == (1, -2.0, 2.0, 1.0, 1.0)
    a1 = got[("A", 1)]
    assert (a1["n"], a1["temp_bias"], a1["precip_mae"], a1["wind_mae"]) == (1, 3.0, 1.0, 1.0)
    a2 = got[("A", 2)]
    assert (a2["n"], a2["temp_bias"], a2["temp_mae"], a2["precip_bias"], a2["wind_bias"]) == (1, None, None, -1.0, 2.0)
    b0 = got[("B", 0)]
    assert (b0["n"], b0["temp_bias"], b0["precip_bias"], b0["wind_mae"]) == (1, 2.0, -0.5, 1.0)


def test_rate_changes_use_last_fetch_of_each_day(spark):
    t = dt.datetime
    cols = "payload_id bigint, base string, fetched_at timestamp_ntz, quote string, rate double"
    rows = [
        (1, "USD", t(2025, 1, 1, 8), "EUR", 0.90),
        (2, "USD", t(2025, 1, 1, 20), "EUR", 0.95),
        # Same fetch time as payload 2: the larger payload id is the later one.
        (3, "USD", t(2025, 1, 1, 20), "EUR", 1.00),
        (3, "USD", t(2025, 1, 1, 20), "USD", 1.0),
        # 2 January has no EUR quote; 3 January has a NULL rate besides a good one.
        (4, "USD", t(2025, 1, 2, 9), "RUB", 0.0),
        (5, "USD", t(2025, 1, 3, 9), "EUR", 1.10),
        (6, "USD", t(2025, 1, 3, 12), "EUR", None),
        (6, "USD", t(2025, 1, 3, 12), "RUB", 90.0),
    ]
    got = {(r.quote, r.day.isoformat()): r.asDict() for r in
           fx.rate_changes(spark.createDataFrame(rows, cols)).collect()}
    assert set(got) == {("EUR", "2025-01-01"), ("EUR", "2025-01-03"), ("RUB", "2025-01-02"), ("RUB", "2025-01-03")}
    first = got[("EUR", "2025-01-01")]
    assert (first["fetches"], first["rate"], first["prev_rate"], first["pct_change"]) == (3, 1.00, None, None)
    later = got[("EUR", "2025-01-03")]
    assert later["prev_day"] == dt.date(2025, 1, 1) and later["fetches"] == 1
    assert abs(later["change"] - 0.10) < 1e-12 and abs(later["pct_change"] - 10.0) < 1e-9
    rub = got[("RUB", "2025-01-03")]
    assert (rub["prev_rate"], rub["change"], rub["pct_change"]) == (0.0, 90.0, None)
