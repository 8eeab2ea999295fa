"""Merges that replace stored rows: replays, interrupted swaps and rates that arrive late.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tessera.operators import incremental
from tessera.plans import weather_store
from tessera.sources.tables import SCHEMAS
from tessera.streaming.jobs import start_fx_replies

ROWS = "city string, date date, v double, seq int, month date"


def rows(spark, *items):
    return spark.createDataFrame([(city, dt.date(2025, month, 5), v, seq, dt.date(2025, month, 1))
                                  for city, month, v, seq in items], ROWS)


def stored_rows(spark, target):
    return sorted((r.city, r.date.month, r.v) for r in spark.read.parquet(target).collect())


def files(target):
    return {(folder, name) for folder, _, names in os.walk(target) for name in names if name.endswith(".parquet")}


def merge(spark, batch, target):
    incremental.merge_latest(spark, batch, target, ["city", "date"], ["seq"])


def test_latest_row_wins_in_any_order_and_a_replay_writes_nothing(spark, tmp_path):
    first = rows(spark, ("a", 1, 1.0, None), ("b", 1, 2.0, 5), ("a", 2, 3.0, 1))
    second = rows(spark, ("a", 1, 4.0, 2), ("b", 1, 9.0, 4), ("c", 1, None, 1), ("c", 1, 0.0, 0))
    tables = []
    for name, batches in (("x", (first, second)), ("y", (second, first))):
        for batch in batches:
            merge(spark, batch, str(tmp_path / name))
        tables.append(stored_rows(spark, str(tmp_path / name)))
    assert tables[0] == tables[1] == [("a", 1, 4.0), ("a", 2, 3.0), ("b", 1, 2.0), ("c", 1, None)]
    before = files(tmp_path / "x")
    merge(spark, second, str(tmp_path / "x"))
    assert files(tmp_path / "x") == before
    merge(spark, rows(spark, ("a", 1, 5.0, 9)), str(tmp_path / "x"))
    assert {f for f in before if "month=2025-02" in f[0]} < files(tmp_path / "x")


def test_an_interrupted_swap_loses_nothing(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "table")
    merge(spark, rows(spark, ("a", 1, 1.0, 1), ("b", 1, 2.0, 1), ("a", 2, 3.0, 1)), target)

    def stop_half_way(*args):
        os.rename(f"{target}/month=2025-01-01", tmp_path / "lost")  # the old partition is gone, the new one not yet there
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(incremental, "_copy_partitions", stop_half_way)
        merge(spark, rows(spark, ("b", 1, 7.0, 2)), target)
    assert stored_rows(spark, target) == [("a", 2, 3.0)]
    incremental.finish_swaps(spark, target)
    assert stored_rows(spark, target) == [("a", 1, 1.0), ("a", 2, 3.0), ("b", 1, 7.0)]


def test_dashboard_reads_no_payloads(spark, data_root):
    enriched = weather_store.weather.enrich(weather_store.stored_days(spark, f"{data_root}/sf0.001"))
    plan = weather_store.dashboard_panels(enriched)._jdf.queryExecution().toString()
    assert "weather_days.parquet" in plan and "payload" not in plan


def test_a_rate_that_lands_between_two_batches_is_used(spark, tmp_path):
    landing, rates, target = (str(tmp_path / name) for name in ("messages", "rates", "replies"))

    def land(folder, table, *items):
        spark.createDataFrame(items, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)

    def rate(payload_id, day, value):
        body = f'{{"base": "USD", "date": "2025-01-0{day}", "rates": {{"USD": 1.0, "RUB": {value}}}}}'
        land(rates, "fx_rate_payloads", (payload_id, "USD", dt.datetime(2025, 1, day), 200, body))

    def answer():
        start_fx_replies(spark, landing, rates, target, str(tmp_path / "checkpoint")).awaitTermination()
        return {row.message_id: row.reply for row in spark.read.parquet(target).collect()}

    rate(1, 1, 90.0)
    land(landing, "fx_messages", (1, 7, dt.datetime(2025, 1, 2, 12), "доллар рубль 2"))
    first = answer()
    rate(2, 3, 100.0)
    land(landing, "fx_messages", (2, 7, dt.datetime(2025, 1, 4), "доллар рубль 2"), (1, 7, dt.datetime(2025, 1, 2, 12), "доллар рубль 2"))
    second = answer()
    assert "180" in first[1] and second[1] == first[1] and "200" in second[2]
    assert spark.read.parquet(target).count() == 2
