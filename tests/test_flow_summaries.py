"""Stored daily summaries against exact figures of the flows themselves."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tessera.plans import flow_summaries as summaries
from tests.reference import duckdb_over

EXACT = """
WITH f AS (SELECT DISTINCT ON (FLOW_ID) CAST(FLOW_START AS DATE) AS day, CAST(Label <> 0 AS INTEGER) AS is_attack,
                  IPV4_SRC_ADDR, IN_BYTES FROM netflows),
s AS (SELECT 'day' AS span, day AS start_date, * FROM f UNION ALL SELECT 'week', date_trunc('week', day), * FROM f
      UNION ALL SELECT 'month', date_trunc('month', day), * FROM f UNION ALL SELECT 'all', (SELECT min(day) FROM f), * FROM f)
SELECT span, CAST(start_date AS DATE), is_attack, count(*), count(DISTINCT IPV4_SRC_ADDR),
       list(IN_BYTES ORDER BY IN_BYTES) FILTER (WHERE IN_BYTES IS NOT NULL) FROM s GROUP BY ALL"""


def check_size(value, share, sizes):
    ranks = [rank for rank, size in enumerate(sizes, 1) if size == value]
    wanted, slack = share * len(sizes), 0.01 * len(sizes) + 1
    assert ranks and ranks[0] <= wanted + slack and ranks[-1] >= wanted - slack


def test_every_span_is_close_to_the_exact_figures(spark, data_root):
    source = f"{data_root}/sf0.01"
    rows = {(r.span, r.start_date, r.is_attack): r for r in summaries.flow_period_statistics(spark, source).collect()}
    exact = duckdb_over(source).execute(EXACT).fetchall()
    assert len(rows) == len(exact)
    for span, start, is_attack, flows, sources, sizes in exact:
        row = rows[span, start, is_attack]
        assert row.flows == flows
        assert abs(row.sources - sources) <= max(2, 0.05 * sources)
        check_size(row.median_bytes, 0.5, sizes)
        check_size(row.p95_bytes, 0.95, sizes)


@pytest.fixture
def flows(spark):
    """Flows made up for the test: a copy, a flow without a size and one without a start."""
    day = dt.datetime(2025, 5, 31, 23, 59)
    return spark.createDataFrame([
        (1, day, "a", 10, 0), (1, day, "a", 10, 0), (2, day, "b", 30, 0), (3, day, "a", None, 1),
        (4, day + dt.timedelta(minutes=1), "a", 50, 0), (5, None, "a", 1, 0),
    ], "FLOW_ID long, FLOW_START timestamp_ntz, IPV4_SRC_ADDR string, IN_BYTES long, Label int")


def test_a_new_day_leaves_the_others_alone(spark, flows, tmp_path):
    target = str(tmp_path / "days")
    may, june = dt.date(2025, 5, 31), dt.date(2025, 6, 1)
    summaries.store_days(flows.where("FLOW_START < '2025-06-01'"), target)
    before = {name: os.stat(f"{target}/day=2025-05-31/{name}").st_mtime_ns for name in os.listdir(f"{target}/day=2025-05-31")}
    for _ in range(2):  # a repeated run changes nothing
        summaries.store_days(flows.where("FLOW_START >= '2025-06-01'"), target)
    assert before == {name: os.stat(f"{target}/day=2025-05-31/{name}").st_mtime_ns for name in os.listdir(f"{target}/day=2025-05-31")}

    def figures(start, end):
        return sorted(map(tuple, summaries.range_statistics(summaries.stored_summaries(spark, target), start, end).collect()))

    assert figures(may, may) == [(0, 2, 2, 10, 30), (1, 1, 1, None, None)]
    assert figures(may, june) == [(0, 3, 2, 30, 50), (1, 1, 1, None, None)]
    assert figures(june, june) == [(0, 1, 1, 50, 50)]


def test_answers_read_summaries_only(spark, flows, tmp_path):
    target = str(tmp_path / "days")
    summaries.store_days(flows, target)
    table = summaries.stored_summaries(spark, target)
    plan = summaries.range_statistics(table, dt.date(2025, 6, 1), dt.date(2025, 6, 2))._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "FLOW_ID" not in plan
