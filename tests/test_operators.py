"""Edge cases of the column functions and operators, on small rows built here."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from tessera.functions.columns import (band, cut, exact_mean_rounded, float_text, range_midpoint, round_money, split_words,
                                       tab_count)
from tessera.operators.incremental import earliest_per_key, merge_new_keys
from tessera.operators.stats import (auto_histogram, box_stats, equal_width_histogram, exact_quantiles,
                                     gaussian_kde, with_global_position)
from tessera.operators.timeseries import moving_average, resample
from tessera.plans.vacancies import is_data_science


def test_cut_is_right_closed(spark):
    df = spark.createDataFrame([(-100.0,), (5.0,), (20.0,), (50.0,), (50.1,), (None,)], "t double")
    got = [r[0] for r in df.select(cut("t", (-100, 5, 20, 50), ("cold", "moderate", "hot"))).collect()]
    assert got == [None, "cold", "moderate", "hot", None, None]
    rain = spark.createDataFrame([(0.0,), (0.1,), (5.0,), (100.0,), (101.0,)], "r double")
    got = [r[0] for r in rain.select(cut("r", (-0.1, 0.1, 5, 100), ("none", "light", "heavy"))).collect()]
    assert got == ["none", "none", "light", "heavy", None]


def test_band_is_left_closed_and_open_ended(spark):
    edges = (300, 500, 601, 661, 781, 851)
    labels = ("Deep", "Very_Poor", "Poor", "Fair", "Good", "Excellent", "Top")
    df = spark.createDataFrame([(s,) for s in (299, 300, 500, 600, 601, 850, 851, None)], "s int")
    got = [r[0] for r in df.select(band("s", edges, labels)).collect()]
    assert got == ["Deep", "Very_Poor", "Poor", "Poor", "Fair", "Excellent", "Top", None]


def test_midpoint_and_tab_count(spark):
    df = spark.createDataFrame([(100, 200), (100, None), (None, 200)], "a bigint, b bigint")
    assert [r[0] for r in df.select(range_midpoint("a", "b")).collect()] == [150.0, 100.0, 200.0]
    skills = spark.createDataFrame([("a\tb",), ("a\t\tb",), ("a,b",)], "s string")
    assert [r[0] for r in skills.select(tab_count("s")).collect()] == [1, 2, 0]


def test_data_science_titles(spark):
    titles = ["XML developer", "HTML ML coder", "HTML Data Scientist", "Инженер машинного обучения",
              "Бухгалтер", None]
    df = spark.createDataFrame([(t,) for t in titles], "name string")
    assert [r[0] for r in df.select(is_data_science("name")).collect()] == [True, False, True, True, False, False]


def test_exact_mean_rounding_is_half_away_from_zero(spark):
    row = spark.range(1).select(
        exact_mean_rounded(F.lit(5), F.lit(2)).alias("a"), exact_mean_rounded(F.lit(-5), F.lit(2)).alias("b"),
        exact_mean_rounded(F.lit(1001), F.lit(200), 2).alias("c"),
        exact_mean_rounded(F.lit(1), F.lit(0)).alias("d")).first()
    assert (row.a, row.b, row.c, row.d) == (3, -3, Decimal("5.01"), None)


def test_money_rounds_exact_binary_value(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (8791.588723,), (1e20,)], "x double")
    got = [r[0] for r in df.select(round_money("x")).collect()]
    assert got == [Decimal("2.67"), Decimal("0.12"), Decimal("8791.59"), Decimal("1e20")]


def test_float_text_is_the_shortest(spark):
    rng = random.Random(5)
    values = [100.0, 1e16, 12.5, 1e-5, 0.0001, 1234567890123456.0, 0.0, -2.5, 1e22, 0.1, 2e23, 5e-324, None]
    values += [round(rng.uniform(0, 1e7), rng.randint(0, 4)) for _ in range(500)]
    values += [rng.uniform(1, 10) * 10.0 ** rng.randint(15, 300) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", float_text("x").alias("t")).collect()
    assert [r.t for r in rows] == [None if r.x is None else repr(r.x) for r in rows]


def test_split_words_on_unicode_space(spark):
    # made-up message text with a tab, newline, NBSP and ideographic space
    df = spark.createDataFrame([("  евро\tЕвро сто\n　x ",)], "s string")
    assert df.select(split_words("s")).first()[0] == ["евро", "Евро", "сто", "x"]


def test_weekly_resample_fills_gaps_with_zero_sum(spark):
    df = spark.createDataFrame([("a", dt.date(2024, 1, 7), 1.0), ("a", dt.date(2024, 1, 8), 2.0),
                                ("a", dt.date(2024, 1, 25), 3.0)], "k string, d date, v double")
    got = {r.period: r.v for r in resample(df, "k", "d", "W", sums=["v"]).collect()}
    assert got == {dt.date(2024, 1, 7): 1.0, dt.date(2024, 1, 14): 2.0, dt.date(2024, 1, 21): 0.0,
                   dt.date(2024, 1, 28): 3.0}
    monthly = {r.period: r.v for r in resample(df, "k", "d", "M", means=["v"]).collect()}
    assert monthly == {dt.date(2024, 1, 31): 2.0}


def test_moving_average_counts_rows_not_days(spark):
    df = spark.createDataFrame([("a", dt.date(2024, 1, d), float(v)) for d, v in ((1, 1), (2, 2), (9, 3), (20, 4))],
                               "k string, d date, v double")
    got = [r.moving_avg for r in moving_average(df, "k", "d", "v", 3).orderBy("d").collect()]
    assert got == [1.0, 1.5, 2.0, 3.0]


def test_keep_first_merge_and_replay(spark, tmp_path):
    target = str(tmp_path / "table")
    schema = "city string, date date, v double, month date"
    first = spark.createDataFrame([("x", dt.date(2024, 1, 5), 1.0, dt.date(2024, 1, 1))], schema)
    later = spark.createDataFrame([("x", dt.date(2024, 1, 5), 9.0, dt.date(2024, 1, 1)),
                                   ("x", dt.date(2024, 2, 1), 2.0, dt.date(2024, 2, 1))], schema)
    merge_new_keys(spark, first, target, ["city", "date"])
    merge_new_keys(spark, later, target, ["city", "date"])
    merge_new_keys(spark, later, target, ["city", "date"])
    got = sorted((r.date, r.v) for r in spark.read.parquet(target).collect())
    assert got == [(dt.date(2024, 1, 5), 1.0), (dt.date(2024, 2, 1), 2.0)]


def test_earliest_per_key(spark):
    df = spark.createDataFrame([("a", 3, "late"), ("a", 1, "early"), ("b", 2, "only")], "k string, t int, v string")
    got = {r.k: r.v for r in earliest_per_key(df, ["k"], ["t"]).collect()}
    assert got == {"a": "early", "b": "only"}


def _skewed(spark, n=4000, seed=1):
    rng = random.Random(seed)
    rows = [("hot" if rng.random() < 0.6 else rng.choice("abc"), rng.choice([None, rng.gauss(0, 10),
             float(rng.randint(0, 5))])) for _ in range(n)]
    return rows, spark.createDataFrame(rows, "g string, v double")


def test_exact_quantiles_match_numpy_and_ignore_partitioning(spark):
    rows, df = _skewed(spark)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    for frame in (df, df.repartition(7), df.coalesce(1)):
        got = {(r.g, r.p): r.value for r in exact_quantiles(frame, "v", probs, ["g"]).collect()}
        for g in {r[0] for r in rows}:
            vals = np.array([v for k, v in rows if k == g and v is not None])
            for p in probs:
                assert abs(got[(g, p)] - np.quantile(vals, p)) < 1e-9


def test_box_whiskers_and_outliers(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 100.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    r = box_stats(df, "v").first()
    q1, q3 = np.quantile(vals, 0.25), np.quantile(vals, 0.75)
    assert (r.n, r.q1, r.q3, r.outliers, r.upper_whisker) == (7, q1, q3, 1, 6.0)
    empty = box_stats(df.where("v > 1000"), "v").first()
    assert empty.n == 0 and empty.median is None


def test_histograms_match_numpy(spark):
    rows, df = _skewed(spark, 3000, 2)
    vals = np.array([v for _, v in rows if v is not None])
    counts, _ = np.histogram(vals, bins="auto")
    auto = auto_histogram(df, "v").orderBy("bin").collect()
    assert [r.n for r in auto] == list(counts)
    eq = equal_width_histogram(df, "v", 30).orderBy("bin").collect()
    assert [r.n for r in eq] == list(np.histogram(vals, bins=30)[0])
    const = equal_width_histogram(spark.createDataFrame([(2.0,), (2.0,)], "v double"), "v", 30).collect()
    assert sum(r.n for r in const) == 2 and [r.n for r in const if r.bin == 1] == [2]


def test_kde_integrates_to_one(spark):
    rows, df = _skewed(spark, 2000, 3)
    for g in ("hot", "a"):
        pts = sorted((r.x, r.density) for r in gaussian_kde(df.where(F.col("g") == g), "v", ["g"]).collect())
        xs, ys = zip(*pts)
        assert abs(np.trapezoid(ys, xs) - 1.0) < 0.01
    assert gaussian_kde(spark.createDataFrame([("z", 1.0)], "g string, v double"), "v", ["g"]).count() == 0


def test_global_position_is_exact(spark):
    rng = random.Random(9)
    data = [(rng.randint(0, 20), i) for i in range(500)]
    df = spark.createDataFrame(data, "x int, line int").repartition(5)
    got = {r.line: r.position for r in with_global_position(df, ["x", "line"]).collect()}
    expected = {line: pos for pos, (_, line) in enumerate(sorted(data), start=1)}
    assert got == expected


def test_quantiles_without_exchange_reuse_and_with_a_repeated_value(spark):
    # a third of the rows share one value, as zero balances do
    df = spark.range(30000).select(F.when(F.col("id") % 3 == 0, 0.0).otherwise(F.sqrt("id") - 50).alias("v"))
    settings = {"spark.sql.exchange.reuse": "false", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for key, setting in settings.items():
        spark.conf.set(key, setting)
    probs = [0.0, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = {r.p: r.value for r in exact_quantiles(df.repartition(7), "v", probs).collect()}
    for key in settings:
        spark.conf.unset(key)
    vals = np.array([0.0 if k % 3 == 0 else k ** 0.5 - 50 for k in range(30000)])
    assert all(abs(got[p] - np.quantile(vals, p)) < 1e-9 for p in probs)


def test_positions_cover_every_row_of_a_stored_table(spark, tmp_path):
    spark.range(0, 300000, 1, 6).selectExpr("hash(id) % 1000 AS x", "id").write.parquet(str(tmp_path / "rows"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    placed = with_global_position(spark.read.parquet(str(tmp_path / "rows")), ["x"])
    found = placed.agg(F.count("*"), F.count_distinct("position"), F.min("position"), F.max("position")).first()
    falls = placed.groupBy("x").agg(F.min("position").alias("a"), F.max("position").alias("b"), F.count("*").alias("n"))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert tuple(found) == (300000, 300000, 1, 300000)
    assert falls.where("b - a + 1 != n").count() == 0


def test_density_of_many_distinct_values(spark):
    df = spark.range(20000).select((F.randn(3) * 1000 + F.col("id") % 2 * 5000).alias("v"))
    vals = np.array([r[0] for r in df.collect()])
    width = vals.std(ddof=1) * len(vals) ** -0.2
    for r in gaussian_kde(df, "v", grid=40).collect():
        exact = np.exp(-((r.x - vals) / width) ** 2 / 2).sum() / (len(vals) * width * (2 * np.pi) ** 0.5)
        assert abs(r.density - exact) <= 0.001 * exact + 1e-15


def test_distinct_values_numbered_in_order_without_nulls(spark):
    from tessera.operators.profile import distinct_values

    rows = [("b",), ("a",), (None,), ("b",), ("c",), ("a",), (None,), ("d",)]
    df = spark.createDataFrame(rows, "v string").repartition(3)
    full = [(r.v, r.position) for r in distinct_values(df, "v").orderBy("position").collect()]
    assert full == [("a", 1), ("b", 2), ("c", 3), ("d", 4)]
    first = [(r.v, r.position) for r in distinct_values(df, "v", limit=2).orderBy("position").collect()]
    assert first == [("a", 1), ("b", 2)]


def test_value_counts_share_of_all_rows(spark):
    from tessera.operators.profile import value_counts

    rows = [("x",), ("y",), ("x",), (None,), ("x",), (None,), ("z",), ("y",)]
    df = spark.createDataFrame(rows, "v string").repartition(3)
    got = {r.value: (r.n, round(r.pct, 6)) for r in value_counts(df, "v").collect()}
    assert got == {"x": (3, 37.5), "y": (2, 25.0), None: (2, 25.0), "z": (1, 12.5)}
