"""Areas under areas, and salaries by skill, on small tables made up for the test."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tessera.operators.hierarchy import roll_up
from tessera.plans.vacancies import TABLES, skill_demand

NODES = "id long, parent long, n long"


def totals(spark, parents):
    rows = [(node, parent, 10 + node) for node, parent in parents.items()]
    return {row.id: row.n for row in roll_up(spark.createDataFrame(rows, NODES), ["n"]).collect()}


def expected(parents):
    out = dict.fromkeys(parents, 0)
    for node in parents:
        seen, at = set(), node
        while at in parents and at not in seen:
            seen.add(at)
            out[at] += 10 + node
            at = parents[at]
    return out


def test_totals_with_loops_and_unknown_parents(spark):
    draw = random.Random(3)
    for _ in range(4):
        parents = {node: draw.choice([None, 99, *range(30)]) for node in range(30)}
        assert totals(spark, parents) == expected(parents)
    assert totals(spark, {1: 1, 2: 1}) == {1: 23, 2: 12}


def test_totals_of_a_long_chain(spark):
    parents = {node: node + 1 for node in range(1000)}
    assert totals(spark, parents) == expected(parents)


def test_median_salary_of_a_skill_in_a_third_of_the_vacancies(spark, tmp_path):
    rows = spark.range(9000).select(
        "id", F.when(F.col("id") % 3 == 0, " SQL\t\tsql\tr").otherwise(F.concat(F.lit("s"), F.col("id") % 50)).alias("key_skills"),
        (F.hash("id") % 70000).cast("long").alias("salary_from"), F.when(F.col("id") % 2 == 0, F.col("id") * 10).alias("salary_to"))
    for name in TABLES:  # the others only have to be there
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    got = {row.skill: row for row in skill_demand(spark, str(tmp_path)).collect()}
    paid = [(r.salary_from + r.salary_to) / 2 if r.salary_to is not None else r.salary_from
            for r in rows.where("id % 3 = 0").collect()]
    assert got["sql"].vacancies == got["r"].vacancies == 3000 and len(got) == 52
    assert got["sql"].median_salary == np.median(paid) and got["sql"].share == 1 / 3
