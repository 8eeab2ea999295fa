"""Frequent sets against a count over every subset of every basket."""

from __future__ import annotations

import random
from itertools import combinations
from math import prod

import pytest

from tessera.operators.itemsets import frequent_sets


def expected(baskets, needed):
    counts = {}
    for basket in baskets:
        for size in range(1, len(basket) + 1):
            for members in combinations(sorted(basket), size):
                counts[members] = counts.get(members, 0) + 1
    total = sum(map(bool, baskets))
    return {members: (n, n / total / prod(counts[m,] / total for m in members))
            for members, n in counts.items() if n >= needed and len(members) > 1}


def found(spark, baskets, **limits):
    rows = frequent_sets(spark.createDataFrame([(b,) for b in baskets], "items array<string>"), "items", **limits).collect()
    assert all(row["size"] == len(row.members) for row in rows)
    return {tuple(row.members): (row.n, pytest.approx(row.lift)) for row in rows}


def test_sets_equal_a_count_over_all_subsets(spark):
    draw = random.Random(3)
    baskets = [draw.sample("abcdefЖ", draw.randrange(6)) for _ in range(200)]
    total = sum(map(bool, baskets))
    assert found(spark, baskets, share="0.05", least=2) == expected(baskets, -(-total // 20))


def test_a_set_exactly_on_the_limit_stays(spark):
    baskets = [["a", "b"]] * 21 + [["c", "d"]] * 20 + [["e"]] * 259  # 0.07 * 300 is above 21 in binary floating point
    assert set(found(spark, baskets, share="0.07")) == {("a", "b")}


def test_no_baskets_and_only_empty_ones(spark):
    assert found(spark, []) == {}
    assert found(spark, [[], None]) == {}
