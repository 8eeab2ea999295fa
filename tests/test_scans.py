"""Port scans against a search over all hours of all sources.  All flows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from tessera.plans.scans import port_scans
from tessera.sources.tables import SCHEMAS

START = dt.datetime(2025, 3, 30, 0, 50)


def flow(number, seconds, source, port, host="h"):
    at = START + dt.timedelta(seconds=seconds)
    return (number, at, at, source, 1, host, port, 6, 1, 1, 0)


def expected(flows, least):
    best = {}
    for _, start, _, source, *_ in flows:
        inside = {f[0]: f for f in flows if f[3] == source and start <= f[1] < start + dt.timedelta(minutes=60)}.values()
        ports = len({f[6] for f in inside})
        if ports >= least:
            best.setdefault(source, []).append((-ports, start, len({f[5] for f in inside}), len(inside)))
    return {source: min(hours) for source, hours in best.items()}


def check(spark, flows, least):
    rows = port_scans(spark.createDataFrame(flows, SCHEMAS["perimeter_flows"]), least).collect()
    assert {r.src_addr: (-r.ports, r.window_start, r.hosts, r.flows) for r in rows} == expected(flows, least)
    return {r.src_addr for r in rows}


def test_hours_equal_a_search_over_all_flows(spark):
    draw = random.Random(7)
    flows = [flow(k, draw.randrange(20_000), draw.choice("aaab"), draw.randrange(40), draw.choice("xyz")) for k in range(300)]
    random.Random(1).shuffle(flows)
    assert check(spark, [*flows, *flows[:40]], 12) == {"a", "b"}


def test_flows_exactly_an_hour_apart_and_across_the_clock_hour(spark):
    flows = [flow(1, 0, "a", 1), flow(2, 3599, "a", 2), flow(3, 3600, "a", 3),
             flow(4, 0, "b", 1), flow(5, 3600, "b", 2), flow(6, 7200, "b", 3),
             flow(7, 0, "c", 1), flow(8, 0, "c", 2), flow(9, 10, "c", 1), flow(10, 3605, "c", 1), flow(11, 3606, "c", 3)]
    assert check(spark, flows, 2) == {"a", "c"}
