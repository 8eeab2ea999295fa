"""Repaired conversations against a search over all edits.  All turns are made up for the test."""

from __future__ import annotations

import heapq
import random

import pytest
from pyspark.sql import functions as F

from tessera.llm import turn_repair

AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}  # roles that may follow


def cheapest(rows):
    """Cost, edits and turns of the best repair, by trying edits in order of cost and then of their letters.

    ``rows`` are (role, text, must go, cut) in order.
    """
    queue = [(0, "", 0, "", ())]
    while True:
        cost, edits, at, last, out = heapq.heappop(queue)
        if at == len(rows) and last in ("", "a"):
            return cost, edits, list(out)
        for role in ("user", "assistant"):
            if role[0] in AFTER[last]:
                heapq.heappush(queue, (cost + 3, edits + "I", at, role[0], (*out, (role, ""))))
        if at == len(rows):
            continue
        role, text, gone, cut = rows[at]
        heapq.heappush(queue, (cost + 4, edits + "D", at + 1, last, out))
        if not gone:
            if role and role[0] in AFTER[last]:
                heapq.heappush(queue, (cost + 3 * cut, edits + "K", at + 1, role[0], (*out, (role, text))))
            for other in ("user", "assistant"):
                if other[0] in AFTER[last]:
                    heapq.heappush(queue, (cost + 3 + 3 * cut, edits + "R", at + 1, other[0], (*out, (other, text))))


def judged(turns):
    """Rows of one conversation, as (turn, role, text), with what is wrong with each."""
    seen, rows, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in turns:
        role, end = role or "", (text or "").rstrip(" \t\n\x0b\f\r")
        kind = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None
        if kind:
            faults[kind] += 1
        seen.add((role, text))
        rows.append((role, text, kind in ("blank", "duplicate"), kind == "truncated"))
    return rows, faults


def check(spark, conversations, width):
    """Each conversation holds (role, text) pairs; NULL turns come first."""
    table = [(c, None if at == 0 and c % 3 == 0 else 2 * at, role, text, "x")
             for c, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(table)
    spark.conf.set("spark.sql.shuffle.partitions", width)
    found, turns = turn_repair.repair(spark.createDataFrame(table, "conv_id long, turn long, role string, text string, rows string"))
    summary = {row.conv_id: row for row in found.collect()}
    left = {}
    for row in turns.orderBy("conv_id", "block", "line").collect():
        left.setdefault(row.conv_id, []).append((row.role, row.text))
    assert summary.keys() == conversations.keys()
    blocks = turns.groupBy("conv_id").agg(F.count_distinct("block").alias("n")).agg(F.max("n")).first()[0]
    for c, talk in conversations.items():
        rows, faults = judged(talk)
        cost, edits, out = cheapest(rows)
        row, roles = summary[c], "".join((role or "x")[0] for role, _ in talk)
        assert (row.cost, row.audit, left.get(c, [])) == (cost, edits, out), (c, talk)
        assert {name: row[name] for name in faults} == faults
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        held = [2 * at for at in range(len(talk)) if at or c % 3]
        assert row.gaps == (held[-1] - held[0] + 1 - len(held) if held else 0)
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    return blocks


def conversations(draw, count, longest):
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool"]
    texts = ["Yes.", "No!", "Why?  \n", "well", "", None, " \t", "So it goes on"]
    return {c: [(draw.choice(roles), draw.choice(texts) if draw.random() < 0.4 else f"Turn {draw.random()}.")
                for _ in range(draw.randint(1, longest))] for c in range(count)}


def test_repairs_equal_a_search_over_all_edits(spark):
    check(spark, conversations(random.Random(5), 120, 7), "4")


def test_conversation_over_several_blocks(spark):
    """One conversation holds most rows, so that the sorted rows are cut inside it."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    talk = [("user" if at % 2 else "assistant", f"Turn {at}.") for at in range(60)]
    talk[20], talk[41] = ("user", "cut"), (None, "Turn of no one.")
    assert 1 < check(spark, {1: talk, **{c + 2: turns for c, turns in conversations(random.Random(6), 5, 4).items()}}, "7")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_ids_repeated_rows_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(None, 1, "user", "Hi."), (None, 2, "assistant", "Hello."), (None, 2, "assistant", "Hello."),
            (7, None, "user", None), (7, None, "user", None)]
    found, turns = turn_repair.repair(spark.createDataFrame(rows, schema))
    got = {row.conv_id: row for row in found.collect()}
    assert (got[None].audit, got[None].duplicate, got[None].cost) == ("KKD", 1, 4)
    assert (got[7].audit, got[7].blank, got[7].gaps) == ("DD", 2, 0)
    assert [tuple(row) for row in turns.orderBy("line").select("conv_id", "role", "text").collect()] == [
        (None, "user", "Hi."), (None, "assistant", "Hello.")]
    found, turns = turn_repair.repair(spark.createDataFrame([], schema))
    assert found.count() == turns.count() == 0


@pytest.mark.parametrize("prime", [turn_repair.Trails.PRIME, 5])
def test_trails_compare_like_strings_even_when_hashes_collide(monkeypatch, prime):
    monkeypatch.setattr(turn_repair.Trails, "PRIME", prime)
    draw, trails = random.Random(8), turn_repair.Trails()
    strings = {0: ""}
    for _ in range(300):
        parent, piece = draw.choice(list(strings)), "".join(draw.choices("KD", k=draw.choice([1, 1, 1, 4])))
        strings[trails.add(parent, piece)] = strings[parent] + piece
    for _ in range(20_000):
        a, b = draw.choices(list(strings), k=2)
        assert trails.less(a, b) == (strings[a] < strings[b])


def test_a_long_block_is_solved_like_its_parts():
    draw = random.Random(3)
    codes = "".join(draw.choices("uauasxUA0", k=4000))
    whole = turn_repair.join_blocks([turn_repair.solve(codes, "^sua")])
    parts = turn_repair.join_blocks([turn_repair.solve(codes[at:at + 37], "^sua") for at in range(0, 4000, 37)])
    assert whole[0] == parts[0] and whole[1][0][1] == "".join(audit for _, audit in parts[1])
