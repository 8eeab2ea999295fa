"""Cheapest edits that turn a damaged conversation into alternating user and assistant turns.

Rows are kept, given another role, deleted, or joined by inserted empty turns.  Dynamic
programming over the rows keeps, for every last role, the cheapest edits so far, and of equally
cheap ones the first in ASCII order.  Edit strings share their beginnings (``Trails``).

A long conversation is worked on in blocks: each block is solved for every role that may come
before it, and the blocks' results are then joined.  Texts take no part in this; they are only
joined to the finished edits.
"""

from __future__ import annotations

from functools import lru_cache
from os.path import commonprefix
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.text import staged

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3  # costs
BLANKS = " \t\n\x0b\f\r"
# One code per row: its role (system, user, assistant, other) in one of three conditions.
SOUND, CUT, GONE = "suax", "SUAX", "0123"
NEXT = {("^", "s"): "s", ("^", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}  # ^ is the start


class Trails:
    """Strings that grow at the end and share their beginnings.

    A string is the number of its last node.  Every node adds a piece to its parent's string and
    knows that string's length and hash, and the nodes 1, 2, 4, ... steps before it.
    """

    PRIME, BASE = (1 << 61) - 1, 911_382_323

    def __init__(self):
        self.piece, self.length, self.hash, self.above, self.equal = [""], [0], [0], [[]], set()

    def add(self, parent: int, piece: str) -> int:
        above, level = [parent], 0
        while level < len(self.above[above[-1]]):
            above.append(self.above[above[-1]][level])
            level += 1
        self.piece.append(piece)
        self.length.append(self.length[parent] + len(piece))
        self.hash.append(self.extended(self.hash[parent], piece))
        self.above.append(above)
        return len(self.piece) - 1

    def extended(self, value: int, piece: str) -> int:
        for letter in piece:
            value = (value * self.BASE + ord(letter)) % self.PRIME
        return value

    def reach(self, node: int, size: int) -> int:
        """The first node of the string that covers its first ``size`` letters."""
        for level in range(len(self.above[node]) - 1, -1, -1):
            if level < len(self.above[node]) and self.length[self.above[node][level]] >= size:
                node = self.above[node][level]
        return node

    def start_hash(self, node: int, size: int) -> int:
        node = self.reach(node, size)
        if self.length[node] == size:
            return self.hash[node]
        parent = self.above[node][0]
        return self.extended(self.hash[parent], self.piece[node][:size - self.length[parent]])

    def letter(self, node: int, at: int) -> str:
        node = self.reach(node, at + 1)
        return self.piece[node][at - self.length[self.above[node][0]]]

    def less(self, a: int, b: int) -> bool:
        """Whether string ``a`` comes before ``b``, from their longest common beginning."""
        low, high = 0, min(self.length[a], self.length[b])
        shortest = high
        while low < high:
            middle = (low + high + 1) // 2
            if self.start_hash(a, middle) == self.start_hash(b, middle):
                low = middle
            else:
                high = middle - 1
        low = self.verified(a, b, low)
        if low == shortest:
            return self.length[a] < self.length[b]
        return self.letter(a, low) < self.letter(b, low)

    def verified(self, a: int, b: int, size: int) -> int:
        """How many of the first ``size`` letters, equal by their hashes, really agree."""
        ends = a, b = self.reach(a, size), self.reach(b, size)
        tails = [], []
        while a != b and (a, b) not in self.equal:
            if self.length[a] >= self.length[b]:
                tails[0].append(self.piece[a])
                a = self.above[a][0]
            else:
                tails[1].append(self.piece[b])
                b = self.above[b][0]
        left, right = ("".join(reversed(tail))[:size - self.length[a]] for tail in tails)
        agreed = self.length[a] + len(commonprefix([left, right]))
        if agreed >= size == self.length[ends[0]] == self.length[ends[1]]:
            self.equal.add(ends)
        return min(agreed, size)

    def pieces(self, node: int) -> list[str]:
        out = []
        while node:
            out.append(self.piece[node])
            node = self.above[node][0]
        return out[::-1]


class Way(NamedTuple):
    """The best edits from one state to another."""

    entry: str
    exit: str
    cost: int
    audit: str


class Best(dict):
    """Cheapest cost and trail for each state; the smaller trail wins a tie."""

    def __init__(self, trails: Trails, start=()):
        super().__init__(start)
        self.trails = trails

    def offer(self, state: str, cost: int, node: int, piece: str) -> int | None:
        """Take the trail ``node`` plus ``piece`` if it is better; its new node, or none."""
        known = self.get(state)
        if known is None or cost <= known[0]:
            made = self.trails.add(node, piece)
            if known is None or cost < known[0] or self.trails.less(made, known[1]):
                self[state] = cost, made
                return made
        return None

    def insert(self) -> "Best":
        for state in "^sau":
            if state in self:
                self.offer("a" if state == "u" else "u", self[state][0] + INSERT, self[state][1], "I")
        return self


def solve(codes: str, entries: str) -> list[Way]:
    """The best edits of a block of rows from each of the states ``entries`` to every state after it."""
    ways = []
    for entry in entries:
        trails = Trails()
        best = Best(trails, {entry: (0, 0)}).insert()
        for code in codes:
            after = Best(trails)
            for state, (cost, node) in best.items():
                after.offer(state, cost + DELETE, node, "D")
                if code in GONE:
                    continue
                spent = cost + TRUNCATED * (code in CUT)
                if (state, code.lower()) in NEXT:
                    after.offer(NEXT[state, code.lower()], spent + KEEP, node, "K")
                after.offer("a" if state == "u" else "u", spent + REROLE, node, "R")
            best = after.insert()
        ways += [Way(entry, state, cost, "".join(trails.pieces(node))) for state, (cost, node) in best.items()]
    return ways


def join_blocks(blocks: list[list[Way]]) -> tuple[int, list[tuple[str, str]]]:
    """Cost of the best edits of a whole conversation, and the entry state and edits of each block."""
    trails, entries = Trails(), {}
    best = Best(trails, {"^": (0, 0)})
    for ways in blocks:
        after = Best(trails)
        for entry, state, cost, audit in ways:
            if entry in best:
                spent, node = best[entry]
                entries[after.offer(state, spent + cost, node, audit)] = entry
        best = after
    complete = Best(trails)
    for state in "^a":
        if state in best:
            complete.offer("end", *best[state], "")
    cost, node = complete["end"]
    chosen = []
    while node := trails.above[node][0]:
        chosen.append((entries[node], trails.piece[node]))
    return cost, chosen[::-1]


def lines(codes: list[str], entry: str, audit: str) -> list[tuple[int | None, str | None]]:
    """The turns that a block's edits leave: row (none if inserted) and role (none if kept)."""
    rows = ((at, code) for at, part in enumerate(codes) for code in part)
    out, state = [], entry
    for edit in audit:
        at, code = (None, None) if edit == "I" else next(rows)
        if edit != "D":
            state = NEXT[state, code.lower()] if edit == "K" else "a" if state == "u" else "u"
            out.append((at, None if edit == "K" else {"u": "user", "a": "assistant"}[state]))
    return out


@lru_cache(maxsize=50_000)
def solve_short(codes: str) -> list[Way]:
    return solve(codes, "^sua")


class Repaired(NamedTuple):
    """``conversations`` has one row per conversation, ``turns`` one per turn left after the edits."""

    conversations: DataFrame
    turns: DataFrame


def coded_rows(conversations: DataFrame) -> DataFrame:
    """Distinct rows with their number of copies, a digest of the text, their faults and their codes.

    Of equal turns of a conversation only the first can stay, so each further one is coded as gone.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    end = F.rtrim(text, F.lit(BLANKS))
    rows = conversations.select(
        "conv_id", "turn", role.alias("role"), text_digest(text), (end == "").alias("blank"),
        (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("cut"))
    rows = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    turn, same = F.struct(F.col("turn").isNotNull(), "turn"), Window.partitionBy("conv_id", "role", "digest")
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    gone = F.translate(known, SOUND, GONE)
    return rows.withColumn("first", ~F.col("blank") & (turn == F.min(turn).over(same))).withColumn("code", F.concat(
        F.when(~F.col("first"), gone).when(F.col("cut"), F.upper(known)).otherwise(known),
        F.repeat(gone, F.col("copies").cast("int") - 1)))


def text_digest(text):
    return F.unhex(F.sha2(text, 256)).alias("digest")


def repair(conversations: DataFrame) -> Repaired:
    """Faults, cheapest edits and repaired turns of every conversation.

    A conversation is in order when it holds an optional system turn and then pairs of a user
    and an assistant turn, or nothing.  Rows come by ``turn``, those without one first, and rows
    of one turn by role and a digest of the text.  Blank and repeated turns must go; a text that
    does not end with a full stop, question or exclamation mark costs extra when it stays.  A NULL
    text is blank, a NULL role is neither of the three, and rows without ``conv_id`` are one more
    conversation.  Texts may be of any length, an empty table gives two empty results, and other
    columns are ignored.

    ``audit`` holds the initials of the edits: Keep, Rerole, Delete, Insert.  ``turns`` come in
    the order of ``block`` and ``line``.
    """
    spark, order = conversations.sparkSession, ["conv_id", "turn", "role", "digest"]
    # Written once: the blocks depend on where Spark cuts the sorted rows.
    rows = staged(spark, coded_rows(conversations).repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("position", F.monotonically_increasing_id()), "coded-turns")
    blocks = rows.groupBy("conv_id", F.shiftright("position", 33).alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("position", "role", "digest", "code"))).alias("rows")).select(
        "conv_id", F.col("rows")[0]["position"].alias("block"), "rows", F.col("rows.code").alias("codes"))

    @F.udf("array<struct<entry: string, exit: string, cost: bigint, audit: string>>", useArrow=True)
    def ways(codes):
        codes = "".join(codes)
        return solve_short(codes) if len(codes) < 50 else solve(codes, "^sua")

    @F.udf("struct<cost: bigint, illegal: bigint, edits: array<struct<block: bigint, entry: string, audit: string>>>", useArrow=True)
    def joined(parts):
        cost, chosen = join_blocks([part["ways"] for part in parts])
        roles = "".join(code for part in parts for code in part["codes"]).translate(str.maketrans(CUT + GONE, SOUND * 2))
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        return {"cost": cost, "illegal": illegal, "edits": [
            {"block": part["block"], "entry": entry, "audit": audit} for part, (entry, audit) in zip(parts, chosen, strict=True)]}

    @F.udf("array<struct<row: int, role: string>>", useArrow=True)
    def left(codes, entry, audit):
        return [{"row": row, "role": role} for row, role in lines(codes, entry, audit)]

    plans = staged(spark, blocks.select("conv_id", F.struct("block", "codes", ways("codes").alias("ways")).alias("part"))
                   .groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"))
                   .select("conv_id", joined("parts").alias("plan")).select("conv_id", "plan.*"), "turn-edits")

    one = F.col("first").cast("int")
    faults = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("blank"), 0).otherwise(F.col("copies") - one)).alias("duplicate"),
        F.sum(F.when(F.col("cut"), one).otherwise(0)).alias("truncated"))
    found = faults.join(plans.withColumnRenamed("conv_id", "key"), F.col("conv_id").eqNullSafe(F.col("key"))).select(
        *faults.columns, "illegal", "cost", F.array_join("edits.audit", "").alias("audit"))

    edits = plans.select(F.explode("edits").alias("edit")).select("edit.*")
    kept = blocks.join(edits, "block").select(
        "conv_id", "block", "rows", F.posexplode(left("codes", "entry", "audit")).alias("line", "turn")).select(
        "conv_id", "block", "line", "turn.role", F.get("rows", F.col("turn.row")).alias("row")).select(
        "conv_id", "block", "line", F.coalesce("role", "row.role").alias("role"), "row.digest")
    texts = conversations.select(F.col("conv_id").alias("key"), text_digest(F.col("text")).alias("text_digest"), "text").distinct()
    turns = kept.join(texts, F.col("conv_id").eqNullSafe(F.col("key")) & (F.col("digest") == F.col("text_digest")), "left")
    return Repaired(found, turns.select("conv_id", "block", "line", "role", F.coalesce("text", F.lit("")).alias("text")))
