"""Shard placement by a permutation-filled lookup table."""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_table(shards: list[str], size: int = 65_537) -> list[int]:
    """The shard index that owns each of ``size`` slots (``size`` must be prime).

    Each shard prefers the slots in its own order, a permutation given by an offset
    and a step drawn from its name.  Shards take turns claiming their next free slot,
    so their shares differ by one slot at most, and adding or removing a shard moves
    few slots between the others.
    """
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("shard names must be distinct, at least one and at most one per slot")
    if size < 3 or any(size % k == 0 for k in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime of at least 3")
    draws = [int.from_bytes(blake2b(name.encode(), digest_size=16).digest(), "big") for name in shards]
    at = [draw % size for draw in draws]
    step = [(draw >> 64) % (size - 1) + 1 for draw in draws]
    owner, free = [-1] * size, size
    while True:
        for shard in range(len(shards)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % size
            owner[at[shard]] = shard
            free -= 1
            if not free:
                return owner


def assign_shards(rows: DataFrame, key: str, fallback: str, shards: int = 64,
                  size: int = 65_537) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row.

    The slot is a hash of ``key``; rows without a key are spread by ``fallback``.  Equal
    keys share a shard.  The table has ``size`` rows whatever the input, so it is
    broadcast and the rows themselves are never shuffled.  Columns called ``slot`` or
    ``shard`` are replaced.  An empty input gives an empty result.
    """
    owner = lookup_table([f"shard-{k:05d}" for k in range(shards)], size)
    table = rows.sparkSession.range(1).select(
        F.posexplode(F.split(F.lit(",".join(map(str, owner))), ",")).alias("slot", "shard"))
    hashed = F.xxhash64(F.coalesce(F.col(f"`{key}`").cast("string"), F.col(f"`{fallback}`").cast("string")))
    placed = rows.drop("slot", "shard").withColumn("slot", F.pmod(hashed, F.lit(size)).cast("int"))
    return placed.join(F.broadcast(table.select("slot", F.col("shard").cast("int").alias("shard"))), "slot")
