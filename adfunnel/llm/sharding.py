"""Placing rows in shards by a lookup table that changes little when shards do.

Each shard ranks all slots of a prime-sized table in an order of its own, and
the shards take turns claiming their next free slot (the permutation-filled
table of Eisenbud et al., "Maglev", NSDI 2016).  Shares are even, and adding or
removing a shard moves few other rows.  A row's slot comes from a hash of its
key; the table is small and broadcast, so placing a row takes constant time
and no shuffle.
"""

from __future__ import annotations

import hashlib
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, isqrt(n) + 1))


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot, the position in ``shards`` of the shard that claimed it.

    ``slots`` is a prime, best at least a hundred times the number of shards.
    """
    if not _is_prime(slots):
        raise ValueError("the number of slots must be prime, so that every shard's order reaches every slot")
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards must be distinct, at least one and no more than the slots")
    orders = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        orders.append([int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1])
    table, taken = [-1] * slots, 0
    while taken < slots:
        for shard, order in enumerate(orders):
            while table[order[0]] >= 0:
                order[0] = (order[0] + order[1]) % slots
            table[order[0]] = shard
            taken += 1
            if taken == slots:
                break
    return table


def place(df: DataFrame, key: str, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row by its ``key``.

    Rows with equal keys share a shard, null keys included.  Columns of ``df``
    named ``slot`` or ``shard`` are replaced.
    """
    claimed = [(slot, shards[owner]) for slot, owner in enumerate(lookup_table(shards, slots))]
    table = df.sparkSession.createDataFrame(claimed, "slot int, shard string")
    kept = df.drop("slot", "shard")
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int")
    return kept.withColumn("slot", slot).join(F.broadcast(table), "slot").select(*kept.columns, "slot", "shard")
