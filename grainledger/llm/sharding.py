"""Sharding by a permutation-filled lookup table.

Every shard walks the slots of a prime-sized table in its own pseudo-random order, and the shards take turns
claiming the next free slot they prefer. The finished table is a fixed few hundred kilobytes, so it is broadcast and a row
finds its shard by one hash and one lookup. Adding or removing a shard moves little beyond that shard's own rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SLOTS = 65_537


def claim_slots(shards: Sequence[str], slots: int = DEFAULT_SLOTS) -> list[int]:
    """The index of the shard that owns each slot. ``slots`` must be prime, so that every step size
    visits all slots, and at least the number of shards."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be given and distinct")
    if slots < max(2, len(shards)) or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be a prime of at least the number of shards")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    position = [int.from_bytes(d[:8], "big") % slots for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    owner = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while owner[position[shard]] >= 0:
            position[shard] = (position[shard] + step[shard]) % slots
        owner[position[shard]] = shard
    return owner


def assign_shards(rows: DataFrame, keys: Sequence[str], shards: Sequence[str],
                  slots: int = DEFAULT_SLOTS) -> DataFrame:
    """``rows`` with the columns ``slot`` and ``shard``.

    Rows with equal keys share a shard. Rows whose keys are all null are spread by their other columns instead
    of meeting in one shard. Columns of ``rows`` already named slot or shard are replaced.
    """
    owners = ",".join(map(str, claim_slots(shards, slots)))
    names = F.array(*[F.lit(name) for name in shards])
    table = rows.sparkSession.range(1).select(
        F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner")
    ).select("slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard"))
    kept = [c for c in rows.columns if c not in ("slot", "shard")]
    key_hash = F.xxhash64(*[F.col(f"`{k}`") for k in keys])
    row_hash = F.xxhash64(F.to_json(F.struct(*[F.col(f"`{c}`") for c in kept])))
    placed = F.when(F.coalesce(*[F.col(f"`{k}`").cast("string") for k in keys]).isNull(), row_hash).otherwise(key_hash)
    slot = F.pmod(placed, F.lit(slots)).cast("int")
    return rows.select(*[F.col(f"`{c}`") for c in kept], slot.alias("slot")).join(F.broadcast(table), "slot").select(
        *[F.col(f"`{c}`") for c in kept], "slot", "shard")


def write_shards(placed: DataFrame, path: str, files_per_shard: int = 1) -> None:
    """Write rows placed by ``assign_shards`` to one folder per shard, each split over ``files_per_shard`` tasks."""
    part = F.pmod(F.xxhash64(F.to_json(F.struct("*"))), F.lit(files_per_shard))
    placed.repartition("shard", part).write.partitionBy("shard").parquet(path)
