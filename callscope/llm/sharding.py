"""Placement of rows on shards by a lookup table that the shards fill in turns.

Every shard has its own order of preference over the slots of a table of prime size, given by an
offset and a step derived from its name. The shards take turns; each claims the first slot of its
order that is still free, until none is. A row belongs to the slot that its key hashes to. Shards
thus get equal shares to within one slot, and when a shard is added or removed few other slots
change hands.
"""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import Column, DataFrame, functions as F

# A prime over 100 times the default number of shards keeps shares within 1 % of each other.
TABLE_SIZE = 65_537
SHARDS = tuple(f"shard-{i:04d}" for i in range(256))


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot the index of the shard that holds it."""
    if not _is_prime(size):
        raise ValueError(f"the table size must be prime, not {size}")
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError("shard names must be distinct, at least one and at most one per slot")
    place = [xxhash.xxh64_intdigest(name, 1) % size for name in shards]
    step = [xxhash.xxh64_intdigest(name, 2) % (size - 1) + 1 for name in shards]
    owner, left = [-1] * size, size
    while left:
        for shard in range(len(shards)):
            while owner[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % size
            owner[place[shard]] = shard
            left -= 1
            if not left:
                break
    return owner


def slot_of(key: Column, size: int = TABLE_SIZE) -> Column:
    """The slot that ``key`` hashes to; all null keys share one slot."""
    return F.pmod(F.xxhash64(key), F.lit(size)).cast("int")


def place_rows(df: DataFrame, key: str = "doc_id", shards: Sequence[str] = SHARDS, size: int = TABLE_SIZE) -> DataFrame:
    """``key`` of every row with its ``slot`` and ``shard``.

    The lookup table has ``size`` rows whatever the data, so it is broadcast and no row is
    shuffled. Rows with equal keys, null included, go to one shard. Other columns are not read.
    """
    owner = lookup_table(shards, size)
    table = df.sparkSession.createDataFrame(
        [(slot, shards[shard]) for slot, shard in enumerate(owner)], "slot int, shard string"
    )
    keyed = df.select(F.col(key).alias("key")).withColumn("slot", slot_of(F.col("key"), size))
    return keyed.join(F.broadcast(table), "slot").select(F.col("key").alias(key), "slot", "shard")
