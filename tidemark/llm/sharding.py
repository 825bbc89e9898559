"""Consistent hashing with a Maglev lookup table (Eisenbud et al., 2016).

Rows are assigned using only built-in functions: each key is hashed to a slot, and a broadcast table
maps slots to shards. Slot counts differ by at most one between shards, and adding or removing a
shard remaps few keys between the other shards.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    from_json,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from tidemark.functions.columns import named
from tidemark.llm.frames import unique_column_name

DEFAULT_SLOTS = 65_537

# Caps the size of the broadcast table. Allows 10,000 shards with 100 slots each.
MAX_SLOTS = 1 << 20


def make_shard_names(count: int) -> list[str]:
    return [f"shard-{index:05d}" for index in range(count)]


def assign_slots(shards: Sequence[str], slots: int = DEFAULT_SLOTS) -> list[str]:
    """Return the shard name for each slot.

    Shards claim slots round-robin in name order, each taking the next free slot in its probe
    sequence. The sequence's offset and stride are both hashed from the shard name. Since `slots` is
    prime, every stride visits every slot.
    """
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % n == 0 for n in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"slots must be a prime of at most {MAX_SLOTS}, not {slots}")
    if not 0 < len(shards) == len(set(shards)) <= slots:
        raise ValueError(f"There must be 1 to {slots} shards, with different names")
    names = sorted(shards)
    digests = [hashlib.sha256(name.encode()).digest() for name in names]
    next_slots = [int.from_bytes(digest[:8], "big") % slots for digest in digests]
    strides = [
        int.from_bytes(digest[8:16], "big") % (slots - 1) + 1 for digest in digests
    ]
    slot_to_shard: dict[int, str] = {}
    for num_assigned in range(slots):
        shard_idx = num_assigned % len(names)
        while next_slots[shard_idx] in slot_to_shard:
            next_slots[shard_idx] = (next_slots[shard_idx] + strides[shard_idx]) % slots
        slot_to_shard[next_slots[shard_idx]] = names[shard_idx]
    return [slot_to_shard[slot] for slot in range(slots)]


def build_slot_table(
    spark: SparkSession, shards: Sequence[str], slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Return the `assign_slots` mapping as a DataFrame with `slot` and `shard` columns."""
    shard_array = from_json(
        lit(json.dumps(assign_slots(shards, slots))), "array<string>"
    )
    return spark.range(1, numPartitions=1).select(
        posexplode(shard_array).alias("slot", "shard")
    )


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    *,
    key_col: str = "doc_id",
    shard_col: str = "shard",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add each row's shard name as `shard_col`, replacing any existing column of that name.

    No shuffle is required. Keys are cast to string before hashing, so their type doesn't matter.
    Equal keys map to the same shard, and null keys are treated as empty strings. Duplicate rows are
    preserved, and empty input produces empty output.
    """
    slot_col = unique_column_name(df, f"{shard_col}_slot")
    owner_col = unique_column_name(df, f"{shard_col}_owner")
    lookup_df = build_slot_table(df.sparkSession, shards, slots).toDF(
        slot_col, owner_col
    )
    key = coalesce(named(key_col).cast("string"), lit(""))
    joined_df = df.join(
        broadcast(lookup_df), pmod(xxhash64(key), lit(slots)) == named(slot_col)
    )
    return joined_df.withColumn(shard_col, named(owner_col)).drop(slot_col, owner_col)


def write_shards(
    sharded_df: DataFrame, folder: str, shard_col: str = "shard"
) -> DataFrame:
    """Write `assign_shards` output to a new directory, partitioned by shard, and read it back.

    The rebalance hint lets Spark split a skewed shard, such as one with a hot key, across multiple
    write tasks.
    """
    writer = sharded_df.hint("rebalance", named(shard_col)).write.partitionBy(shard_col)
    writer.parquet(folder, compression="zstd")
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(folder)
