"""Shard rows with Maglev consistent hashing (Eisenbud et al., "Maglev", NSDI 2016).

Lookup table slots are balanced across shards to within one slot. Adding or removing a shard
reassigns only slightly more than that shard's share of the rows.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import count, cycle, islice
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

TABLE_SIZE = 65_537

# Maximum number of slots in the broadcast lookup table.
MAX_TABLE_SIZE = 2_000_003


def generate_shard_names(num_shards: int) -> list[str]:
    """Generate sequential shard names. Existing names stay stable as ``num_shards`` grows."""
    return [f"shard-{index:05d}" for index in range(num_shards)]


def _iter_preferred_slots(shard: str, table_size: int) -> Iterator[int]:
    """Iterate over a shard's slots by preference. With a prime size, any stride covers them all."""
    digest = hashlib.sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:16])
    stride = int.from_bytes(digest[16:]) % (table_size - 1) + 1
    return (slot % table_size for slot in count(offset % table_size, stride))


def build_lookup_table(
    shards: Sequence[str], table_size: int = TABLE_SIZE
) -> list[str]:
    """Build the slot-to-shard table by assigning shards their preferred free slots round-robin.

    Order and duplicates in ``shards`` are ignored. ``table_size`` must be prime, ideally at least
    100 times the shard count, and must stay constant when shards are added or removed.
    """
    names = sorted(set(shards))
    if not 2 <= table_size <= MAX_TABLE_SIZE or any(
        table_size % d == 0 for d in range(2, isqrt(table_size) + 1)
    ):
        raise ValueError(
            f"The table size must be a prime up to {MAX_TABLE_SIZE}, not {table_size}."
        )
    if not 1 <= len(names) <= table_size:
        raise ValueError(
            f"A table of {table_size} slots takes 1 to {table_size} shards, not {len(names)}."
        )
    shard_by_slot: dict[int, str] = {}
    round_robin = cycle(
        [(name, _iter_preferred_slots(name, table_size)) for name in names]
    )
    for name, preferred_slots in islice(round_robin, table_size):
        shard_by_slot[
            next(slot for slot in preferred_slots if slot not in shard_by_slot)
        ] = name
    return [shard_by_slot[slot] for slot in range(table_size)]


def assign_shards(
    df: DataFrame,
    key: Column | str,
    shards: Sequence[str],
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` to each row, using a broadcast lookup to avoid a shuffle.

    All rows are preserved. Equal keys, including nulls, map to the same shard. Existing columns
    with either output name are overwritten.
    """
    table = pa.table(
        {"slot": range(table_size), "shard": build_lookup_table(shards, table_size)}
    )
    hashed_df = df.withColumn("slot", pmod(xxhash64(key), lit(table_size))).drop(
        "shard"
    )
    lookup_df = broadcast(df.sparkSession.createDataFrame(table))
    return hashed_df.join(lookup_df, hashed_df["slot"] == lookup_df["slot"]).drop(
        lookup_df["slot"]
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, splitting oversized shards across tasks."""
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
