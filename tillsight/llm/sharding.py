"""Balanced, stable assignment of documents to shards using Maglev consistent hashing.

The lookup table follows Eisenbud et al., "Maglev: a fast and reliable software network load balancer" (2016). Slot
counts per shard differ by at most one, and adding or removing a shard moves few documents between the other shards.
"""

import hashlib
import math
from collections.abc import Iterable
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    isnull,
    lit,
    pmod,
    posexplode,
    split,
    when,
    xxhash64,
)

from tillsight.llm.frames import join_as_struct, unique_column_name

TABLE_SIZE = 65_537
# Limits the size of the broadcast lookup table, which holds two integers per slot.
MAX_TABLE_SIZE = 2_000_000


def _shard_offset_and_stride(shard: int, table_size: int) -> tuple[int, int]:
    """Return the offset and stride of a shard's probe sequence, which visits every slot if the table size is prime."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    return (
        int.from_bytes(digest[:8]) % table_size,
        int.from_bytes(digest[8:16]) % (table_size - 1) + 1,
    )


def build_lookup_table(
    shards: int | Iterable[int], table_size: int = TABLE_SIZE
) -> list[int]:
    """Build the slot-to-shard lookup table, giving each shard its next free slot in round-robin order.

    ``shards`` is either a shard count or an iterable of shard ids.
    """
    shard_ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
    if not 2 <= table_size <= MAX_TABLE_SIZE or any(
        table_size % factor == 0 for factor in range(2, math.isqrt(table_size) + 1)
    ):
        raise ValueError(
            f"The size of the table must be a prime up to {MAX_TABLE_SIZE}"
        )
    if not 1 <= len(shard_ids) <= table_size:
        raise ValueError(
            "There must be at least one shard, and no more shards than slots"
        )

    probe_state = {
        shard: _shard_offset_and_stride(shard, table_size) for shard in shard_ids
    }
    slot_to_shard = [None] * table_size
    for shard in islice(cycle(shard_ids), table_size):
        slot, stride = probe_state[shard]
        while slot_to_shard[slot] is not None:
            slot = (slot + stride) % table_size
        slot_to_shard[slot], probe_state[shard] = shard, (slot, stride)
    return slot_to_shard


def assign_shards(
    documents: DataFrame,
    shards: int | Iterable[int] = 256,
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add the ``slot`` that each ``doc_id`` hashes to and the ``shard`` for that slot, without a shuffle.

    Rows with the same id go to the same shard. Rows with a null id are hashed by their text to avoid skew.
    Keep ``table_size`` fixed for the lifetime of a corpus, and at least 100 times the number of shards.
    """
    slot_to_shard = split(
        lit(",".join(map(str, build_lookup_table(shards, table_size)))), ","
    ).cast("array<int>")
    lookup_df = documents.sparkSession.range(1, numPartitions=1).select(
        posexplode(slot_to_shard).alias("slot", "shard")
    )

    key_hash = when(isnull("doc_id"), xxhash64("text")).otherwise(
        xxhash64(col("doc_id").cast("long"))
    )
    slot = pmod(key_hash, lit(table_size)).cast("int")
    temp_col = unique_column_name(documents, "owner")
    joined_df = join_as_struct(
        documents, {"slot": slot}, broadcast(lookup_df), temp_col
    )
    return joined_df.withColumns({"slot": slot, "shard": col(temp_col)["shard"]}).drop(
        temp_col
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory as Parquet, partitioned by ``shard``.

    The rebalance hint splits oversized shards across multiple tasks.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
