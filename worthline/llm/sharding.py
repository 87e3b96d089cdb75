"""Assign documents to shards with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard owns almost exactly its weighted share of the lookup table, and adding or removing a shard
reassigns few slots besides its own. The table depends only on the layout and needs no data scan.
"""

from __future__ import annotations

import heapq
import json
import math
from collections.abc import Mapping
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    isnull,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

# Caps the size of the broadcast lookup table.
MAX_SLOTS = 2**22


@dataclass(frozen=True)
class ShardLayout:
    """Shard ``weights`` keyed by shard ID, and the number of ``slots``, which must be prime.

    With at least 100 slots per shard, each shard's share is within 1% of its target.
    """

    weights: Mapping[int, float]
    slots: int = 65_537

    def __post_init__(self) -> None:
        divisors = range(2, math.isqrt(max(self.slots, 0)) + 1)
        if not 2 <= self.slots <= MAX_SLOTS or any(
            self.slots % n == 0 for n in divisors
        ):
            raise ValueError(f"the number of slots must be a prime below {MAX_SLOTS}")
        if not 0 < len(self.weights) <= self.slots or min(self.weights.values()) <= 0:
            raise ValueError(
                "there must be from one shard to one per slot, with positive weights"
            )

    @classmethod
    def even(cls, n_shards: int, slots: int = 65_537) -> ShardLayout:
        """Create a layout of equally weighted shards, numbered from 0."""
        return cls(dict.fromkeys(range(n_shards), 1.0), slots)

    def preference(self, shard: int) -> tuple[int, int]:
        """Return the offset and step that define a shard's permutation of all slots."""
        seed = int.from_bytes(sha256(str(shard).encode()).digest())
        return seed % self.slots, seed // self.slots % (self.slots - 1) + 1

    def owners(self) -> list[int]:
        """Return each slot's shard. Shards claim their next free slot by weighted round robin."""
        owners = [None] * self.slots
        weights = self.weights
        heap = sorted(
            (1 / weights[shard], shard, 1, *self.preference(shard)) for shard in weights
        )
        for _ in range(self.slots):
            _, shard, turn, slot, step = heap[0]
            while owners[slot] is not None:
                slot = (slot + step) % self.slots
            owners[slot] = shard
            heapq.heapreplace(
                heap, ((turn + 1) / weights[shard], shard, turn + 1, slot, step)
            )
        return owners


def build_lookup_table(spark: SparkSession, layout: ShardLayout) -> DataFrame:
    """Return a DataFrame that maps each ``slot`` to its ``shard``."""
    owners = from_json(lit(json.dumps(layout.owners())), "array<int>")
    return spark.range(1, numPartitions=1).select(
        posexplode(owners).alias("slot", "shard")
    )


def place(docs: DataFrame, layout: ShardLayout, key: str = "doc_id") -> DataFrame:
    """Add or replace ``slot`` and ``shard`` by hashing ``key``, without a shuffle.

    Rows are co-located by key, so skew in source or text doesn't cause shard skew. Rows with a null
    key are hashed by their text, even if it is also null. All rows and other columns are preserved,
    and empty input gives empty output. Keys that hash to the same slot share a shard. Text length
    is ignored, so even a very long document is never split across shards.
    """
    key_hash = when(isnull(key), xxhash64("text")).otherwise(xxhash64(key))
    hashed_df = docs.withColumn(
        "slot", pmod(key_hash, lit(layout.slots)).cast("int")
    ).drop("shard")
    lookup_df = broadcast(build_lookup_table(docs.sparkSession, layout))
    return hashed_df.join(
        lookup_df, hashed_df["slot"] == lookup_df["slot"], "left"
    ).drop(lookup_df["slot"])


def write_shards(
    docs: DataFrame, layout: ShardLayout, output_dir: str, key: str = "doc_id"
) -> DataFrame:
    """Write documents to a new directory as Parquet partitioned by ``shard``, and read them back.

    Adaptive query execution splits large shards across multiple tasks and files.
    """
    sharded_df = place(docs, layout, key)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        output_dir, compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


def find_shard_moves(sharded_df: DataFrame, layout: ShardLayout) -> DataFrame:
    """Return the rows that a new layout with the same slot count reassigns to a ``new_shard``."""
    lookup_df = build_lookup_table(sharded_df.sparkSession, layout).withColumnRenamed(
        "shard", "new_shard"
    )
    joined_df = sharded_df.drop("new_shard").join(broadcast(lookup_df), "slot")
    return joined_df.filter(col("shard") != col("new_shard"))
