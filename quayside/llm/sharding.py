"""Assign rows to shards with a Maglev consistent hashing lookup table.

Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer", NSDI 2016. Shards get
equal shares of the table to within one slot, and adding or removing a shard moves few other rows.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The lookup table is broadcast, so its size is capped regardless of data volume.
MAX_SLOTS = 2**20


@dataclass(frozen=True)
class ShardTable:
    """Lookup table in which ``owners`` maps each slot to its shard."""

    owners: tuple[int, ...]

    @classmethod
    def fill(
        cls, shards: int | Mapping[int, int], num_slots: int = 65_537
    ) -> ShardTable:
        """Build the table round-robin, assigning each shard its most preferred free slot.

        ``shards`` is either a shard count or a mapping from shard to weight (slots per round).
        ``num_slots`` must be prime, and should be at least 100 times the number of shards.
        """
        weights = dict.fromkeys(range(shards), 1) if isinstance(shards, int) else shards
        schedule = [shard for shard in sorted(weights) for _ in range(weights[shard])]
        if not 0 < len(schedule) <= num_slots <= MAX_SLOTS or not _is_prime(num_slots):
            raise ValueError(
                f"slots must be a prime between the shards' weight and {MAX_SLOTS}"
            )
        preferences = {
            shard: _iter_slot_preferences(shard, num_slots) for shard in weights
        }
        owners: list[int | None] = [None] * num_slots
        for shard in itertools.islice(itertools.cycle(schedule), num_slots):
            owners[
                next(slot for slot in preferences[shard] if owners[slot] is None)
            ] = shard
        return cls(tuple(owners))

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return the table as a DataFrame with one (``slot``, ``shard``) row per slot."""
        owners = F.from_json(
            F.lit(json.dumps(self.owners, separators=(",", ":"))), "array<int>"
        )
        return spark.range(0, 1, 1, 1).select(
            F.posexplode(owners).alias("slot", "shard")
        )


def assign_shards(
    df: DataFrame, table: ShardTable, key: Column | None = None
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns by hashing each row's key, without a shuffle.

    The key defaults to ``doc_id``, so a document keeps its shard when its text is cleaned, and
    large sources or heavily duplicated texts do not cause skew. Rows with a null id fall back to
    their text. Duplicate rows go to the same shard, and null keys are hashed like any other key.
    """
    if key is None:
        key = F.coalesce(F.col("doc_id").cast("string"), F.col("text"))
    slot = F.pmod(F.xxhash64(key), F.lit(len(table.owners))).cast("int")
    df = df.withColumn("slot", slot).drop("shard")
    lookup_df = F.broadcast(table.frame(df.sparkSession))
    return df.join(lookup_df, df["slot"] == lookup_df["slot"], "left").drop(
        lookup_df["slot"]
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    The rebalance hint splits a large shard across tasks and keeps a small shard in one file.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _iter_slot_preferences(shard: int, num_slots: int) -> Iterator[int]:
    """Return a shard's slot permutation. ``num_slots`` is prime, so any stride covers all slots."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8])
    stride = 1 + int.from_bytes(digest[8:16]) % (num_slots - 1)
    return ((offset + step * stride) % num_slots for step in range(num_slots))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )
