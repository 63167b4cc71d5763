"""Bin-pack loads into batches under a hard size limit, for when load order does not matter.

Each table's loads are hashed into shards of bounded size, and each shard is packed independently.
At most one bin per shard ends up half full or less, and a second pass merges those bins.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quayside.operators.batching import BYTE_LIMIT
from quayside.operators.joins import lookup_join
from quayside.operators.ordered import running, total
from quayside.workspace import checkpoint

LOADS_PER_SHARD = 50_000


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin index using first-fit decreasing.

    Each bin starts with the largest remaining item, then repeatedly takes the largest that fits.
    """
    item_indices = np.argsort(sizes, kind="stable").tolist()
    remaining_sizes = sizes[item_indices].tolist()
    bins = np.empty(len(sizes), dtype=np.int64)
    current_bin, free_space = -1, -1
    while remaining_sizes:
        index = bisect_right(remaining_sizes, free_space) - 1
        if index < 0:
            current_bin = current_bin + 1
            free_space = capacity
        free_space -= remaining_sizes.pop(index)
        bins[item_indices.pop(index)] = current_bin
    return bins


def _pack_groups(
    items: DataFrame, by: Sequence[str], id_column: str, capacity: int, into: str
) -> DataFrame:
    """Bin-pack each ``by`` group on ``size`` and write the bin ID to the ``into`` column.

    A bin's ID is the smallest ``id_column`` value among its items.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(id_column)
        bins = first_fit_decreasing(group["size"].to_numpy(), capacity)
        first_indices = np.unique(bins, return_index=True)[1]
        return group.append_column(into, group[id_column].take(first_indices[bins]))

    schema = StructType([*items.schema, StructField(into, LongType())])
    return items.groupBy(*by).applyInArrow(pack_group, schema)


def pack_batches(
    ledger: DataFrame,
    byte_limit: int = BYTE_LIMIT,
    loads_per_shard: int = LOADS_PER_SHARD,
) -> DataFrame:
    """Assign each load a ``batch_no`` within its table. An oversized load gets its own batch."""
    shard_counts = ledger.groupBy("table_id").agg(
        F.ceil(F.count("*") / loads_per_shard).alias("shards")
    )
    loads = lookup_join(ledger, shard_counts, ["table_id"]).select(
        F.col("id").alias("load_id"),
        "table_id",
        F.greatest("s3_size", F.lit(0)).alias("size"),
        F.pmod(F.xxhash64("id"), "shards").alias("shard"),
    )
    packed = checkpoint(
        _pack_groups(loads, ["table_id", "shard"], "load_id", byte_limit, into="bin")
    )

    bins = packed.groupBy("table_id", "bin").agg(F.sum("size").alias("size"))
    is_underfilled = F.col("size") <= byte_limit // 2
    merged = _pack_groups(
        bins.where(is_underfilled), ["table_id"], "bin", byte_limit, into="batch"
    )
    bins = merged.unionByName(
        bins.where(~is_underfilled).withColumn("batch", F.col("bin"))
    )

    is_batch_start = (F.col("bin") == F.col("batch")).cast("int")
    numbered_bins = running(
        bins, ["table_id"], ["batch", "bin"], count=total(is_batch_start)
    )
    return lookup_join(packed, numbered_bins.select("bin", "count"), ["bin"]).select(
        "load_id",
        "table_id",
        F.col("size").alias("load_size"),
        (F.col("count") - 1).alias("batch_no"),
    )
