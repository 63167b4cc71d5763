"""Data quality checks for published tables: row counts, duplicate keys, timestamps and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.columns import sum_if
from quayside.functions.times import strict_time
from quayside.operators.changes import RecordSchema
from quayside.operators.joins import lookup_join
from quayside.schemas import PARTITION_COLUMNS


def count_rows_per_partition(rows: DataFrame, key_column: str) -> DataFrame:
    """Count total rows, distinct rows, distinct keys and null keys per partition.

    A file that was appended twice has more total rows than distinct rows.
    """
    row_counts = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    return row_counts.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("_copies").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.count_distinct(key_column).alias("distinct_ids"),
        sum_if(F.col(key_column).isNull(), "_copies").alias("null_ids"),
    )


def duplicate_keys(full_loads: DataFrame, layout: RecordSchema) -> DataFrame:
    """Find duplicate keys within each full load and flag those with conflicting values."""
    key_columns = ["snapshot", layout.key]
    key_counts = (
        full_loads.where(F.col(layout.key).isNotNull()).groupBy(*key_columns).count()
    )
    # Duplicates are rare, so filter to them first to avoid shuffling every row's value columns.
    return (
        lookup_join(
            full_loads, key_counts.where(F.col("count") > 1), key_columns, "left_semi"
        )
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("identifier").alias("file_count"),
            F.count_distinct(F.struct(*layout.values)).alias("variant_count"),
        )
        .withColumn("conflicting", F.col("variant_count") > 1)
    )


def with_parsed_timestamps(
    rows: DataFrame, key_column: str, inserted_column: str, updated_column: str
) -> DataFrame:
    """Parse two string columns into the timestamps ``inserted_at`` and ``updated_at``.

    Also adds ``problem``, which names the first failed validation check, or is null for valid rows.
    """
    inserted_at = F.col("inserted_at")
    updated_at = F.col("updated_at")
    validation_error = (
        F.when(F.col(key_column).isNull(), "no_id")
        .when(F.col(inserted_column).isNotNull() & inserted_at.isNull(), "bad_inserted")
        .when(F.col(updated_column).isNotNull() & updated_at.isNull(), "bad_updated")
        .when(updated_at < inserted_at, "updated_before_inserted")
    )
    timestamps = {
        "inserted_at": strict_time(F.col(inserted_column)),
        "updated_at": strict_time(F.col(updated_column)),
    }
    return rows.withColumns(timestamps).withColumn("problem", validation_error)


def sample_per_file(rows: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` distinct rows per partition, deterministically for a table and seed.

    Selects the rows with the smallest hashes. A first pass finds the minimum hash in each of many
    buckets. These minima belong to distinct rows, so the ``size``-th smallest is an upper bound on
    the hashes to keep. As a result, only a few rows per partition are shuffled.
    """
    # Spark's hash skips nulls, so also hash a null flag for each column.
    null_flags = [F.col(name).isNull() for name in rows.columns]
    hashed_rows = rows.withColumn(
        "_lot", F.xxhash64(F.lit(seed), *rows.columns, *null_flags)
    )
    row_hash = F.col("_lot")
    hash_bounds = (
        hashed_rows.groupBy(*PARTITION_COLUMNS, F.pmod(row_hash, F.lit(8 * size)))
        .agg(F.min(row_hash).alias("least"))
        .groupBy(*PARTITION_COLUMNS)
        .agg(F.get(F.sort_array(F.collect_list("least")), size - 1).alias("_bound"))
    )
    rank_window = Window.partitionBy(*PARTITION_COLUMNS).orderBy(
        row_hash, *rows.columns
    )
    return (
        lookup_join(hashed_rows, hash_bounds, PARTITION_COLUMNS)
        .where(row_hash <= F.coalesce("_bound", row_hash))
        .distinct()
        .withColumn("_rank", F.row_number().over(rank_window))
        .where(F.col("_rank") <= size)
        .select(*rows.columns)
    )
