"""Skew-tolerant joins between a large DataFrame and a lookup table with few rows per key."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.session import get_rows_per_task, get_shuffle_partitions
from quayside.workspace import checkpoint, checkpoint_with_metrics

BROADCAST_LIMIT_KEY = "spark.quayside.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_VALUE = 16
_SAMPLE_PER_TASK = 100
_MAX_REFERENCE_TABLE_ROWS = 20_000


def estimate_broadcast_size(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the broadcast size of ``df`` in bytes.

    Spark's estimate is based on file size, which is far too low for compressed, repetitive data.
    """
    row_string = F.struct(*df.columns).cast("string")
    return F.sum(F.octet_length(row_string) + _BYTES_PER_VALUE * len(df.columns))


def fits_broadcast(df: DataFrame, size_bytes: int | None) -> bool:
    """Check whether a size from ``estimate_broadcast_size`` is within the session's limit."""
    limit = df.sparkSession.conf.get(BROADCAST_LIMIT_KEY, str(_DEFAULT_BROADCAST_BYTES))
    return (size_bytes or 0) <= int(limit)


def prepare_reference_table(df: DataFrame) -> DataFrame:
    """Prepare a manually maintained reference table, such as the registry, for joins.

    If it is as small as expected, it is read once and broadcast, without a checkpoint.
    """
    arrow_table = df.coalesce(1).limit(_MAX_REFERENCE_TABLE_ROWS + 1).toArrow()
    if len(arrow_table) > _MAX_REFERENCE_TABLE_ROWS or not fits_broadcast(
        df, arrow_table.nbytes
    ):
        return checkpoint(df)
    return F.broadcast(
        df.sparkSession.createDataFrame(arrow_table, df.schema).coalesce(1)
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which is checkpointed and sized to choose the join strategy.

    A small lookup table is broadcast to avoid shuffling ``df``. A large one uses a salted join:
    each hot key's rows are spread over several tasks, and its lookup rows are replicated per salt.
    """
    lookup_df, metrics = checkpoint_with_metrics(
        lookup_df, size=estimate_broadcast_size(lookup_df)
    )
    if fits_broadcast(lookup_df, metrics["size"]):
        return df.join(F.broadcast(lookup_df), list(on), how)

    hot_keys = F.broadcast(_find_hot_keys(df, on))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = input_df.join(hot_keys, list(on), "left").fillna(
            {"_salts": 1}
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_salts")

    # Hashing the input partition ID also spreads identical rows, and is stable across task retries.
    row_salt = F.pmod(F.hash(F.spark_partition_id(), *df.columns), "_salts")
    replicated_lookup = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return (
        add_salt(df, row_salt)
        .join(replicated_lookup.hint("merge"), [*on, "_salt"], how)
        .drop("_salt")
    )


def prefilter_join_tables(
    df: DataFrame, on: Sequence[str], *tables: DataFrame
) -> list[DataFrame]:
    """Checkpoint ``df`` and return it, followed by ``tables`` prefiltered on its join keys.

    A broadcast semi-join on key hashes lets a micro-batch scan a long history without shuffling it.
    Filtering is skipped if the keys are too large to broadcast, which takes millions of distinct keys.
    """
    # Cast to string so that equal numbers of different widths have the same hash.
    key_hash = F.xxhash64(*(F.col(name).cast("string") for name in on))
    df, metrics = checkpoint_with_metrics(df)
    keys = df.dropna(subset=list(on)).select(key_hash.alias("_key"))
    if not fits_broadcast(df, _BYTES_PER_VALUE * metrics["rows"]):
        keys, metrics = checkpoint_with_metrics(keys.distinct())
        if not fits_broadcast(df, _BYTES_PER_VALUE * metrics["rows"]):
            return [df, *tables]
    join_condition = key_hash == F.col("_key")
    return [
        df,
        *(
            table.join(F.broadcast(keys), join_condition, "left_semi")
            for table in tables
        ),
    ]


def _find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Find keys that exceed half an average shuffle partition in a sample of ``df``.

    There are therefore fewer than two hot keys per partition. Each gets four ``_salts`` per
    partition's worth of rows. Sampling affects only the distribution of work, not the join result.
    """
    spark = df.sparkSession
    sample = df.select(*on).sample(
        min(1.0, _SAMPLE_PER_TASK / get_rows_per_task(spark)), seed=0
    )
    key_counts = sample.groupBy(*on).agg(F.count("*").alias("_rows"))
    key_counts, metrics = checkpoint_with_metrics(key_counts, sampled=F.sum("_rows"))
    skew_ratio = (
        F.col("_rows") * get_shuffle_partitions(spark) / (metrics["sampled"] or 1)
    )
    hot_keys = key_counts.where(skew_ratio > 0.5).select(
        *on, F.ceil(4 * skew_ratio).cast("int").alias("_salts")
    )
    return checkpoint(hot_keys)
