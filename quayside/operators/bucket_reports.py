"""Folder and feed reports built from the bucket listing."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.keys import key_ancestors, key_folder
from quayside.functions.times import seconds_between, timestamp_literal, time_bucket
from quayside.operators.registration import deduplicate_versions
from quayside.operators.routing import (
    filter_active_tables,
    find_routed_objects,
    route_by_directory,
    find_unrouted_objects,
)

SMALL_FILE_BYTES = 1_000_000


def unrouted_folders(listing: DataFrame, tables: DataFrame) -> DataFrame:
    """Summarize incoming folders that match no active table, with any matching deleted table."""
    folders = (
        deduplicate_versions(find_unrouted_objects(listing, tables))
        .groupBy(key_folder("s3_key").alias("folder"))
        .agg(
            F.count_distinct("s3_key").alias("key_count"),
            F.count("*").alias("version_count"),
            F.sum("s3_size").alias("total_bytes"),
            F.min("s3_modified").alias("first_modified"),
            F.max("s3_modified").alias("last_modified"),
        )
    )
    routed = route_by_directory(folders.withColumn("s3_key", F.col("folder")), tables)
    return routed.select(*folders.columns, F.col("table_id").alias("deleted_table_id"))


def feed_silences(
    listing: DataFrame,
    tables: DataFrame,
    now: datetime,
    gap_threshold: timedelta = timedelta(days=1),
) -> DataFrame:
    """Find file arrival gaps over ``gap_threshold`` for each active table, including ongoing gaps.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last
    writes are needed. The window then processes one row per time bucket, regardless of file count.
    """
    now_ts = timestamp_literal(now)
    modified_at = F.col("s3_modified")
    time_buckets = (
        find_routed_objects(listing.where(modified_at < now_ts), tables)
        .groupBy("table_id", time_bucket(modified_at, gap_threshold).alias("slot"))
        .agg(
            F.min(modified_at).alias("first_write"),
            F.max(modified_at).alias("last_write"),
        )
    )
    next_write = F.lead("first_write").over(
        Window.partitionBy("table_id").orderBy("slot")
    )
    gaps = (
        filter_active_tables(tables)
        .select(F.col("id").alias("table_id"), "created")
        .join(time_buckets, "table_id", "left")
        .select(
            "table_id",
            F.coalesce("last_write", "created").alias("silent_from"),
            F.coalesce(next_write, now_ts).alias("silent_until"),
            next_write.isNull().alias("ongoing"),
        )
    )
    gap_seconds = seconds_between(F.col("silent_from"), F.col("silent_until"))
    return gaps.where(gap_seconds > int(gap_threshold.total_seconds())).select(
        "table_id",
        "silent_from",
        "silent_until",
        gap_seconds.cast("bigint").alias("silent_seconds"),
        "ongoing",
    )


def folder_sizes(listing: DataFrame, small_below: int = SMALL_FILE_BYTES) -> DataFrame:
    """Roll up file counts and bytes for every folder at every depth.

    Keys are pre-aggregated by folder, so only folder rows are exploded to their ancestors.
    """
    key_sizes = (
        deduplicate_versions(listing)
        .groupBy("s3_key")
        .agg(
            F.max_by("s3_size", "s3_modified").alias("size"),
            F.sum("s3_size").alias("written"),
        )
    )
    aggregations = {
        "file_count": F.count("*"),
        "current_bytes": F.sum("size"),
        "small_files": F.count_if(F.col("size") < small_below),
        "overwritten_bytes": F.sum(F.col("written") - F.col("size")),
    }
    return (
        key_sizes.groupBy(key_folder("s3_key").alias("folder"))
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .select(
            F.posexplode(key_ancestors("folder")).alias("depth", "path"), *aggregations
        )
        .groupBy("path", "depth")
        .agg(*(F.sum(name).alias(name) for name in aggregations))
    )
