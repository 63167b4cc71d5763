"""Integrity and anomaly checks for the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import coalesce_zero
from quayside.functions.keys import INCOMING_PREFIX, key_basename, key_has_prefix
from quayside.functions.times import format_snapshot
from quayside.operators.joins import lookup_join
from quayside.operators.manifest import join_loads_to_tables, filter_ready_loads
from quayside.operators.ordered import exact_percentiles
from quayside.operators.routing import route_to_owner
from quayside.schemas import LOAD_STATUSES, READY, VERSION_KEY


def audit_ledger(ledger: DataFrame, tables: DataFrame) -> DataFrame:
    """Check constraints such as foreign keys and uniqueness; one row per load and ``finding``."""
    versions = ledger.groupBy(*VERSION_KEY).agg(
        F.min("id").alias("first_id"), F.count("*").alias("n")
    )
    duplicate_versions = versions.where(F.col("n") > 1)
    write_times = ledger.groupBy("s3_key").agg(
        F.min("s3_modified").alias("first_write"),
        F.max("s3_modified").alias("last_write"),
    )
    overwritten_keys = write_times.where(F.col("first_write") < F.col("last_write"))
    registered_tables = tables.select(
        F.col("id").alias("entered_table"), F.col("deleted").isNull().alias("is_live")
    )

    loads = ledger.select(
        "id", "status", *VERSION_KEY, F.col("table_id").alias("entered_table")
    )
    loads = lookup_join(
        lookup_join(loads, overwritten_keys, ["s3_key"], "left"),
        duplicate_versions,
        VERSION_KEY,
        "left",
    )
    loads = lookup_join(
        route_to_owner(loads, tables), registered_tables, ["entered_table"], "left"
    )
    is_live = F.col("is_live")
    status = F.col("status")
    checks = {
        "orphan": is_live.isNull(),
        "deleted_table": ~is_live,
        "wrong_table": is_live & ~F.col("entered_table").eqNullSafe(F.col("table_id")),
        "repeated_version": F.col("id") > F.col("first_id"),
        "unknown_status": ~status.isin(*LOAD_STATUSES),
        "overtaken": (status == READY) & (F.col("s3_modified") < F.col("last_write")),
    }
    finding = F.explode(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return loads.select(
        "id",
        finding.alias("finding"),
        F.col("entered_table").alias("table_id"),
        "s3_key",
    ).where(F.col("finding").isNotNull())


def identifier_collisions(ledger: DataFrame) -> DataFrame:
    """Find basenames shared by multiple S3 keys in a feed, which map to the same partition."""
    feed_cols = ["table_id", "is_cdc"]
    loads_per_key = ledger.groupBy(*feed_cols, "s3_key").agg(
        F.count("*").alias("loads"), F.count_if(F.col("status") == READY).alias("ready")
    )
    return (
        loads_per_key.groupBy(*feed_cols, key_basename("s3_key").alias("identifier"))
        .agg(
            F.count("*").alias("key_count"),
            F.sum("loads").alias("load_count"),
            F.sum("ready").alias("ready_loads"),
            F.min("s3_key").alias("first_key"),
            F.max("s3_key").alias("last_key"),
        )
        .where(F.col("key_count") > 1)
    )


def reconcile_with_listing(ledger: DataFrame, listing: DataFrame) -> DataFrame:
    """Find incoming object versions that differ between bucket and ledger, using one shuffle."""
    bucket_versions = listing.select(
        *VERSION_KEY, "s3_size", F.lit(True).alias("is_listed")
    )
    all_versions = bucket_versions.union(
        ledger.select(*VERSION_KEY, "s3_size", F.lit(False))
    )
    is_listed = F.col("is_listed")
    size = F.col("s3_size")
    finding = (
        F.when(F.col("load_count") == 0, "not_registered")
        .when(F.col("bucket_size").isNull(), "not_in_bucket")
        .when(F.col("bucket_size") != F.col("ledger_size"), "size_differs")
    )
    return (
        all_versions.where(key_has_prefix("s3_key", INCOMING_PREFIX))
        .groupBy(*VERSION_KEY)
        .agg(
            F.when(
                F.bool_or(is_listed), coalesce_zero(F.max(F.when(is_listed, size)))
            ).alias("bucket_size"),
            F.max(F.when(~is_listed, size)).alias("ledger_size"),
            F.count_if(~is_listed).alias("load_count"),
        )
        .select(
            *VERSION_KEY,
            finding.alias("finding"),
            "bucket_size",
            "ledger_size",
            "load_count",
        )
        .where(F.col("finding").isNotNull())
    )


def snapshot_drift(ledger: DataFrame, tables: DataFrame) -> DataFrame:
    """Count the ready loads whose table has moved to another snapshot since their registration."""
    snapshot_cols = {
        "load_snapshot": format_snapshot(F.col("snapshot")),
        "dispatch_snapshot": format_snapshot(F.col("table_snapshot")),
    }
    return (
        join_loads_to_tables(filter_ready_loads(ledger), tables)
        .withColumns(snapshot_cols)
        .where(F.col("load_snapshot") != F.col("dispatch_snapshot"))
        .groupBy("table_id", *snapshot_cols)
        .agg(
            F.count_if(~F.col("is_cdc")).alias("full_loads"),
            F.count_if("is_cdc").alias("change_loads"),
            F.sum("s3_size").alias("total_bytes"),
        )
    )


def size_outliers(
    ledger: DataFrame, factor: int = 10, min_loads: int = 10
) -> DataFrame:
    """Find loads that are more than ``factor`` times larger or smaller than their feed's median."""
    feed_cols = ["table_id", "is_cdc"]
    medians = exact_percentiles(ledger, feed_cols, "s3_size", median_size=50)
    size, median = (
        F.col(name).cast("decimal(19, 0)") for name in ("s3_size", "median_size")
    )
    direction = F.when(size > median * factor, "large").when(
        size * factor < median, "small"
    )
    return (
        lookup_join(ledger, medians.where(F.col("value_count") >= min_loads), feed_cols)
        .select(
            "id", *feed_cols, "s3_size", "median_size", direction.alias("direction")
        )
        .where(F.col("direction").isNotNull())
    )
