"""Plans that register loads in the ledger from arrival events and the bucket listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.keys import key_basename
from quayside.functions.times import timestamp_literal
from quayside.jobs import register
from quayside.operators import registration, routing
from quayside.operators.registration import RegistrationRules
from quayside.plans.export import EXPORT_TIME, Export
from quayside.schemas import EVENTS, LEDGER, LINES, LISTING, REGISTRY
from quayside.sources.landing import scan_objects
from quayside.sources.text_files import set_modification_times


def _register(export: Export, rules: RegistrationRules) -> DataFrame:
    outcomes = register.register_arrivals(
        export.state(), export[EVENTS], export[LISTING], EXPORT_TIME, rules
    )
    load_columns = ["table_id", "is_cdc", "s3_modified", "s3_size", "snapshot"]
    return outcomes.select("arrival_seq", "s3_key", "outcome", *load_columns)


def register_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Register files from arrival events as ready loads and return each event's outcome."""
    return _register(Export(spark, folder), RegistrationRules())


def register_by_loose_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Register loads by string prefix match across all tables, to match a ledger built that way."""
    return _register(
        Export(spark, folder), RegistrationRules(match="prefix", include_deleted=True)
    )


def preview_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run registration, returning the loads it would add and those already pending."""
    export = Export(spark, folder)
    return registration.preview_registration(
        export[EVENTS], export[LISTING], export[REGISTRY], export[LEDGER]
    )


def advance_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Update each table's snapshot from its last new marker file and return old and new values."""
    export = Export(spark, folder)
    tables = register.advance_registry_snapshots(
        export.state(), export[EVENTS], export[LISTING], EXPORT_TIME
    )
    snapshot_regressed = (F.col("snapshot") < F.col("old_snapshot")).alias("moved_back")
    return tables.select(
        "id", "new_markers", "old_snapshot", "snapshot", snapshot_regressed, "modified"
    )


def backfill_from_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Register object versions whose arrival events were lost, using only the bucket listing."""
    export = Export(spark, folder)
    new_loads = register.backfill(export.state(), export[LISTING], EXPORT_TIME)
    return new_loads.select(
        *LISTING.columns, "table_id", "is_cdc", "status", "snapshot"
    )


def route_by_loose_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Route every key by string prefix match and report differences from folder-based routing."""
    export = Export(spark, folder)
    return routing.compare_routing(export[LISTING], export[REGISTRY])


def list_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the landing files with their modification times and return the file listing."""
    export = Export(spark, folder)
    root = export.bucket()
    last_modified = F.substring(F.max("s3_modified").cast("string"), 1, 19).cast(
        "timestamp_ntz"
    )
    modification_times = (
        export[LISTING].groupBy("s3_key").agg(last_modified.alias("last_write"))
    )
    files = (
        export[LINES]
        .select("s3_key")
        .distinct()
        .join(modification_times, "s3_key", "left")
    )
    modified = F.coalesce("last_write", timestamp_literal(EXPORT_TIME))
    set_modification_times(files.withColumn("s3_modified", modified), root)
    return scan_objects(spark, root).select(
        "s3_key", key_basename("s3_key").alias("identifier"), "s3_size", "s3_modified"
    )
