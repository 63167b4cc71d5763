"""Individual registration and dispatch steps, for debugging how a file was routed.

None of these steps persists any data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import manifest, registration, routing
from quayside.plans.export import EXPORT_TIME, Export
from quayside.schemas import EVENTS, LEDGER, LISTING, REGISTRY


def filter_put_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the put events for the incoming folder, each with its object key."""
    return registration.filter_put_events(Export(spark, folder)[EVENTS])


def attach_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Add each put event's object version as of receipt, or null if the object was missing."""
    export = Export(spark, folder)
    versions = registration.deduplicate_versions(export[LISTING])
    return registration.attach_metadata(filter_put_events(spark, folder), versions)


def route_by_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Route each put event to its owning table and flag CDC files and markers."""
    tables = Export(spark, folder)[REGISTRY]
    routed = routing.route_to_owner(filter_put_events(spark, folder), tables)
    return routed.select("arrival_seq", "s3_key", "table_id", "is_cdc", "is_marker")


def unrouted_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the object versions in the incoming folder that match no active table."""
    export = Export(spark, folder)
    unrouted = routing.find_unrouted_objects(export[LISTING], export[REGISTRY])
    return registration.deduplicate_versions(unrouted)


def order_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Return each due load's dispatch queue position, bytes queued ahead of it and destination."""
    export = Export(spark, folder)
    due_loads = manifest.build_due_manifest(
        export[LEDGER], export[REGISTRY], EXPORT_TIME
    )
    destination_columns = ["source_table", "target", "snapshot", "identifier"]
    return manifest.resolve_targets(manifest.order_loads(due_loads)).select(
        "load_id", "queue_position", "bytes_ahead", "load_s3_key", *destination_columns
    )
