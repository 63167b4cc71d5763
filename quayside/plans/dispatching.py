"""Plans that dispatch ready loads as job requests and apply run outcomes to the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.messages import ENTRY_FIELDS
from quayside.jobs import dispatch, statuses
from quayside.operators import manifest
from quayside.operators.manifest import MAX_BATCHES
from quayside.operators.packing import pack_batches
from quayside.plans.export import EXPORT_TIME, JOB_ENV, Export
from quayside.schemas import INGESTING, LEDGER, READY, REGISTRY, RUNS
from quayside.workspace import scratch_path


def plan_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run one dispatcher poll and return every due load, marked as dispatched or still pending."""
    due_loads = dispatch.poll(Export(spark, folder).state(), JOB_ENV, EXPORT_TIME)
    is_dispatched = F.col("batch_id") < MAX_BATCHES
    return due_loads.select(
        "load_id",
        *(field for field in ENTRY_FIELDS if field != "load_id"),
        F.when(is_dispatched, INGESTING).otherwise(READY).alias("status"),
        *(
            F.when(is_dispatched, F.col(name)).alias(name)
            for name in ("batch_id", "position")
        ),
    )


def drain_ready_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Dispatch the entire backlog and return each load's poll and batch assignment."""
    return dispatch.drain_backlog(Export(spark, folder).state(), JOB_ENV, EXPORT_TIME)


def batch_per_table(spark: SparkSession, folder: str) -> DataFrame:
    """Batch each table's backlog separately, preserving each load's registered snapshot."""
    export = Export(spark, folder)
    due_loads = manifest.build_due_manifest(
        export[LEDGER], export[REGISTRY], EXPORT_TIME, snapshot_from="load"
    )
    return manifest.batch_manifest(due_loads, by=["table_id"]).select(
        "load_id",
        "table_id",
        F.col("batch_id").alias("batch_no"),
        "running_bytes",
        "snapshot",
    )


def pack_backfill_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Bin-pack all loads into batches with a hard size limit, for an order-independent backfill."""
    return pack_batches(Export(spark, folder)[LEDGER])


def dispatch_by_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Write one request per table prefix listing all its ready keys, and return the key lists."""
    export = Export(spark, folder)
    requests_path = scratch_path(spark, "requests")
    return dispatch.write_requests_by_prefix(
        export[LEDGER], export[REGISTRY], requests_path
    )


def encode_job_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each backlog batch into the JSON envelope expected by the ingest job."""
    export = Export(spark, folder)
    due_loads = manifest.build_due_manifest(
        export[LEDGER], export[REGISTRY], EXPORT_TIME
    )
    return manifest.encode_manifest(manifest.batch_manifest(due_loads), JOB_ENV)


def decode_job_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Parse stored envelopes into one row per load, with source and output locations resolved."""
    entries = manifest.resolve_locations(
        manifest.decode_manifest(Export(spark, folder)[RUNS])
    )
    load_columns = ["load_id", "snapshot", "load_size", "load_is_cdc"]
    location_columns = [
        "database_name",
        "source_table",
        "input_path",
        "output_path",
        "identifier",
    ]
    return entries.select("run_id", "position", *load_columns, *location_columns)


def close_finished_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Merge run outcomes into the ledger and return each load's previous and current status."""
    state = Export(spark, folder).state(RUNS)
    old_statuses = statuses.close_runs(state, EXPORT_TIME).select(
        "id", "run_id", "old_status"
    )
    return old_statuses.join(
        state.read(LEDGER).select("id", "status", "created", "modified"), "id"
    )


def requeue_stuck_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Requeue failed and abandoned loads unless their retries are exhausted."""
    stuck_loads = statuses.requeue(Export(spark, folder).state(RUNS), EXPORT_TIME)
    return stuck_loads.select("id", "attempts", "old_status", "status", "modified")


def abandon_overdue_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Fail runs still active after two days and return the loads moved to an error status."""
    failed_loads = statuses.abandon_runs(Export(spark, folder).state(RUNS), EXPORT_TIME)
    return failed_loads.select(
        "id", "table_id", "s3_key", "status", "created", "modified"
    )
