"""Audits and reports for the ledger and run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import ledger_checks, ledger_reports, runs
from quayside.plans.export import SAMPLE_CHANGES, SAMPLE_FEED, SAMPLE_ROWS, Export
from quayside.schemas import LEDGER, LISTING, REGISTRY, RUNS


def audit_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate versions, unknown statuses, and orphaned, misrouted or out-of-order loads."""
    export = Export(spark, folder)
    return ledger_checks.audit_ledger(export[LEDGER], export[REGISTRY])


def identifier_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find distinct S3 keys of a table that share a basename and therefore a published partition."""
    return ledger_checks.identifier_collisions(Export(spark, folder)[LEDGER])


def reconcile_bucket_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Find unregistered object versions, loads with a missing object, and size mismatches."""
    export = Export(spark, folder)
    return ledger_checks.reconcile_with_listing(export[LEDGER], export[LISTING])


def snapshot_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find pending loads that would be published under a snapshot other than their registered one."""
    export = Export(spark, folder)
    return ledger_checks.snapshot_drift(export[LEDGER], export[REGISTRY])


def file_size_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Flag files 10x smaller or larger than their feed's median, such as truncated extracts."""
    return ledger_checks.size_outliers(Export(spark, folder)[LEDGER])


def backlog_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """Report each table's load counts by status, pending bytes and backlog age."""
    export = Export(spark, folder)
    return ledger_reports.backlog_by_table(export[LEDGER], export[REGISTRY])


def load_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Measure file registration and publishing latency per table and day."""
    export = Export(spark, folder)
    return ledger_reports.load_latency(export[LEDGER], export[RUNS])


def snapshot_generations(spark: SparkSession, folder: str) -> DataFrame:
    """List each table's snapshots with their file counts, total bytes and completion status."""
    return ledger_reports.snapshot_generations(Export(spark, folder)[LEDGER])


def double_dispatched_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Find loads dispatched to more than one successful or active run."""
    return runs.double_dispatched_loads(Export(spark, folder)[RUNS])


def reconcile_runs_published(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the sample table's partitions with those expected from successful runs."""
    export = Export(spark, folder)
    return runs.reconcile_published(
        export[RUNS], SAMPLE_FEED.s3_prefix, export[SAMPLE_ROWS], export[SAMPLE_CHANGES]
    )


def run_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    """Count the runs active when each run started and check the concurrency limit of ten."""
    return runs.run_concurrency(Export(spark, folder)[RUNS])


def rerun_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group runs that share partitions so that each group can be replayed independently."""
    return runs.rerun_groups(Export(spark, folder)[RUNS])
