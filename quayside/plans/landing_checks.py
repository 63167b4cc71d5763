"""Pre-ingestion data quality checks for the landing bucket and its files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.jobs.publish import QUARANTINED_LINES
from quayside.operators import bucket_reports, file_checks
from quayside.plans.export import EXPORT_TIME, Export
from quayside.schemas import CATALOG, LINES, LISTING, REGISTRY


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine each line that fails schema validation, along with the failure reason."""
    export = Export(spark, folder)
    state = export.state()
    invalid_lines = file_checks.bad_lines(
        export[LINES], export[REGISTRY], export[CATALOG]
    )
    state.commit(replace={QUARANTINED_LINES: invalid_lines})
    return state.read(QUARANTINED_LINES)


def header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect drift between headers and declared schemas that could misalign positional reads."""
    export = Export(spark, folder)
    return file_checks.header_drift(export[LINES], export[REGISTRY], export[CATALOG])


def profile_incoming_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every declared column of every feed: nulls, distinct values, ranges and lengths."""
    export = Export(spark, folder)
    return file_checks.profile_columns(export[LINES], export[REGISTRY], export[CATALOG])


def infer_undeclared_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Infer candidate schemas for folders whose files have no declared schema."""
    export = Export(spark, folder)
    return file_checks.infer_schemas(export[LINES], export[REGISTRY], export[CATALOG])


def resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find files redelivered under a different key, which the ledger would not deduplicate."""
    return file_checks.resent_files(Export(spark, folder)[LINES])


def unrouted_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Report folders containing files that do not route to any active table."""
    export = Export(spark, folder)
    return bucket_reports.unrouted_folders(export[LISTING], export[REGISTRY])


def feed_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of more than a day in each active table's file arrivals."""
    export = Export(spark, folder)
    return bucket_reports.feed_silences(export[LISTING], export[REGISTRY], EXPORT_TIME)


def folder_size_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate file counts, small-file counts, and current and overwritten bytes per folder."""
    return bucket_reports.folder_sizes(Export(spark, folder)[LISTING])
