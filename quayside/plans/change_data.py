"""Plans that rebuild and validate the sample table from its full loads and CDC files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.jobs.replica import Replica
from quayside.operators import change_checks, changes
from quayside.plans.export import (
    SAMPLE_SCHEMA,
    SAMPLE_CHANGES,
    SAMPLE_FEED,
    SAMPLE_ROWS,
    Export,
)
from quayside.schemas import Table


def merge_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize a replica from the latest full load, merge its changes, and return current rows."""
    export = Export(spark, folder)
    replica = Replica(export.state(), SAMPLE_FEED.name, SAMPLE_SCHEMA)
    replica.start_from(export[SAMPLE_ROWS])
    replica.merge(export[SAMPLE_CHANGES])
    return replica.current()


def state_as_of(
    spark: SparkSession, folder: str, as_of: datetime = datetime(2024, 2, 1, 12)
) -> DataFrame:
    """Reconstruct the table's state at the given point in time."""
    export = Export(spark, folder)
    return changes.state_as_of(
        export[SAMPLE_ROWS], export[SAMPLE_CHANGES], SAMPLE_SCHEMA, as_of
    )


def record_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write an SCD Type 2 history table with one row per record and validity period."""
    export = Export(spark, folder)
    history_df = changes.record_history(export[SAMPLE_CHANGES], SAMPLE_SCHEMA)
    state = export.state()
    history_table = Table(f"{SAMPLE_FEED.name}_history", dict(history_df.dtypes))
    state.commit(replace={history_table: history_df})
    return state.read(history_table)


def net_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Collapse each snapshot's changes to one net insert, update or delete per record."""
    return changes.net_changes(Export(spark, folder)[SAMPLE_CHANGES], SAMPLE_SCHEMA)


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the inserts, updates and deletes between consecutive full loads."""
    return changes.snapshot_diff(Export(spark, folder)[SAMPLE_ROWS], SAMPLE_SCHEMA)


def replay_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """List records where replaying changes onto a full load does not match the next full load."""
    export = Export(spark, folder)
    return changes.replay_differences(
        export[SAMPLE_ROWS], export[SAMPLE_CHANGES], SAMPLE_SCHEMA
    )


def change_sequence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in log sequence numbers, which indicate missing rows or files."""
    return change_checks.sequence_gaps(Export(spark, folder)[SAMPLE_CHANGES])


def out_of_order_change_files(spark: SparkSession, folder: str) -> DataFrame:
    """Count late and redelivered rows per CDC file, which make file-by-file merges unsafe."""
    return change_checks.file_order(Export(spark, folder)[SAMPLE_CHANGES])


def change_order_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find CDC operations that are invalid given the record's previous state."""
    export = Export(spark, folder)
    return change_checks.order_violations(
        export[SAMPLE_ROWS], export[SAMPLE_CHANGES], SAMPLE_SCHEMA
    )


def daily_change_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily insert, update and delete counts, and the table's cumulative growth."""
    return change_checks.daily_activity(
        Export(spark, folder)[SAMPLE_CHANGES], SAMPLE_SCHEMA
    )
