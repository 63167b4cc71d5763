"""Maintenance of published tables: compaction, retention and type conversion."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import quote_identifier
from quayside.session import run_concurrently
from quayside.sources.partitions import partition_path
from quayside.sources.published import CatalogTable, PublishedTable
from quayside.storage import UniqueFolder


class RowCountMismatchError(RuntimeError):
    """Raised when a rewritten table's row count does not reconcile with its source."""


def compact(source: PublishedTable, path: str) -> PublishedTable:
    """Compact per-file partitions into a few large files per snapshot, written to ``path``.

    Rows are deduplicated, with their count in ``copies``. Files are sized by adaptive query
    execution and sorted by ``identifier``, so filtering by source file still allows data skipping.
    """
    columns = {**source.payload, "identifier": "string", "copies": "bigint"}
    compacted = replace(source, path=path, columns=columns, partition=("snapshot",))
    source_df = source.read()
    deduplicated_df = source_df.groupBy(*source_df.columns).agg(
        F.count("*").alias("copies")
    )
    compacted.write(
        deduplicated_df.hint("rebalance", "snapshot").sortWithinPartitions(
            "snapshot", "identifier"
        )
    )
    expected_count = source_df.count()
    actual_count = compacted.read().agg(F.sum("copies")).first()[0] or 0
    if expected_count != actual_count:
        raise RowCountMismatchError(
            f"{source.path} has {expected_count} rows, but {path} stands for {actual_count}"
        )
    return compacted


def swap_view(table: CatalogTable, database: str, view_name: str) -> CatalogTable:
    """Atomically point the reader-facing view at ``table``."""
    view = replace(table, name=quote_identifier(database, view_name))
    table.spark.sql(f"CREATE OR REPLACE VIEW {view.name} AS SELECT * FROM {table.name}")
    return view


def expire_snapshots(
    full_loads: CatalogTable, changes: CatalogTable, keep: int = 2
) -> int:
    """Expire all but the latest ``keep`` full loads and their changes.

    Returns the number of expired partitions. They are hidden from the library's readers, but their
    files remain until a storage lifecycle rule or ``delete_expired_folders`` deletes them.
    """
    if keep < 1:
        raise ValueError(f"keep must be at least 1, not {keep}")
    retained_snapshots = full_loads.folders.snapshots()[:keep]
    if len(retained_snapshots) < keep:
        return 0
    return sum(
        table.expire_before(retained_snapshots[-1]) for table in (changes, full_loads)
    )


def list_expired_folders(table: PublishedTable) -> list[str]:
    """Return the names of the table's folders that contain only expired rows."""
    return [
        partition_path({"snapshot": snapshot})
        for snapshot in table.snapshots(expired=True)
    ]


def delete_expired_folders(spark: SparkSession, table_folder: UniqueFolder) -> None:
    """Delete the expired folders of a table that this run wrote to its own dedicated folder."""
    expired_folders = set(
        list_expired_folders(PublishedTable(spark, table_folder.path, {}))
    )
    table_folder.remove(lambda name: name in expired_folders)


def write_clean_and_quarantine(
    df: DataFrame, clean: PublishedTable, quarantine: PublishedTable
) -> None:
    """Write rows with a non-null ``problem`` to ``quarantine`` and the rest to ``clean``."""
    has_problem = F.col("problem").isNotNull()
    writes = ((clean, ~has_problem), (quarantine, has_problem))
    run_concurrently(
        clean.spark,
        [partial(table.write, df.where(condition)) for table, condition in writes],
    )
