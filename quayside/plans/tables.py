"""Plans for reading, validating and maintaining published tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.jobs import evolve, maintenance
from quayside.jobs.erasure import REWRITES, ErasureJob
from quayside.jobs.publish import Publisher
from quayside.operators import row_checks
from quayside.operators.evolution import resolve_layouts
from quayside.operators.file_checks import get_files_with_schemas, extract_file_headers
from quayside.plans.export import (
    SAMPLE_SCHEMA,
    SAMPLE_CHANGE_FEED,
    SAMPLE_CHANGES,
    SAMPLE_FEED,
    SAMPLE_ROWS,
    Export,
)
from quayside.schemas import CATALOG, LINES, PARTITION_COLUMNS, REGISTRY
from quayside.session import run_concurrently
from quayside.sources.published import PublishedTable
from quayside.sources.state import StateStore
from quayside.storage import UniqueFolder
from quayside.workspace import checkpoint, scratch_path, shared_folder

_PARTITION_ID_COLUMNS = ["is_cdc", *PARTITION_COLUMNS]


def _union_full_loads_and_changes(
    full_loads: DataFrame, changes: DataFrame
) -> DataFrame:
    return full_loads.select(F.lit(False).alias("is_cdc"), "*").unionByName(
        changes.withColumn("is_cdc", F.lit(True))
    )


def scan_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Register the published folders as a named table and read only its latest snapshot."""
    export = Export(spark, folder)
    table = export.published(SAMPLE_ROWS).expose(
        export.database(), SAMPLE_FEED.published_name
    )
    return table.read(table.latest_snapshot())


def published_file_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows and keys from each full-load and CDC file, per snapshot."""
    export = Export(spark, folder)
    return _union_full_loads_and_changes(
        row_checks.count_rows_per_partition(export[SAMPLE_ROWS], SAMPLE_SCHEMA.key),
        row_checks.count_rows_per_partition(export[SAMPLE_CHANGES], SAMPLE_SCHEMA.key),
    )


def duplicate_record_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys within a full load, distinguishing exact duplicates from conflicts."""
    return row_checks.duplicate_keys(Export(spark, folder)[SAMPLE_ROWS], SAMPLE_SCHEMA)


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Take a deterministic sample of 20 rows per CDC file to audit against the source."""
    return row_checks.sample_per_file(Export(spark, folder)[SAMPLE_CHANGES])


def type_published_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write full loads with parsed timestamps, quarantine invalid rows, and return both sets."""
    parsed = row_checks.with_parsed_timestamps(
        Export(spark, folder)[SAMPLE_ROWS],
        SAMPLE_SCHEMA.key,
        "inserted_dtm",
        "updated_dtm",
    )
    output_columns = [
        SAMPLE_SCHEMA.key,
        "sample_name",
        "inserted_at",
        "updated_at",
        *PARTITION_COLUMNS,
    ]
    typed_table, quarantine_table = (
        PublishedTable(spark, scratch_path(spark, name), dict(df.dtypes), ("snapshot",))
        for name, df in (
            ("typed", parsed.select(*output_columns)),
            ("quarantine", parsed),
        )
    )
    maintenance.write_clean_and_quarantine(parsed, typed_table, quarantine_table)
    combined = quarantine_table.read().unionByName(
        typed_table.read(), allowMissingColumns=True
    )
    return combined.select(*output_columns, "problem")


def compact_published_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate and compact the CDC table, then point its view at the compacted table."""
    export = Export(spark, folder)
    uncompacted = export.published(SAMPLE_CHANGES)
    compacted = maintenance.compact(uncompacted, scratch_path(spark, "compact"))
    database = export.database()
    name = SAMPLE_CHANGE_FEED.published_name
    view = maintenance.swap_view(
        compacted.expose(database, f"{name}__compact"), database, name
    )
    return view.read().select(*SAMPLE_CHANGES.columns, "copies")


def _restore_sample_tables(
    export: Export, paths: Iterable[str]
) -> list[PublishedTable]:
    table_paths = zip((SAMPLE_ROWS, SAMPLE_CHANGES), paths, strict=True)
    return run_concurrently(
        export.spark, [partial(export.published, *args) for args in table_paths]
    )


def _compare_partition_counts(
    export: Export, copies: Iterable[PublishedTable]
) -> DataFrame:
    """Count each exported partition's ``rows_before`` (export) and ``rows_after`` (copies)."""

    def count_by_partition(alias: str, *dfs: DataFrame) -> DataFrame:
        counts = (
            df.groupBy(*PARTITION_COLUMNS).agg(F.count("*").alias(alias)) for df in dfs
        )
        return _union_full_loads_and_changes(*counts)

    before = count_by_partition(
        "rows_before", export[SAMPLE_ROWS], export[SAMPLE_CHANGES]
    )
    after = count_by_partition("rows_after", *(copy.read() for copy in copies))
    return before.join(after, _PARTITION_ID_COLUMNS, "left").fillna(0)


def expire_old_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Retain each sample table's two latest snapshots and compare row counts per partition."""
    export = Export(spark, folder)
    locations = [UniqueFolder(spark, shared_folder(spark)) for _ in range(2)]
    copies = _restore_sample_tables(export, (location.path for location in locations))
    database = export.database()
    names = (feed.published_name for feed in (SAMPLE_FEED, SAMPLE_CHANGE_FEED))
    tables = [copy.expose(database, name) for copy, name in zip(copies, names)]
    maintenance.expire_snapshots(*tables)
    for location in locations:
        maintenance.delete_expired_folders(spark, location)
    expired = (F.col("rows_after") == 0).alias("expired")
    return _compare_partition_counts(export, copies).select(
        *_PARTITION_ID_COLUMNS, expired, "rows_before", "rows_after"
    )


def purge_deleted_records(spark: SparkSession, folder: str) -> DataFrame:
    """Purge deleted records from all snapshots of both sample tables and count remaining rows."""
    export = Export(spark, folder)
    copies = _restore_sample_tables(
        export, (scratch_path(spark, name) for name in ("rows", "changes"))
    )
    state = StateStore(spark, scratch_path(spark, "erasure"))
    ErasureJob(state, SAMPLE_SCHEMA, *copies).run()
    report = _compare_partition_counts(export, copies).join(
        state.read(REWRITES), _PARTITION_ID_COLUMNS, "left"
    )
    return report.select(
        *_PARTITION_ID_COLUMNS, "erased_ids", "rows_before", "rows_after"
    ).fillna(0)


def evolve_published_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Evolve the schema of each feed whose headers changed and read the feed as a single table.

    A feed's unchanged files are published first, using the old schema. Returns the new catalog
    entries, with the files in which each column changed and its completeness after evolution.
    """
    export = Export(spark, folder)
    state, root = export.state(), export.bucket()
    files = get_files_with_schemas(
        extract_file_headers(export[LINES]), export[REGISTRY], export[CATALOG]
    )
    layouts = checkpoint(resolve_layouts(files))
    changed_files = layouts.where(F.col("field_names").isNotNull())
    unchanged_files = layouts.where(F.col("field_names").isNull())
    old_schema_files = unchanged_files.join(
        changed_files.select("source_table").distinct(), "source_table", "left_semi"
    )
    Publisher(root, export[CATALOG], on_bad_line="skip_line").publish(old_schema_files)

    schema_changes = evolve.evolve_and_publish(state, root, changed_files)
    catalog = state.read(CATALOG)
    completeness = evolve.compute_column_completeness(
        root, catalog, changed_files.unionByName(old_schema_files)
    )
    join_keys = ["table_name", "column_name"]
    entries = catalog.drop("csv_options", "is_added")
    return (
        entries.join(schema_changes, join_keys)
        .join(completeness, join_keys, "left")
        .fillna(0)
    )
