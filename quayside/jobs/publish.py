"""Publish CSV files from the landing folder as partitioned Parquet.

Files for all tables are scanned, validated and staged in a single pass. Validation results and
published rows both come from the staged copy, so a supplier overwriting a file mid-run cannot
cause unvalidated lines to be published. Each target is then written without shuffling its rows.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside import storage
from quayside.functions.keys import (
    PUBLISHED_TABLE_PREFIX,
    SOURCE_TABLE_PREFIX,
    is_plain_path,
    key_basename,
)
from quayside.jobs.staging import FILES_PER_BATCH, StagedLines, Workload, stage_files
from quayside.jobs.targets import AcceptedFiles, PublishTarget
from quayside.operators import validation
from quayside.operators.evolution import columns_in_file_order, with_compatible_layouts
from quayside.operators.joins import prepare_reference_table, lookup_join
from quayside.schemas import INGESTED, PARTITION_COLUMNS, Table
from quayside.session import run_concurrently, many_files
from quayside.sources.catalog import Columns, get_declared_schemas, merge_schemas
from quayside.sources.feeds import Feed
from quayside.sources.landing import inspect_files, scan_objects
from quayside.sources.partitions import has_valid_name_lengths, partition_row_counts
from quayside.sources.published import PublishedTable, WriteMode
from quayside.sources.scans import is_auxiliary_file
from quayside.sources.state import StateStore
from quayside.sources.typed_csv import scan_csv
from quayside.workspace import checkpoint, checkpoint_with_metrics, shared_folder

log = logging.getLogger(__name__)

FILE_COLUMNS = ("source_table", "target", "snapshot", "s3_key")
TARGET_PARTITION_COLUMNS = ("target", *PARTITION_COLUMNS)

NO_SCHEMA = "no_schema"
MISSING_FILE = "missing_file"
BAD_TARGET = "bad_target"
BAD_FILE = "bad_file"
PARTITION_REFUSED = "partition_refused"

# Records each file's columns and row count, so it is read consistently after a schema change.
PUBLISHED_FILES = Table(
    "published_files",
    {
        **dict.fromkeys((*FILE_COLUMNS, "identifier"), "string"),
        "field_names": "array<string>",
        "published_rows": "bigint",
    },
    key=("target", "snapshot", "s3_key"),
)
QUARANTINED_LINES = Table(
    "quarantined_lines",
    {
        "s3_key": "string",
        "line_no": "bigint",
        "line": "string",
        "source_table": "string",
        "reason": "string",
        "column_name": "string",
    },
    key=("s3_key", "line_no"),
)

type BadLinePolicy = Literal["skip_line", "refuse_file", "refuse_partition"]


@dataclass(frozen=True)
class Publisher:
    """Publishes files from the bucket at ``root``, using the schemas declared in ``catalog``.

    ``replace`` mode rebuilds each partition from all its files, including previously published
    ones, so reruns never duplicate or lose rows. ``append`` mode only adds rows. Invalid lines are
    always quarantined; ``on_bad_line`` controls whether their file or partition is also rejected.
    ``target_columns`` overrides the schema of targets whose types are wider than the declared ones.
    If ``database`` is set, each written target is registered there as a named table.
    """

    root: str
    catalog: DataFrame
    mode: WriteMode = "replace"
    on_bad_line: BadLinePolicy = "refuse_file"
    target_columns: Mapping[str, Columns] = field(default_factory=dict)
    database: str | None = None
    files_per_wave: int = FILES_PER_BATCH

    @property
    def spark(self) -> SparkSession:
        return self.catalog.sparkSession

    def records(self) -> StateStore:
        """Return the state store for ``PUBLISHED_FILES`` and ``QUARANTINED_LINES``."""
        return StateStore(self.spark, storage.join(self.root, "publishing"))

    def row_counts(self) -> DataFrame:
        """Count the rows in storage for each partition of every published target."""
        partitions = (
            self.records()
            .read(PUBLISHED_FILES)
            .select(*TARGET_PARTITION_COLUMNS)
            .distinct()
        )
        return partition_row_counts(partitions, self.root)

    def publish(self, files: DataFrame, lines: DataFrame | None = None) -> DataFrame:
        """Publish ``files``, which must have ``FILE_COLUMNS``, and report on each distinct file.

        The report adds ``identifier``, ``row_count`` and ``outcome``: ``ingested``, ``no_schema``,
        ``missing_file``, ``bad_file``, ``bad_target`` (the target is outside the bucket, or a
        folder name would be too long) or ``partition_refused`` (another file in the partition
        failed, and continuing would lose rows).

        If a file's fields are not in the declared order, list its columns in ``field_names``.
        Streaming callers that have already read the files pass their contents as ``lines``.
        """
        candidates, missing_files, metrics = self._look_up(
            self._with_partition_mates(files)
        )
        if not metrics["files"]:
            return _build_unread_report(candidates).union(
                _build_unread_report(missing_files)
            )
        spark = self.spark
        with (
            many_files(spark),
            storage.TemporaryFolder(spark, shared_folder(spark)) as temp_folder,
        ):
            num_batches = -(-metrics["files"] // self.files_per_wave)
            readable_files = candidates.where(F.col("outcome").isNull())
            workload = Workload(num_batches, metrics["bytes"], metrics["dialects"])
            staged = stage_files(
                readable_files, self.root, temp_folder, workload, lines
            )
            shape_counts = checkpoint(validation.count_shapes(staged.lines, "feed"))
            results, bad_line_count = self._judge(candidates, shape_counts)
            tasks = {PUBLISHED_FILES: partial(self._write_accepted, staged, results)}
            if bad_line_count:
                tasks[QUARANTINED_LINES] = partial(
                    _find_bad_lines, staged, shape_counts, readable_files
                )
            upserts = dict(
                zip(tasks, run_concurrently(spark, tasks.values()), strict=True)
            )
        self.records().transact(lambda store: store.commit(upsert=upserts))
        return _build_report(results).union(_build_unread_report(missing_files))

    def _with_partition_mates(self, files: DataFrame) -> DataFrame:
        """Return the requested files plus, in replace mode, those already in their partitions."""
        if "field_names" not in files.columns:
            files = files.withColumn("field_names", F.lit(None).cast("array<string>"))
        requested = files.select(*FILE_COLUMNS, "field_names").distinct()
        requested = requested.withColumns(
            {
                "identifier": key_basename("s3_key"),
                "published_rows": F.lit(0).cast("bigint"),
                "is_named": F.lit(True),
            }
        )
        store = self.records()
        if self.mode != "replace" or not store.has(PUBLISHED_FILES):
            return requested
        requested = checkpoint(requested)
        partition_files = lookup_join(
            store.read(PUBLISHED_FILES),
            requested.select(*TARGET_PARTITION_COLUMNS).distinct(),
            TARGET_PARTITION_COLUMNS,
        )
        sibling_files = partition_files.join(
            requested, list(PUBLISHED_FILES.key), "left_anti"
        )
        return requested.unionByName(sibling_files.withColumn("is_named", F.lit(False)))

    def _look_up(self, files: DataFrame) -> tuple[DataFrame, DataFrame, dict[str, Any]]:
        """Add each file's schema, or its outcome if unreadable, and compute readable-file metrics.

        Requested files that are missing or lack a schema affect no others and are returned separately.
        """
        outcome = (
            F.when(F.col("declared").isNull(), NO_SCHEMA)
            .when(F.col("s3_size").isNull(), MISSING_FILE)
            .when(F.col("is_damaged"), BAD_FILE)
            .when(~is_plain_path("target") | ~has_valid_name_lengths(), BAD_TARGET)
        )
        is_line_format = F.isnull("csv_options")
        header_option = F.lower(F.get_json_object("csv_options", "$.header"))
        schemas = prepare_reference_table(get_declared_schemas(self.catalog))
        has_added_columns = (is_line_format & (F.col("added_columns") > 0)).alias(
            "has_grown"
        )
        candidates = files.join(
            schemas.select("source_table", has_added_columns), "source_table", "left"
        )
        # Avoid passing arrays through Arrow: schemas are long, and null runs take quadratic time.
        candidates = candidates.withColumn("field_names", F.to_json("field_names"))
        candidates = inspect_files(candidates, self.root, F.col("has_grown")).drop(
            "has_grown"
        )
        candidates = candidates.join(schemas, "source_table", "left").withColumns(
            {
                "field_names": F.from_json("field_names", "array<string>"),
                "outcome": outcome,
                "declared": F.when(F.isnotnull("s3_size"), F.col("declared")),
                "dialect": F.when(is_line_format, "").otherwise(F.col("source_table")),
                "has_header": ~header_option.eqNullSafe("false"),
            }
        )
        shape_columns = validation.expected_shape(columns_in_file_order())
        is_missing = F.col("is_named") & F.isnull("declared")
        readable_size = F.when(F.col("outcome").isNull(), F.col("s3_size"))
        candidates, metrics = checkpoint_with_metrics(
            candidates.withColumns(shape_columns),
            absent=F.count_if(is_missing),
            files=F.count(readable_size),
            bytes=F.sum(readable_size),
            headers=F.count("header"),
            with_options=F.count("csv_options"),
        )
        candidates, missing_files = candidates.where(~is_missing), candidates.where(
            is_missing
        )
        if metrics["headers"]:
            candidates = checkpoint(
                with_compatible_layouts(candidates).withColumns(shape_columns)
            )
        elif metrics["absent"] > metrics["files"] > 0:
            candidates = checkpoint(candidates)
        dialects = candidates.where(~is_line_format).select(
            "dialect", "declared", "csv_options"
        )
        metrics["dialects"] = (
            dialects.distinct().collect() if metrics["with_options"] else []
        )
        return (
            candidates.drop("s3_size", "is_damaged", "header", "csv_options"),
            missing_files,
            metrics,
        )

    def _judge(
        self, candidates: DataFrame, shape_counts: DataFrame
    ) -> tuple[DataFrame, int]:
        """Assign an outcome to each file, and return the results with the invalid line count."""
        outcome = F.col("outcome")
        loses_rows = F.col("good_lines") < F.col("published_rows")
        is_bad_file = (F.col("bad_lines") > 0) & (
            F.lit(self.on_bad_line != "skip_line") | loses_rows
        )
        validation_outcome = F.when(F.col("header_id").isNull(), MISSING_FILE).when(
            is_bad_file, BAD_FILE
        )
        # Deduplicate, so a file mapped to one partition under several schemas is published once.
        file_window = Window.partitionBy(*PUBLISHED_FILES.key)
        dedup_window = file_window.orderBy(outcome != INGESTED, "source_table")
        blocks_partition = ~F.col("is_named") & (outcome != INGESTED)
        if self.on_bad_line == "refuse_partition":
            blocks_partition |= outcome == BAD_FILE

        results, metrics = checkpoint_with_metrics(
            validation.with_totals(candidates.drop("typed_names"), shape_counts)
            .withColumn(
                "outcome", F.coalesce(outcome, validation_outcome, F.lit(INGESTED))
            )
            .withColumn("is_first_reading", F.row_number().over(dedup_window) == 1),
            bad_lines=F.sum(
                F.when(outcome.isin(INGESTED, BAD_FILE), F.col("bad_lines"))
            ),
            refused_files=F.count_if(outcome == BAD_FILE),
            files_that_block_a_partition=F.count_if(blocks_partition),
        )
        if any(metrics.values()):
            log.warning("not everything in %s can be published: %s", self.root, metrics)
        if metrics["files_that_block_a_partition"]:
            blocked_partitions = (
                results.where(blocks_partition)
                .select(*TARGET_PARTITION_COLUMNS, F.lit(True).alias("blocked"))
                .distinct()
            )
            blocked_outcome = F.when(
                F.col("blocked") & (outcome == INGESTED), PARTITION_REFUSED
            )
            results = lookup_join(
                results, blocked_partitions, TARGET_PARTITION_COLUMNS, "left"
            )
            results = checkpoint(
                results.withColumn("outcome", F.coalesce(blocked_outcome, outcome))
            )
        return results, metrics["bad_lines"] or 0

    def _write_accepted(self, staged: StagedLines, results: DataFrame) -> DataFrame:
        """Run one write per target, and return the published files."""
        accepted = results.where(
            (F.col("outcome") == INGESTED) & F.col("is_first_reading")
        )
        files = AcceptedFiles(accepted, staged)
        writes = [
            partial(self._write_target, files, target) for target in files.targets()
        ]
        run_concurrently(self.spark, writes)
        field_names = F.coalesce("field_names", F.col("declared")["name"])
        return accepted.withColumns(
            {"field_names": field_names, "published_rows": F.col("good_lines")}
        )

    def _write_target(self, files: AcceptedFiles, target: PublishTarget) -> None:
        columns = self.target_columns.get(target.folder) or merge_schemas(
            target.schemas.values()
        )
        table = PublishedTable(
            self.spark, storage.join(self.root, target.folder), columns
        )
        if target.has_empty_file and self.mode == "replace" and table.exists():
            table.clear(files.partitions(target).where("rows = 0"))
        if target.rows:
            table.write(files.rows(target, table.payload), self.mode)
        if self.database:
            written_partitions = files.partitions(target).where("rows > 0")
            for source_table in target.schemas:
                table.expose(
                    self.database, published_name(source_table), written_partitions
                )


def published_name(source_table: str) -> str:
    """Return the published table name for a source table."""
    return PUBLISHED_TABLE_PREFIX + source_table.removeprefix(SOURCE_TABLE_PREFIX)


def _find_bad_lines(
    staged: StagedLines, shape_counts: DataFrame, files: DataFrame
) -> DataFrame:
    return checkpoint(
        validation.locate_invalid_lines(
            staged.lines.where("is_suspect"), shape_counts, files
        )
    )


def _build_report(results: DataFrame) -> DataFrame:
    row_count = F.when(F.col("outcome") == INGESTED, F.col("good_lines")).otherwise(0)
    return results.where("is_named").select(
        *FILE_COLUMNS, "identifier", "outcome", row_count.alias("row_count")
    )


def _build_unread_report(files: DataFrame) -> DataFrame:
    return _build_report(files.withColumn("good_lines", F.lit(0).cast("bigint")))


def publish_typed_feed(
    spark: SparkSession,
    root: str,
    feed: Feed,
    snapshot: str,
    keys: Sequence[str] | None = None,
    mode: WriteMode = "replace",
) -> PublishedTable:
    """Publish the given files of a feed, or its whole folder, in one pass without a shuffle.

    This is the fast path for trusted bulk loads. Nothing is staged or recorded, and a malformed
    record fails the whole call and leaves the table unchanged.
    """
    table = feed.published(spark, root)
    if keys is None:
        listing = scan_objects(spark, root, feed.folder).where(~is_auxiliary_file())
        keys = [row.s3_key for row in listing.collect()]
    if keys:
        with (
            many_files(spark),
            storage.TemporaryFolder(spark, shared_folder(spark)) as temp_folder,
        ):
            df = scan_csv(spark, root, keys, temp_folder, feed.columns, feed.options)
            table.write(df.withColumn("snapshot", F.lit(snapshot)), mode)
    return table
