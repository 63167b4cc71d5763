"""Keyed Parquet tables with atomic multi-table commits.

Parquet cannot be updated in place, so a commit writes only its new and changed rows to new
folders, then creates a small versioned manifest that lists the folders of every table.
Readers use the latest manifest, so writes from a job that stops before committing stay invisible.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping
from contextlib import suppress
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside import storage
from quayside.schemas import Table
from quayside.session import run_concurrently, create_local_dataframe

# Recent folders are compacted when a table has more than this many.
MAX_FOLDERS = 32
# Full compaction runs only when upsert bytes exceed both this threshold and the rest of the table.
MIN_COMPACTION_BYTES = 64 * 2**20
MAX_COMMIT_CONFLICTS = 20

type Changes = Mapping[Table, DataFrame]


def scan_table(spark: SparkSession, table: Table, *paths: str) -> DataFrame:
    """Read Parquet files or folders with a table's declared schema."""
    if not paths:
        return create_local_dataframe(spark, [], table.ddl)
    return spark.read.schema(table.ddl).parquet(*map(storage.literal_path, paths))


class StreamProgress(NamedTuple):
    """A stream's micro-batch ID, committed with its changes so that replays can be skipped."""

    stream: str
    batch_id: int


class ConcurrentCommitError(RuntimeError):
    """Another writer committed first, so the transaction must be retried on the latest state."""


class StateStore:
    """A snapshot of the tables under ``root``, plus any commits made through this instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._last_inserts: dict[str, str] = {}
        self.refresh()

    def refresh(self) -> None:
        """Load the latest manifest to pick up commits from other jobs."""
        self.version = self._latest_version()
        manifest = {"tables": {}, "streams": {}}
        if self.version:
            manifest = json.loads(
                storage.read_text(self.spark, self._commit_path(self.version))
            )
        self._tables: dict[str, dict[str, list[str]]] = manifest["tables"]
        self._streams: dict[str, int] = manifest["streams"]
        self._highest: dict[str, tuple[int | None, list[str]]] = manifest.get(
            "highest", {}
        )

    def transact[T](self, transaction: Callable[..., T], *args) -> T:
        """Run ``transaction(self, *args)`` on the latest state, retrying on commit conflicts.

        The transaction should read and then commit once. Retries let concurrent jobs share a store.
        """
        for _ in range(MAX_COMMIT_CONFLICTS):
            self.refresh()
            with suppress(ConcurrentCommitError):
                return transaction(self, *args)
        raise ConcurrentCommitError(
            f"other jobs committed first to {self.root} too many times"
        )

    def reopen(self) -> StateStore:
        """Return a new instance of this store at the latest committed version."""
        return StateStore(self.spark, self.root)

    def adopt(self, locations: Mapping[Table, str]) -> StateStore:
        """Register existing Parquet data as new tables. The data is never copied or modified."""
        if existing_tables := [table.name for table in locations if self.has(table)]:
            raise ValueError(f"already stored: {', '.join(existing_tables)}")
        new_tables = {
            table.name: {
                "insert": [storage.qualify_path(self.spark, path)],
                "upsert": [],
            }
            for table, path in locations.items()
        }
        self._save(self._tables | new_tables, self._streams)
        return self

    def has(self, table: Table) -> bool:
        return table.name in self._tables

    def has_applied(self, progress: StreamProgress) -> bool:
        return progress.batch_id <= self.position(progress.stream)

    def position(self, stream: str, default: int | None = -1) -> int | None:
        """Return the ``batch_id`` of the last ``StreamProgress`` committed for a stream."""
        return self._streams.get(stream, default)

    def read(self, table: Table, key_filter: Column | None = None) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if nothing is stored yet.

        ``key_filter`` must reference only key columns. Unlike a filter on the result, it is pushed
        down to the scans on both sides of the merge, so other rows are neither read nor shuffled.
        """

        def apply_key_filter(rows: DataFrame) -> DataFrame:
            return rows if key_filter is None else rows.where(key_filter)

        folders = self._folders(table)
        rows = apply_key_filter(scan_table(self.spark, table, *folders["insert"]))
        if not folders["upsert"]:
            return rows
        upserts_df = apply_key_filter(self._latest_upserts(table, folders["upsert"]))
        join_condition = [rows[name].eqNullSafe(upserts_df[name]) for name in table.key]
        return rows.join(upserts_df, join_condition, "left_anti").unionByName(
            upserts_df
        )

    def ever_stored(self, table: Table, *columns: str) -> DataFrame:
        """Read ``columns`` from all rows, including superseded ones, in one scan without a merge.

        For immutable columns, this returns the current values, possibly with duplicates.
        """
        folders = self._folders(table)
        rows = scan_table(self.spark, table, *folders["insert"], *folders["upsert"])
        return rows.select(*columns)

    def last_inserted(self, table: Table) -> DataFrame:
        """Return the rows from this instance's most recent ``insert`` into the table."""
        return scan_table(self.spark, table, self._last_inserts[table.name])

    def highest_stored(self, table: Table, column: str, default: int = 0) -> int:
        """Return a column's maximum, including superseded rows, as the high-water mark for new IDs.

        The result is persisted with the next commit, so later calls scan only newly added folders.
        """
        folders = self._folders(table)
        cache_key = f"{table.name}.{column}"
        paths = folders["insert"] + folders["upsert"]
        max_value, scanned_paths = self._highest.get(cache_key, (None, []))
        if new_paths := [path for path in paths if path not in scanned_paths]:
            value_col = F.col(column)
            exceeds_max = (
                value_col.isNotNull() if max_value is None else value_col > max_value
            )
            candidates_df = (
                scan_table(self.spark, table, *new_paths)
                .select(value_col)
                .where(exceeds_max)
            )
            (max_value,) = candidates_df.orderBy(value_col.desc()).first() or (
                max_value,
            )
        self._highest[cache_key] = (max_value, paths)
        return default if max_value is None else max_value

    def commit(
        self,
        *,
        insert: Changes | None = None,
        upsert: Changes | None = None,
        replace: Changes | None = None,
        progress: StreamProgress | None = None,
    ) -> None:
        """Commit the given changes atomically.

        ``insert`` adds rows whose keys are new. ``upsert`` adds or overwrites one row per key.
        ``replace`` overwrites the whole table.
        """
        writes = [
            (
                operation,
                table,
                rows,
                storage.join(self.root, table.name, uuid.uuid4().hex),
            )
            for operation, changes in (
                ("replace", replace),
                ("insert", insert),
                ("upsert", upsert),
            )
            for table, rows in (changes or {}).items()
        ]
        run_concurrently(
            self.spark, [partial(_write_table, *write[1:]) for write in writes]
        )

        modified_tables = {table: self._folders(table) for _, table, _, _ in writes}
        for operation, table, _, path in writes:
            folder = storage.qualify_path(self.spark, path)
            if operation == "replace":
                modified_tables[table] = {"insert": [folder], "upsert": []}
            else:
                modified_tables[table][operation].append(folder)
        self._save(
            self._tables
            | {table.name: folders for table, folders in modified_tables.items()},
            self._streams | dict([progress] if progress else []),
        )
        self._last_inserts |= {
            t.name: path for operation, t, _, path in writes if operation == "insert"
        }
        for table, folders in modified_tables.items():
            if len(folders["insert"]) + len(folders["upsert"]) > MAX_FOLDERS:
                # The changes are already committed. On conflict, a later commit retries compaction.
                with suppress(ConcurrentCommitError):
                    self._fold_recent(table)

    def compact(self, table: Table) -> None:
        """Rewrite the table into a single folder so that reads do not need a merge."""
        self.commit(replace={table: self.read(table)})

    def _fold_recent(self, table: Table) -> None:
        """Compact the newest insert or upsert folders, whichever type has more folders.

        Compaction is size-tiered: it stops at a folder much larger than those already selected.
        A row is therefore rewritten only when its folder roughly doubles in size, and the first
        folder is left alone. If upserts dominate the table, a full compaction runs instead.
        """
        folders = self._folders(table)
        sizes = {
            path: storage.size(self.spark, path)
            for paths in folders.values()
            for path in paths
        }
        upsert_bytes = sum(sizes[path] for path in folders["upsert"])
        if upsert_bytes > max(sum(sizes.values()) / 2, MIN_COMPACTION_BYTES):
            self.compact(table)
            return
        operation = max(folders, key=lambda operation: len(folders[operation]))
        older = folders[operation][:-2]
        recent = folders[operation][-2:]
        while len(older) > 1 and sizes[older[-1]] <= 2 * sum(map(sizes.get, recent)):
            recent.insert(0, older.pop())
        if operation == "upsert":
            rows = self._latest_upserts(table, recent)
        else:
            rows = scan_table(self.spark, table, *recent)
        path = storage.qualify_path(
            self.spark, storage.join(self.root, table.name, uuid.uuid4().hex)
        )
        _write_table(table, rows.hint("rebalance"), path)
        self._save(
            self._tables | {table.name: folders | {operation: [*older, path]}},
            self._streams,
        )

    def _folders(self, table: Table) -> dict[str, list[str]]:
        table_entry = self._tables.get(table.name, {})
        return {
            operation: list(table_entry.get(operation, []))
            for operation in ("insert", "upsert")
        }

    def _latest_upserts(self, table: Table, folders: list[str]) -> DataFrame:
        if len(folders) == 1:
            return scan_table(self.spark, table, *folders)
        commit_dfs = [
            scan_table(self.spark, table, folder).withColumn("_commit", F.lit(index))
            for index, folder in enumerate(folders)
        ]
        newest_first = Window.partitionBy(*table.key).orderBy(F.desc("_commit"))
        return (
            reduce(DataFrame.unionByName, commit_dfs)
            .withColumn("_age", F.row_number().over(newest_first))
            .where(F.col("_age") == 1)
            .drop("_commit", "_age")
        )

    def _commit_path(self, version: int) -> str:
        return storage.join(self.root, "commits", f"{version:012d}.json")

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are consecutive, so there is no need to list every commit.
        """

        def is_missing(version: int) -> bool:
            return not storage.exists(self.spark, self._commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _save(self, tables: dict, streams: dict) -> None:
        manifest_json = json.dumps(
            {"tables": tables, "streams": streams, "highest": self._highest}
        )
        try:
            storage.create_text(
                self.spark, self._commit_path(self.version + 1), manifest_json
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.root} moved past version {self.version}"
            ) from error
        self.version, self._tables, self._streams = self.version + 1, tables, streams


def _write_table(table: Table, rows: DataFrame, path: str) -> None:
    cast_exprs = (
        f"CAST(`{name}` AS {dtype}) AS `{name}`"
        for name, dtype in table.columns.items()
    )
    rows.selectExpr(*cast_exprs).write.options(**storage.NO_SUCCESS_FILE).parquet(path)
