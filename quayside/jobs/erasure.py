"""Erase records deleted at the source from every snapshot of its published tables.

Overwriting a partition is not atomic, so retained rows are first staged in a draft table, and
each step is committed before the next begins. An interrupted job can be resumed by rerunning it.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import storage
from quayside.operators.changes import RecordSchema, find_deleted_keys
from quayside.operators.joins import lookup_join
from quayside.schemas import PARTITION_COLUMNS, Table
from quayside.sources.published import PublishedTable
from quayside.sources.state import StateStore
from quayside.workspace import checkpoint

REWRITES = Table(
    "erasure_rewrites",
    {
        "is_cdc": "boolean",
        **dict.fromkeys(PARTITION_COLUMNS, "string"),
        "erased_ids": "bigint",
        "kept_rows": "bigint",
        "is_done": "boolean",
    },
    key=("is_cdc", *PARTITION_COLUMNS),
)


@dataclass(frozen=True)
class ErasureJob:
    """Erases deleted records for one source table. ``state`` must be a dedicated store."""

    state: StateStore
    layout: RecordSchema
    full_loads: PublishedTable
    changes: PublishedTable

    @property
    def erased_keys(self) -> Table:
        """The state table that tracks erased keys. It stores no other record values."""
        key = self.layout.key
        return Table(
            "erased_keys", {key: self.layout.columns[key], "is_done": "boolean"}, (key,)
        )

    def run(self) -> None:
        """Rewrite only the partitions that contain deleted records."""
        for is_cdc in (False, True) if self.state.has(REWRITES) else ():
            self._apply_draft(is_cdc)
        deleted_keys = find_deleted_keys(
            self.full_loads.read(), self.changes.read(), self.layout
        )
        self._record(self.erased_keys, deleted_keys, is_done=False)
        pending_keys = self.state.read(self.erased_keys).where(~F.col("is_done"))
        for is_cdc in (False, True):
            self._write_draft(is_cdc, pending_keys)
            self._apply_draft(is_cdc)
        self._record(self.erased_keys, pending_keys, is_done=True)

    def _write_draft(self, is_cdc: bool, keys: DataFrame) -> None:
        (table, draft), key = self._table_and_draft(is_cdc), self.layout.key
        flagged_df = lookup_join(
            table.read(), keys.select(key, F.col(key).alias("_erased")), [key], "left"
        )
        partition_counts = flagged_df.groupBy(*PARTITION_COLUMNS).agg(
            F.count_distinct("_erased").alias("erased_ids"),
            F.count_if(F.isnull("_erased")).alias("kept_rows"),
        )
        affected_partitions = checkpoint(
            partition_counts.where(F.col("erased_ids") > 0)
        )
        draft.write(
            lookup_join(
                flagged_df.where(F.isnull("_erased")),
                affected_partitions,
                PARTITION_COLUMNS,
                "left_semi",
            )
        )
        self._record(
            REWRITES,
            affected_partitions.withColumn("is_cdc", F.lit(is_cdc)),
            is_done=False,
        )

    def _apply_draft(self, is_cdc: bool) -> None:
        table, draft = self._table_and_draft(is_cdc)
        pending_rewrites = self.state.read(REWRITES).where(
            (F.col("is_cdc") == is_cdc) & ~F.col("is_done")
        )
        draft_df = draft.read()
        if not pending_rewrites.isEmpty():
            table.write(draft_df)
            table.clear(pending_rewrites.where(F.col("kept_rows") == 0))
            self._record(REWRITES, pending_rewrites, is_done=True)
        # Clear the draft table, since a later erasure would miss any rows left in it.
        draft.clear(draft_df.select(*PARTITION_COLUMNS).distinct())

    def _table_and_draft(self, is_cdc: bool) -> tuple[PublishedTable, PublishedTable]:
        table, name = (
            (self.changes, "changes") if is_cdc else (self.full_loads, "full_loads")
        )
        return table, replace(table, path=storage.join(self.state.root, "drafts", name))

    def _record(self, table: Table, df: DataFrame, is_done: bool) -> None:
        self.state.commit(upsert={table: df.withColumn("is_done", F.lit(is_done))})
