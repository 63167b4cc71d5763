"""A persisted replica of a source table, kept up to date from its CDC files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators import changes as cdc
from quayside.operators.changes import DELETE, DELIVERY_ORDER, RecordSchema
from quayside.operators.joins import prefilter_join_tables
from quayside.schemas import PARTITION_COLUMNS, Table
from quayside.session import create_local_dataframe
from quayside.sources.catalog import CHANGE_COLUMNS
from quayside.sources.state import StreamProgress, StateStore


class Replica:
    """A table in ``state`` that holds the latest change for each record key.

    Deleted records are kept as tombstones, so a late, duplicate or replayed change never overwrites
    a newer one, and the result does not depend on arrival order.
    """

    def __init__(self, state: StateStore, name: str, layout: RecordSchema):
        self.state = state
        self.layout = layout
        self.table = Table(
            name,
            {
                **layout.columns,
                "seq_number": "bigint",
                **dict.fromkeys(DELIVERY_ORDER, "string"),
            },
            key=(layout.key,),
        )
        schema = {
            **CHANGE_COLUMNS,
            **layout.columns,
            **dict.fromkeys(PARTITION_COLUMNS, "string"),
        }
        self.quarantine = Table(
            f"{name}_quarantine",
            schema | {"fault": "string", "count": "bigint"},
            key=tuple(schema),
        )
        self._origin = Table(f"{name}_origin", {"snapshot": "string"})

    def catch_up(self, full_loads: DataFrame, raw_changes: DataFrame) -> None:
        """Merge the changes, first reinitializing if a newer full load has been published."""
        base_snapshot = self._started_from()
        if (
            base_snapshot is None
            or not full_loads.where(F.col("snapshot") > base_snapshot).isEmpty()
        ):
            self.start_from(full_loads)
        self.merge(raw_changes)

    def start_from(self, full_loads: DataFrame) -> None:
        """Overwrite the replica with the latest full load."""
        latest_snapshot = cdc.latest_snapshot(full_loads)
        baseline = cdc.records(
            full_loads.where(F.col("snapshot") == latest_snapshot), self.layout
        )
        nulls = {
            name: F.lit(None)
            for name in self.table.columns
            if name not in baseline.columns
        }
        origin = create_local_dataframe(
            self.state.spark, [[latest_snapshot]], self._origin.ddl
        )
        self.state.commit(
            replace={self.table: baseline.withColumns(nulls), self._origin: origin}
        )

    def merge(
        self, raw_changes: DataFrame, progress: StreamProgress | None = None
    ) -> None:
        """Upsert valid CDC rows and quarantine invalid ones.

        If the replica started from a full load, changes first delivered before it are skipped.
        """
        if self.state.has(self._origin):
            is_newer = F.col("snapshot") >= self._started_from()
            changes = cdc.deduplicate_changes(raw_changes, self.layout).where(is_newer)
        else:
            changes = cdc.filter_valid_changes(raw_changes, self.layout)
        self.state.commit(
            upsert={
                self.table: self._winners(changes),
                self.quarantine: self._faulty(raw_changes),
            },
            progress=progress,
        )

    def records(self) -> DataFrame:
        """Return all records, including tombstones, with ``last_seq`` and ``is_deleted``."""
        is_deleted = F.col("oper").eqNullSafe(DELETE)
        return self.state.read(self.table).select(
            self.layout.key,
            F.col("seq_number").alias("last_seq"),
            is_deleted.alias("is_deleted"),
            *(
                F.when(~is_deleted, F.col(name)).alias(name)
                for name in self.layout.values
            ),
        )

    def current(self) -> DataFrame:
        """Return the current records, excluding tombstones."""
        active = self.records().where(~F.col("is_deleted"))
        return active.select(self.layout.key, *self.layout.values, "last_seq")

    def _started_from(self) -> str | None:
        return (
            self.state.read(self._origin).first()[0]
            if self.state.has(self._origin)
            else None
        )

    def _faulty(self, raw_changes: DataFrame) -> DataFrame:
        validated = raw_changes.withColumn(
            "fault", cdc.change_rejection_reason(self.layout)
        )
        return (
            validated.where(F.col("fault").isNotNull())
            .groupBy(*validated.columns)
            .count()
        )

    def _rank(self) -> Column:
        """Build a sort key whose minimum is the earliest delivery of a record's latest change."""
        return F.struct(
            (-F.col("seq_number")).alias("age"), *DELIVERY_ORDER, *self.layout.values
        )

    def _winners(self, changes: DataFrame) -> DataFrame:
        """Return the latest change for each key, if it is new or supersedes the stored row."""
        key = self.layout.key
        incoming_rank = F.col("offered")
        stored_rank = F.col("stored")
        incoming = changes.groupBy(key).agg(F.min(self._rank()).alias("offered"))
        stored = self.state.read(self.table).where(F.col("seq_number").isNotNull())
        incoming, stored = prefilter_join_tables(incoming, [key], stored)
        return (
            incoming.join(stored.select(key, self._rank().alias("stored")), key, "left")
            .where(stored_rank.isNull() | (incoming_rank < stored_rank))
            .select(key, (-incoming_rank["age"]).alias("seq_number"), "offered.*")
        )
