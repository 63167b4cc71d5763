"""Ingest each ready load at the first poll after its file has settled.

A load's poll time depends only on its own timestamps, and its snapshot on the marker notifications
received by then. Processing many polls in one batch therefore gives the same result as running
them one at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.times import (
    format_snapshot,
    ceil_to_interval,
    timestamp_literal,
)
from quayside.jobs.ingest import ingest_loads, store_statuses
from quayside.jobs.publish import TARGET_PARTITION_COLUMNS, Publisher
from quayside.jobs.register import ARRIVALS
from quayside.operators import manifest
from quayside.operators.joins import fits_broadcast, estimate_broadcast_size
from quayside.operators.ordered import nearest_non_null, running
from quayside.schemas import LEDGER, REGISTRY, Table
from quayside.sources.state import StateStore
from quayside.workspace import checkpoint, checkpoint_with_metrics

SETTLED_LOADS = Table(
    "settled_loads",
    {
        "load_id": "bigint",
        "dispatched_at": "timestamp_ntz",
        **dict.fromkeys(TARGET_PARTITION_COLUMNS, "string"),
    },
    key=("load_id",),
)

# Up to this many snapshot updates, a range join is cheaper than sorting loads and updates together.
_MAX_MOVES_FOR_JOIN = 1000


@dataclass(frozen=True)
class PollSchedule:
    """Polls run at multiples of ``interval`` and pick up files older than ``settle``."""

    interval: timedelta = timedelta(seconds=5)
    settle: timedelta = manifest.SETTLE_TIME

    def of_load(self) -> Column:
        """Return the first poll time at which a load exists and its file has settled."""
        settled_at = F.col("s3_modified") + F.lit(self.settle + timedelta.resolution)
        return ceil_to_interval(F.greatest("created", settled_at), self.interval)


def ingest_settled(
    state: StateStore,
    publisher: Publisher,
    now: datetime,
    polls: PollSchedule = PollSchedule(),
) -> None:
    """Process all polls up to ``now``. Loads that are not yet due stay ready."""
    ready = manifest.filter_ready_loads(state.read(LEDGER)).withColumn(
        "dispatched_at", polls.of_load()
    )
    due = ready.where(F.col("dispatched_at") <= timestamp_literal(now))
    entries = manifest.build_manifest(
        manifest.join_loads_to_tables(due, state.read(REGISTRY)), kept=["dispatched_at"]
    )
    entries, metrics = checkpoint_with_metrics(
        entries, first_poll=F.min("dispatched_at").cast("string")
    )
    if not metrics["rows"]:
        return
    is_after_first_poll = F.col("received_at") > F.lit(metrics["first_poll"]).cast(
        "timestamp_ntz"
    )
    markers = state.read(ARRIVALS).where(F.col("is_marker") & is_after_first_poll)
    loads = checkpoint(
        ingest_loads(publisher, _with_snapshots_at_dispatch(entries, markers))
    )
    state.transact(store_statuses, loads, now, {SETTLED_LOADS: loads})


def _with_snapshots_at_dispatch(entries: DataFrame, markers: DataFrame) -> DataFrame:
    """Set each entry's snapshot as of its poll: the one replaced by the next marker, if any."""
    updates = markers.select(
        "table_id",
        F.col("received_at").alias("dispatched_at"),
        "load_id",
        format_snapshot(F.col("old_snapshot")).alias("replaced"),
    )
    updates, metrics = checkpoint_with_metrics(
        updates, size=estimate_broadcast_size(updates)
    )
    use_join = metrics["rows"] <= _MAX_MOVES_FOR_JOIN and fits_broadcast(
        updates, metrics["size"]
    )
    resolved = (
        _resolve_snapshots_by_join(entries, updates)
        if use_join
        else _resolve_snapshots_by_sort(entries, updates)
    )
    return resolved.withColumn("snapshot", F.coalesce("in_force", "snapshot")).select(
        entries.columns
    )


def _resolve_snapshots_by_join(entries: DataFrame, updates: DataFrame) -> DataFrame:
    """Add the as-of snapshot ``in_force``, broadcasting ``updates`` to avoid shuffling entries."""
    window = Window.partitionBy("table_id").orderBy("dispatched_at", "load_id")
    intervals = updates.select(
        F.col("table_id").alias("moved_id"),
        F.lag("dispatched_at").over(window).alias("since"),
        F.col("dispatched_at").alias("until"),
        F.col("replaced").alias("in_force"),
    )
    poll_time = F.col("dispatched_at")
    is_in_interval = (F.coalesce("since", poll_time) <= poll_time) & (
        poll_time < F.col("until")
    )
    is_same_table = F.col("table_id") == F.col("moved_id")
    return entries.join(F.broadcast(intervals), is_same_table & is_in_interval, "left")


def _resolve_snapshots_by_sort(entries: DataFrame, updates: DataFrame) -> DataFrame:
    """Like ``_resolve_snapshots_by_join``, but scales to any number of snapshot updates."""
    timeline = entries.unionByName(updates, allowMissingColumns=True)
    # On equal timestamps, polls sort after arrivals.
    timeline = running(
        timeline.withColumn("is_poll", F.isnull("replaced")),
        by=["table_id"],
        order=["dispatched_at", "is_poll", "load_id"],
        in_force=nearest_non_null(F.col("replaced")).after(),
    )
    return timeline.where("is_poll")
