"""Streaming metrics for file arrivals.

Notifications are counted per table and time bucket, and each micro-batch adds its counts to the
stored totals. Spark itself keeps no state, so no watermark is needed: a notification that arrives
days late simply updates its bucket.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.joins import prefilter_join_tables
from quayside.operators.registration import filter_put_events
from quayside.operators.routing import route_to_owner
from quayside.schemas import Table
from quayside.sources.state import StreamProgress, StateStore
from quayside.streaming.batches import StreamOptions, exactly_once, for_each_batch

HOUR = timedelta(hours=1)
QUIET_PERIOD = timedelta(minutes=10)


def arrival_counts_table(width: timedelta) -> Table:
    """Return the definition of the arrival counts table for the given time bucket width."""
    return Table(
        f"arrival_counts_{int(width.total_seconds())}s",
        {
            "slot_start": "timestamp_ntz",
            "table_id": "bigint",
            "notice_count": "bigint",
            "change_notices": "bigint",
            "marker_notices": "bigint",
            "first_received": "timestamp_ntz",
            "last_received": "timestamp_ntz",
        },
        key=("slot_start", "table_id"),
    )


def count_arrivals(events: DataFrame, tables: DataFrame, width: timedelta) -> DataFrame:
    """Count put notifications per time bucket and table. Unmatched keys have a null ``table_id``."""
    time_window = F.window("received_at", f"{int(width.total_seconds())} seconds")
    return (
        route_to_owner(filter_put_events(events), tables)
        .groupBy(time_window["start"].alias("slot_start"), "table_id")
        .agg(
            F.count("*").alias("notice_count"),
            F.count_if("is_cdc").alias("change_notices"),
            F.count_if("is_marker").alias("marker_notices"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


def count_continuously(
    events: DataFrame,
    tables: DataFrame,
    width: timedelta,
    state_root: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Keep ``arrival_counts_table(width)`` up to date, upserting only the buckets that change."""
    table = arrival_counts_table(width)
    count_columns = ("notice_count", "change_notices", "marker_notices")

    def process_batch(
        state: StateStore, batch: DataFrame, progress: StreamProgress
    ) -> None:
        batch_counts = count_arrivals(batch, tables, width)
        batch_counts, stored_counts = prefilter_join_tables(
            batch_counts, ["slot_start"], state.read(table)
        )
        combined = batch_counts.unionByName(stored_counts)
        totals = combined.groupBy(*table.key).agg(
            *(F.sum(name).alias(name) for name in count_columns),
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
        )
        state.commit(upsert={table: totals}, progress=progress)

    return for_each_batch(events, exactly_once(state_root, process_batch), options)


def sessionize_deliveries(
    counts: DataFrame, session_gap: timedelta = QUIET_PERIOD
) -> DataFrame:
    """Group each table's time buckets into delivery sessions more than ``session_gap`` apart.

    Buckets must be no wider than ``session_gap``, so that no bucket spans two sessions. The window
    processes one row per bucket, regardless of how many files a table receives.
    """
    table_window = Window.partitionBy("table_id").orderBy("slot_start")
    gap = F.col("first_received") - F.lag("last_received").over(table_window)
    return (
        counts.where(F.col("table_id").isNotNull())
        .withColumn("starts", gap > F.lit(session_gap))
        .withColumn("session", F.count_if("starts").over(table_window))
        .groupBy("table_id", "session")
        .agg(
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
            F.sum("notice_count").alias("notice_count"),
            (F.sum("marker_notices") > 0).alias("has_marker"),
        )
        .drop("session")
    )
