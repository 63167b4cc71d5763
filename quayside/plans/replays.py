"""Streaming jobs replayed over the export's history in chunks, restarting after each chunk."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside import storage
from quayside.functions.columns import coalesce_zero
from quayside.functions.keys import key_has_prefix
from quayside.functions.times import SNAPSHOT_FORMAT
from quayside.jobs.dispatch import DISPATCHES
from quayside.jobs.publish import TARGET_PARTITION_COLUMNS, Publisher
from quayside.jobs.register import ARRIVALS, MESSAGES
from quayside.jobs.replica import Replica
from quayside.jobs.settling import SETTLED_LOADS, PollSchedule
from quayside.operators.changes import DELETE
from quayside.operators.joins import lookup_join
from quayside.operators.registration import RegistrationRules
from quayside.plans.export import (
    EXPORT_TIME,
    JOB_ENV,
    SAMPLE_SCHEMA,
    SAMPLE_CHANGE_FEED,
    SAMPLE_CHANGES,
    SAMPLE_FEED,
    Export,
)
from quayside.schemas import (
    CATALOG,
    EVENTS,
    INGESTED,
    LEDGER,
    LINES,
    LISTING,
    PARTITION_COLUMNS,
    REGISTRY,
    VERSION_KEY,
)
from quayside.sources.state import StateStore
from quayside.sources.text_files import write_text_files
from quayside.streaming import announcements, arrivals, service
from quayside.streaming.replay import (
    DEFAULT_NUM_CHUNKS,
    ReplaySource,
    assign_hash_chunks,
    assign_range_chunks,
    replay,
)
from quayside.workspace import scratch_path


def _replay(export: Export, job, *sources: ReplaySource, **job_kwargs) -> StateStore:
    """Replay the sources through a streaming job and return the resulting state store."""
    state = export.state()
    start_query = partial(
        job, state_root=state.root, options=export.stream_options(), **job_kwargs
    )
    replay(start_query, *sources)
    return state.reopen()


def _build_event_recording(export: Export) -> ReplaySource:
    return ReplaySource.in_order(export[EVENTS], "arrival_seq")


def _register(export: Export, publisher: Publisher | None = None) -> StateStore:
    return _replay(
        export,
        service.register_continuously,
        _build_event_recording(export),
        listing=lambda _: export[LISTING],
        publisher=publisher,
    )


def stream_register_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Register files as their events arrive and return the loads added to the ledger."""
    state = _register(Export(spark, folder))
    new_loads = state.read(ARRIVALS).select(
        F.col("load_id").alias("id"), "arrival_seq", "is_marker"
    )
    output_columns = [
        "arrival_seq",
        "table_id",
        "is_cdc",
        "is_marker",
        "status",
        "snapshot",
    ]
    return (
        state.read(LEDGER)
        .join(new_loads, "id")
        .select(*LISTING.columns, *output_columns)
    )


def stream_arrivals_to_published(spark: SparkSession, folder: str) -> DataFrame:
    """Register and publish files as their events arrive, and return row counts per partition."""
    export = Export(spark, folder)
    publisher = Publisher(export.bucket(), export[CATALOG])
    _register(export, publisher)
    return publisher.row_counts()


def _compute_poll_times(
    export: Export, chunk_id: Column, polls: PollSchedule
) -> list[datetime]:
    """Return each event chunk's end time, extending the last until every load has settled."""
    chunk_ends = dict(
        export[EVENTS]
        .groupBy(chunk_id.alias("piece"))
        .agg(F.max("received_at"))
        .collect()
    )
    last_load_time = (
        export[LEDGER].agg(F.max(F.greatest("created", "s3_modified"))).first()[0]
    )
    end_time = (
        max([*chunk_ends.values(), last_load_time or EXPORT_TIME])
        + polls.settle
        + 2 * polls.interval
    )
    return [
        *accumulate(
            (chunk_ends.get(i, datetime.min) for i in range(DEFAULT_NUM_CHUNKS - 1)),
            max,
        ),
        end_time,
    ]


def stream_settled_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the service on event time, publishing each load after its file's settling period."""
    export = Export(spark, folder)
    polls = PollSchedule()
    state = export.state()
    options = export.stream_options()
    publisher = Publisher(export.bucket(), export[CATALOG])
    last_known_id = state.highest_stored(LEDGER, "id")
    chunk_id = assign_range_chunks(export[EVENTS], F.col("received_at"))
    poll_times = iter(_compute_poll_times(export, chunk_id, polls))

    def start_query(events: DataFrame) -> StreamingQuery:
        now = next(poll_times)
        rules = RegistrationRules(by_receipt=True)
        chunk_options = replace(options, clock=lambda: now)
        return service.register_continuously(
            events,
            state.root,
            lambda _: export[LISTING],
            chunk_options,
            rules,
            publisher,
            polls,
        )

    replay(start_query, ReplaySource(export[EVENTS], chunk_id))
    state.refresh()
    ledger = state.read(LEDGER).drop("snapshot")
    loads = state.read(SETTLED_LOADS).join(ledger, F.col("load_id") == F.col("id"))
    return lookup_join(
        loads, publisher.row_counts(), TARGET_PARTITION_COLUMNS, "left"
    ).select(
        F.when(F.col("id") <= last_known_id, F.col("id")).alias("load_id"),
        *VERSION_KEY,
        "table_id",
        "dispatched_at",
        "snapshot",
        "status",
        F.when(F.col("status") == INGESTED, coalesce_zero("row_count")).alias(
            "partition_rows"
        ),
    )


def drain_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the event queue, adding a ready load per routed message before acknowledging it."""
    export = Export(spark, folder)
    state = _replay(export, service.drain_messages, _build_event_recording(export))
    return state.read(MESSAGES).drop("receipt_handle")


def stream_dispatch_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Dispatch loads as they are added to the ledger and return each load's poll and batch."""
    export = Export(spark, folder)
    loads = ReplaySource.in_order(export[LEDGER], "id")
    state = _replay(export, service.dispatch_continuously, loads, env=JOB_ENV)
    return state.read(DISPATCHES).drop("run_id")


def stream_publish_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the sample table's CDC files as they arrive in chunks and summarize each file."""
    export = Export(spark, folder)
    feed = SAMPLE_CHANGE_FEED
    root = scratch_path(spark, "bucket")
    options = export.stream_options()
    storage.make_folder(spark, storage.join(root, feed.folder))
    publisher = Publisher(root, feed.catalog(spark), on_bad_line="skip_line")
    get_snapshot = partial(EXPORT_TIME.strftime, SNAPSHOT_FORMAT)

    lines = export[LINES].where(key_has_prefix("s3_key", feed.folder))
    for chunk_id in range(DEFAULT_NUM_CHUNKS):
        write_text_files(lines.where(assign_hash_chunks("s3_key") == chunk_id), root)
        service.publish_continuously(
            publisher, feed, get_snapshot, options
        ).awaitTermination()

    return (
        feed.published(spark, root)
        .read()
        .groupBy("identifier")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("oper") == DELETE).alias("delete_count"),
            F.min("seq").alias("min_seq"),
            F.max("seq").alias("max_seq"),
        )
    )


def stream_apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply out-of-order CDC files to a replica and return its records."""
    export = Export(spark, folder)
    name = SAMPLE_FEED.name
    changes = ReplaySource(
        export[SAMPLE_CHANGES], assign_hash_chunks(*PARTITION_COLUMNS)
    )
    state = _replay(
        export, service.replicate_continuously, changes, name=name, layout=SAMPLE_SCHEMA
    )
    return Replica(state, name, SAMPLE_SCHEMA).records()


def _replay_arrival_counts(export: Export, width: timedelta) -> DataFrame:
    state = _replay(
        export,
        arrivals.count_continuously,
        _build_event_recording(export),
        tables=export[REGISTRY],
        width=width,
    )
    return state.read(arrivals.arrival_counts_table(width))


def stream_hourly_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain hourly file arrival counts per table, updating them for late events."""
    counts = _replay_arrival_counts(Export(spark, folder), arrivals.HOUR)
    return counts.withColumnRenamed("slot_start", "hour_start").drop("first_received")


def stream_delivery_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each table's file arrivals into deliveries using a ten-minute inactivity gap."""
    return arrivals.sessionize_deliveries(
        _replay_arrival_counts(Export(spark, folder), arrivals.QUIET_PERIOD)
    )


def stream_unannounced_writes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bucket writes that have no matching event within 15 minutes."""
    export = Export(spark, folder)
    state = _replay(
        export,
        announcements.watch_announcements,
        ReplaySource.in_order(export[LISTING], "s3_modified"),
        ReplaySource.in_order(export[EVENTS], "received_at"),
    )
    announcements.flush_pending_writes(state)
    return state.read(announcements.ALERTS)
