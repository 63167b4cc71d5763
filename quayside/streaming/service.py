"""Run the service's jobs as streaming queries.

Their state is the ledger itself, which never expires, so late notifications and files are never
dropped. Inputs that change while a query runs are passed as callables and re-evaluated for each
micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.messages import JobEnv
from quayside.jobs.dispatch import UNLIMITED_BATCHES_POLICY, DispatchPolicy, poll
from quayside.jobs.ingest import ingest_arrivals
from quayside.jobs.notices import register_notices
from quayside.jobs.publish import Publisher
from quayside.jobs.register import Listing, enqueue_messages, register_arrivals
from quayside.jobs.replica import Replica
from quayside.jobs.settling import PollSchedule, ingest_settled
from quayside.operators.changes import RecordSchema
from quayside.operators.registration import RegistrationRules
from quayside.operators.validation import number_lines
from quayside.schemas import CATALOG
from quayside.sources.feeds import Feed
from quayside.sources.scans import with_line_ids, append_file_lines
from quayside.sources.state import StreamProgress, StateStore
from quayside.streaming.batches import (
    StreamOptions,
    exactly_once,
    for_each_batch,
    with_heartbeat,
)
from quayside.streaming.folders import PROCESSED_FILES, WatchedFolder


def _check_idempotent(publisher: Publisher) -> None:
    if publisher.mode != "replace":
        raise ValueError(
            "only a publisher in replace mode can repeat a micro-batch safely"
        )


def register_continuously(
    events: DataFrame | WatchedFolder,
    state_root: str,
    listing: Listing,
    options: StreamOptions,
    rules: RegistrationRules = RegistrationRules(),
    publisher: Publisher | None = None,
    polls: PollSchedule | None = None,
) -> StreamingQuery:
    """Register files as their notifications arrive from an event stream or a folder of JSON lines.

    With a ``publisher``, the files are also ingested. If ``polls`` is set, they are ingested on
    that schedule once they have settled, even if no further notifications arrive. Otherwise they
    are ingested immediately under their own snapshot. The publisher reloads the stored catalog,
    so tables can be added while the query runs.
    """
    if publisher:
        _check_idempotent(publisher)

    def register_from_events(
        state: StateStore, batch: DataFrame, progress: StreamProgress
    ) -> None:
        if not polls or not batch.isEmpty():
            register_arrivals(
                state, batch, listing(batch), options.clock(), rules, progress
            )

    def register_from_lines(
        state: StateStore, batch: DataFrame, progress: StreamProgress
    ) -> None:
        if skipped_files := events.sweep(state):
            lines = append_file_lines(batch, skipped_files, events.root)
            inserts = {PROCESSED_FILES: skipped_files}
        else:
            lines, inserts = with_line_ids(batch), {}
        if inserts or not batch.isEmpty():
            lines = number_lines(lines)
            register_notices(
                state, lines, listing, options.clock(), rules, progress, inserts
            )

    def process_batch(batch: DataFrame, progress: StreamProgress) -> None:
        exactly_once(state_root, register)(batch, progress)
        if publisher:
            state = StateStore(publisher.spark, state_root)
            ingest = partial(ingest_settled, polls=polls) if polls else ingest_arrivals
            ingest(
                state, replace(publisher, catalog=state.read(CATALOG)), options.clock()
            )

    if isinstance(events, WatchedFolder):
        stream, register = events.stream(), register_from_lines
    else:
        stream, register = (
            with_heartbeat(events) if polls else events
        ), register_from_events
    return for_each_batch(stream, process_batch, options)


def drain_messages(
    messages: DataFrame, state_root: str, options: StreamOptions
) -> StreamingQuery:
    """Consume a queue, storing a ready load and an acknowledgement for each message."""

    def process_batch(
        state: StateStore, batch: DataFrame, progress: StreamProgress
    ) -> None:
        enqueue_messages(state, batch, options.clock(), progress)

    return for_each_batch(messages, exactly_once(state_root, process_batch), options)


def dispatch_continuously(
    loads: DataFrame,
    state_root: str,
    env: JobEnv,
    options: StreamOptions,
    policy: DispatchPolicy = UNLIMITED_BATCHES_POLICY,
) -> StreamingQuery:
    """On every trigger, poll the ledger rows received so far, which arrive in ``id`` order.

    Load status is read from the stored ledger, so loads dispatched by another poll are skipped.
    Loads whose files have not settled yet are picked up by a later trigger.
    """

    def process_batch(
        state: StateStore, batch: DataFrame, progress: StreamProgress
    ) -> None:
        # Track the ID high-water mark as the progress of a separate stream.
        offset_key = f"{progress.stream} last id"
        if (last_id := batch.agg(F.max("id")).first()[0]) is not None:
            state.commit(
                progress=StreamProgress(
                    offset_key, max(last_id, state.position(offset_key, last_id))
                )
            )
        if (last_id := state.position(offset_key, default=None)) is not None:
            poll(state, env, options.clock(), policy, last_id, progress)

    return for_each_batch(
        with_heartbeat(loads), exactly_once(state_root, process_batch), options
    )


def publish_continuously(
    publisher: Publisher,
    feed: Feed,
    snapshot: Callable[[], str],
    options: StreamOptions,
) -> StreamingQuery:
    """Watch a feed's landing folder and publish each new file.

    Files overwritten in place are not reprocessed, so this is only suitable for CDC files.
    """
    _check_idempotent(publisher)
    folder = WatchedFolder(publisher.spark, publisher.root, feed.folder)

    def process_batch(lines: DataFrame, _: StreamProgress) -> None:
        current_snapshot = F.lit(snapshot())
        state = publisher.records()
        if not lines.isEmpty():
            publisher.publish(feed.files(lines, current_snapshot), lines)
        if skipped_files := folder.sweep(state):
            publisher.publish(feed.files(skipped_files, current_snapshot))
            state.transact(
                lambda store: store.commit(insert={PROCESSED_FILES: skipped_files})
            )

    return for_each_batch(folder.stream(), process_batch, options)


def replicate_continuously(
    changes: DataFrame,
    state_root: str,
    name: str,
    layout: RecordSchema,
    options: StreamOptions,
) -> StreamingQuery:
    """Keep a ``Replica`` up to date from CDC rows that may be out of order or duplicated."""

    def process_batch(
        state: StateStore, batch: DataFrame, progress: StreamProgress
    ) -> None:
        Replica(state, name, layout).merge(batch, progress)

    return for_each_batch(changes, exactly_once(state_root, process_batch), options)
