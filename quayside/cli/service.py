"""Commands for registering, dispatching and publishing incoming files."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from quayside.cli.invocation import CommandContext, print_value_counts
from quayside.cli.options import (
    ARRIVAL_OPTIONS,
    BATCH_OPTIONS,
    PUBLISH_OPTIONS,
    STREAMING_OPTIONS,
    CommandRegistry,
)
from quayside.functions.times import utc_now
from quayside.jobs import dispatch, ingest, register, statuses
from quayside.jobs.notices import register_notices
from quayside.operators import registration
from quayside.schemas import CATALOG, INGESTED, LEDGER, REGISTRY, RUNS
from quayside.sources.state import scan_table
from quayside.streaming import service
from quayside.streaming.batches import StreamOptions
from quayside.streaming.folders import WatchedFolder

COMMANDS = CommandRegistry()

_SETTLE_OPTIONS = ("now", "settle-seconds", "poll-seconds", "snapshot-from")
_WATCH_OPTIONS = ("notices", "interval", *STREAMING_OPTIONS, *_SETTLE_OPTIONS)


def _summarize_and_get_exit_code(df: DataFrame, status_col: str) -> int:
    """Print row counts by status and return 1 if anything was not ingested, otherwise 0."""
    return int(any(status != INGESTED for status in print_value_counts(df, status_col)))


@COMMANDS.add("init", "state", "registry", "catalog", "ledger", "runs")
def _init(ctx: CommandContext) -> None:
    """Create or replace the registry and catalog, and optionally attach an existing ledger."""
    args = ctx.args
    if existing_paths := {
        t: path for t, path in ((LEDGER, args.ledger), (RUNS, args.runs)) if path
    }:
        ctx.state.adopt(existing_paths)
    input_paths = ((REGISTRY, args.registry), (CATALOG, args.catalog))
    ctx.state.commit(
        replace={t: scan_table(ctx.spark, t, path) for t, path in input_paths if path}
    )


@COMMANDS.add(
    "register", "state", "now", *ARRIVAL_OPTIONS, "notices", "notice", "object-key"
)
def _register(ctx: CommandContext) -> None:
    """Register files from events, raw notifications or a single object key."""
    if lines := ctx.notice_lines():
        job = register_notices, lines, ctx.listing
    else:
        events = ctx.events()
        job = register.register_arrivals, events, ctx.listing(events)
    print_value_counts(ctx.state.transact(*job, ctx.now, ctx.rules), "outcome")


@COMMANDS.add("preview", "state", "output", *ARRIVAL_OPTIONS)
def _preview(ctx: CommandContext) -> None:
    """Show pending loads and those that register would add, without changing state."""
    events = ctx.events()
    state_dfs = map(ctx.state.read, (REGISTRY, LEDGER))
    ctx.deliver(
        registration.preview_registration(
            events, ctx.listing(events), *state_dfs, ctx.rules
        )
    )


@COMMANDS.add("backfill", "state", "now", "listing", "root", "advance-snapshots")
def _backfill(ctx: CommandContext) -> None:
    """Register files in the bucket listing that are missing from the ledger."""
    inputs = ctx.listing(), ctx.now, ctx.args.advance_snapshots
    print_value_counts(ctx.state.transact(register.backfill, *inputs), "status")


@COMMANDS.add("drain", "state", "now", "events", "run", *STREAMING_OPTIONS)
def _drain(ctx: CommandContext) -> None:
    """Process queued messages without checking the bucket. Dry run unless --run is set."""
    if ctx.args.run:
        options = StreamOptions(ctx.args.checkpoint, clock=lambda: ctx.now)
        service.drain_messages(
            ctx.event_stream(), ctx.args.state, options
        ).awaitTermination()
        messages = ctx.state.read(register.MESSAGES)
    else:
        messages = registration.route_messages(ctx.events(), ctx.state.read(REGISTRY))
    print_value_counts(messages, "outcome")


@COMMANDS.add(
    "dispatch",
    "state",
    "now",
    "listing",
    "root",
    "max-batches",
    "max-open-runs",
    *BATCH_OPTIONS,
)
def _dispatch(ctx: CommandContext) -> None:
    """Poll once: batch ready, settled loads into open runs and update the load statuses."""
    if ctx.state.has(register.MESSAGES):
        ctx.state.transact(register.measure_queued, ctx.objects, ctx.now)
    policy = ctx.policy(
        max_batches=ctx.args.max_batches, max_open_runs=ctx.args.max_open_runs
    )
    ctx.state.transact(dispatch.poll, ctx.env, ctx.now, policy)
    print_value_counts(ctx.state.read(LEDGER), "status")


@COMMANDS.add("request-by-prefix", "state", "requests")
def _request_by_prefix(ctx: CommandContext) -> None:
    """Write one JSON request per table prefix with all its ready keys."""
    state_dfs = map(ctx.state.read, (LEDGER, REGISTRY))
    print_value_counts(
        dispatch.write_requests_by_prefix(*state_dfs, ctx.args.requests), "s3_prefix"
    )


@COMMANDS.add("ingest", "state", "env", "input", *PUBLISH_OPTIONS)
def _ingest(ctx: CommandContext) -> int:
    """Publish the files in one job envelope. Exit with code 1 if any file fails."""
    publisher = ctx.publisher(ctx.state.read(CATALOG))
    return _summarize_and_get_exit_code(
        ingest.ingest_request(publisher, ctx.args.input), "outcome"
    )


@COMMANDS.add("finish", "state", "now", "bucket", "database", *PUBLISH_OPTIONS)
def _finish(ctx: CommandContext) -> int:
    """Ingest all open runs, including interrupted ones, and record their outcomes."""
    publisher = ctx.publisher(ctx.state.read(CATALOG))
    return _summarize_and_get_exit_code(
        ingest.finish_open_runs(ctx.state, publisher, ctx.now), "status"
    )


@COMMANDS.add("run", "state", "now", *ARRIVAL_OPTIONS, *BATCH_OPTIONS, *PUBLISH_OPTIONS)
def _run(ctx: CommandContext) -> int:
    """Register new files, then dispatch and ingest the entire backlog."""
    events = ctx.events()
    loads = ingest.run_service(
        ctx.state,
        ctx.publisher(ctx.state.read(CATALOG)),
        events,
        ctx.listing(events),
        ctx.env,
        ctx.now,
        ctx.rules,
        ctx.policy(max_batches=None),
    )
    return _summarize_and_get_exit_code(loads, "status")


@COMMANDS.add(
    "watch",
    "state",
    "bucket",
    "database",
    *ARRIVAL_OPTIONS,
    *_WATCH_OPTIONS,
    *PUBLISH_OPTIONS,
)
def _watch(ctx: CommandContext) -> None:
    """Watch a directory for events or notifications, register files and ingest once settled."""
    notifications_dir = ctx.args.notices
    poll_schedule = ctx.polls()
    service.register_continuously(
        (
            WatchedFolder(ctx.spark, notifications_dir)
            if notifications_dir
            else ctx.event_stream()
        ),
        ctx.args.state,
        ctx.listing,
        StreamOptions(
            ctx.args.checkpoint, ctx.args.interval, lambda: ctx.args.now or utc_now()
        ),
        replace(ctx.rules, by_receipt=poll_schedule is not None),
        ctx.publisher(ctx.state.read(CATALOG)),
        poll_schedule,
    ).awaitTermination()


@COMMANDS.add("tidy", "state", "now")
def _tidy(ctx: CommandContext) -> None:
    """Fail timed-out runs, record the outcomes of finished runs and requeue stuck loads."""
    statuses.reconcile_statuses(ctx.state, ctx.now)
    print_value_counts(ctx.state.read(LEDGER), "status")
