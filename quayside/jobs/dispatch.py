"""Dispatch pending loads to the ingest job."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.messages import JobEnv
from quayside.functions.times import timestamp_literal
from quayside.operators import manifest
from quayside.operators.batching import BYTE_LIMIT
from quayside.operators.joins import lookup_join
from quayside.operators.ledger import mark_ingesting
from quayside.operators.manifest import MAX_BATCHES, SETTLE_TIME, SnapshotFrom
from quayside.operators.runs import filter_active_runs
from quayside.schemas import LEDGER, REGISTRY, RUNNING, RUNS, Table
from quayside.sources.state import StreamProgress, StateStore
from quayside.sources.text_files import write_text_files
from quayside.workspace import checkpoint

DISPATCHES = Table(
    "dispatched_loads",
    dict.fromkeys(
        ("load_id", "table_id", "load_size", "poll_no", "batch_no", "run_id"), "bigint"
    ),
    key=("run_id", "load_id"),
)


@dataclass(frozen=True)
class DispatchPolicy:
    """Batching settings and dispatch limits for a poll. A limit of None means unlimited.

    ``max_open_runs`` includes active runs started by earlier polls.
    ``max_loads`` caps the loads per batch, since the envelope for many small files must fit in one
    task. If ``batches_per_poll`` is set, batches are recorded as consecutive polls of that size.
    """

    byte_limit: int = BYTE_LIMIT
    max_batches: int | None = MAX_BATCHES
    max_open_runs: int | None = None
    settle: timedelta = SETTLE_TIME
    snapshot_from: SnapshotFrom = "table"
    max_loads: int | None = None
    batches_per_poll: int | None = None

    def numbers(self) -> tuple[Column, Column]:
        """Return columns for a batch's zero-based poll number and its index within that poll."""
        batch_id = F.col("batch_id")
        per_poll = self.batches_per_poll
        return (
            (F.floor(batch_id / per_poll), batch_id % per_poll)
            if per_poll
            else (F.lit(0), batch_id)
        )


UNLIMITED_BATCHES_POLICY = DispatchPolicy(max_batches=None)


def _get_batch_limit(state: StateStore, policy: DispatchPolicy) -> int | None:
    if policy.max_open_runs is None:
        return policy.max_batches
    free_slots = max(
        policy.max_open_runs - filter_active_runs(state.read(RUNS)).count(), 0
    )
    return (
        free_slots
        if policy.max_batches is None
        else min(free_slots, policy.max_batches)
    )


def poll(
    state: StateStore,
    env: JobEnv,
    now: datetime,
    policy: DispatchPolicy = DispatchPolicy(),
    max_load_id: int | None = None,
    progress: StreamProgress | None = None,
) -> DataFrame:
    """Dispatch due loads up to the batch limit, and return all due loads.

    Each dispatched batch is saved as an active run with its envelope, in the same commit that marks
    its loads as ingesting, so an interruption cannot lose a batch or dispatch it twice. Loads with
    an ID above ``max_load_id`` are excluded.

    Deferred loads have a null ``batch_id`` and ``position``.
    """
    loads = manifest.filter_ready_loads(state.read(LEDGER))
    if max_load_id is not None:
        loads = loads.where(F.col("id") <= max_load_id)
    due_loads = manifest.build_due_manifest(
        loads, state.read(REGISTRY), now, policy.settle, policy.snapshot_from
    )
    batch_limit = _get_batch_limit(state, policy)
    dispatched_loads, deferred_loads = _take_first_batches(
        due_loads, policy, batch_limit
    )
    if not dispatched_loads.isEmpty():
        _start_runs(state, dispatched_loads, env, now, policy, progress)
    return dispatched_loads.unionByName(deferred_loads, allowMissingColumns=True)


def _take_first_batches(
    due_loads: DataFrame, policy: DispatchPolicy, batch_limit: int | None
) -> tuple[DataFrame, DataFrame]:
    """Split loads into the first ``batch_limit`` batches, with positions, and the remainder."""
    assign_batches = partial(
        manifest.batch_manifest,
        byte_limit=policy.byte_limit,
        max_loads=policy.max_loads,
    )
    if batch_limit is None:
        return checkpoint(assign_batches(due_loads)), due_loads.limit(0)
    in_queue_head = manifest.queue_head_filter(
        due_loads, batch_limit, policy.byte_limit
    )
    batched = checkpoint(assign_batches(due_loads.where(in_queue_head)))
    overflow = batched.where(F.col("batch_id") >= batch_limit).select(
        *due_loads.columns
    )
    return manifest.limit_batches(batched, batch_limit), overflow.union(
        due_loads.where(~in_queue_head)
    )


def _start_runs(
    state: StateStore,
    dispatched_loads: DataFrame,
    env: JobEnv,
    now: datetime,
    policy: DispatchPolicy,
    progress: StreamProgress | None,
) -> None:
    run_id = F.col("batch_id") + state.highest_stored(RUNS, "run_id") + 1
    poll_no, batch_no = policy.numbers()
    poll_no += state.highest_stored(DISPATCHES, "poll_no", default=-1) + 1
    runs = manifest.encode_manifest(dispatched_loads, env).withColumns(
        {
            "run_id": run_id,
            "started_at": timestamp_literal(now),
            "stopped_at": F.lit(None),
            "run_state": F.lit(RUNNING),
        }
    )
    dispatch_columns = {"poll_no": poll_no, "batch_no": batch_no, "run_id": run_id}
    ready_loads = manifest.filter_ready_loads(state.read(LEDGER))
    state.commit(
        insert={RUNS: runs, DISPATCHES: dispatched_loads.withColumns(dispatch_columns)},
        upsert={LEDGER: mark_ingesting(ready_loads, dispatched_loads, now)},
        progress=progress,
    )


def drain_backlog(
    state: StateStore,
    env: JobEnv,
    now: datetime,
    byte_limit: int = BYTE_LIMIT,
    batches_per_poll: int = MAX_BATCHES,
) -> DataFrame:
    """Dispatch all due loads as a series of limited polls, and return each load's poll and batch.

    Polls end on batch boundaries, so polling repeatedly would split the rest of the queue into
    the same batches. A single pass is therefore equivalent to the whole series.
    """
    policy = DispatchPolicy(
        byte_limit, max_batches=None, batches_per_poll=batches_per_poll
    )
    batched, (poll_no, batch_no) = poll(state, env, now, policy), policy.numbers()
    batch_sizes = batched.groupBy("batch_id").agg(
        F.sum("load_size").alias("batch_bytes")
    )
    return lookup_join(batched, batch_sizes, ["batch_id"]).select(
        "load_id",
        poll_no.alias("poll_no"),
        batch_no.alias("batch_no"),
        "position",
        "batch_bytes",
    )


def write_requests_by_prefix(
    ledger: DataFrame, tables: DataFrame, folder: str
) -> DataFrame:
    """Write one JSON request per table prefix into ``folder``, listing all its ready keys.

    Does not modify the ledger. Returns one row per listed key.
    """
    ready_loads = manifest.join_loads_to_tables(
        manifest.filter_ready_loads(ledger), tables
    )
    keys = checkpoint(manifest.list_keys_by_prefix(ready_loads))
    write_text_files(manifest.build_prefix_request_lines(keys), folder)
    return keys
