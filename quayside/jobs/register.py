"""Register incoming files in the ledger."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quayside.operators import registration
from quayside.operators.ledger import as_ready_loads, set_audit_timestamps
from quayside.operators.manifest import filter_ready_loads
from quayside.operators.ordered import running_count, running
from quayside.operators.registration import ERRORS, QUEUED, RegistrationRules
from quayside.schemas import LEDGER, REGISTRY, VERSION_KEY, Table
from quayside.sources.state import Changes, StreamProgress, StateStore
from quayside.workspace import checkpoint

log = logging.getLogger(__name__)

# Returns an object listing that covers at least the keys referenced by the given events.
type Listing = Callable[[DataFrame], DataFrame]

ARRIVALS = Table(
    "arrival_outcomes",
    {
        "arrival_seq": "bigint",
        "received_at": "timestamp_ntz",
        "s3_key": "string",
        "outcome": "string",
        "is_error": "boolean",
        "load_id": "bigint",
        "table_id": "bigint",
        "is_cdc": "boolean",
        "is_marker": "boolean",
        "s3_modified": "timestamp_ntz",
        "s3_size": "bigint",
        "snapshot": "timestamp_ntz",
        "old_snapshot": "timestamp_ntz",
        "unread_body": "string",
    },
)
MESSAGES = Table(
    "queue_messages",
    {
        "arrival_seq": "bigint",
        "s3_key": "string",
        "outcome": "string",
        "table_id": "bigint",
        "acknowledged": "boolean",
        "receipt_handle": "string",
    },
    key=("arrival_seq",),
)


def _read_registered_versions(state: StateStore) -> DataFrame:
    """Read ledger versions without merging status updates, since a load's version is immutable."""
    return state.ever_stored(LEDGER, *VERSION_KEY)


def register_arrivals(
    state: StateStore,
    events: DataFrame,
    listing: DataFrame,
    now: datetime,
    rules: RegistrationRules = RegistrationRules(),
    progress: StreamProgress | None = None,
    extra_inserts: Changes | None = None,
) -> DataFrame:
    """Register the files referenced by ``events``, and return every event's outcome.

    The new loads, the advanced snapshots, the outcomes (in ``ARRIVALS``) and any
    ``extra_inserts`` are committed atomically.
    """
    tables = state.read(REGISTRY)
    ledger = _read_registered_versions(state)
    outcomes, loads = registration.register_events(
        events, listing, tables, ledger, rules
    )
    if rules.by_receipt:
        loads = loads.withColumn("created", F.col("received_at"))
    max_load_id = state.highest_stored(LEDGER, "id")
    outcomes = outcomes.withColumns(
        {
            "load_id": F.col("load_no") + max_load_id,
            "is_error": F.col("outcome").isin(*ERRORS),
        }
    )
    error_metrics = Observation()
    error_counts = [
        F.count_if(F.col("outcome") == error).alias(error) for error in ERRORS
    ]
    state.commit(
        insert={
            LEDGER: as_ready_loads(loads, max_load_id, now),
            ARRIVALS: outcomes.observe(error_metrics, *error_counts),
            **(extra_inserts or {}),
        },
        replace={
            REGISTRY: registration.advance_snapshots(
                tables, loads, now, order="load_no"
            )
        },
        progress=progress,
    )
    if any(error_metrics.get.values()):
        log.error("events that could not be registered: %s", error_metrics.get)
    return state.last_inserted(ARRIVALS)


def advance_registry_snapshots(
    state: StateStore, events: DataFrame, listing: DataFrame, now: datetime
) -> DataFrame:
    """Advance each table's snapshot to its last new marker, and return the updated registry."""
    tables = state.read(REGISTRY)
    markers = registration.find_new_markers(
        events, listing, tables, _read_registered_versions(state)
    )
    updated_registry = checkpoint(registration.advance_snapshots(tables, markers, now))
    state.commit(replace={REGISTRY: updated_registry})
    return updated_registry


def backfill(
    state: StateStore,
    listing: DataFrame,
    now: datetime,
    advance_snapshots: bool = False,
) -> DataFrame:
    """Register listed object versions missing from the ledger, and return the inserted rows.

    With ``advance_snapshots``, a backfilled marker updates its table's snapshot only if it is newer.
    """
    tables = state.read(REGISTRY)
    ledger = _read_registered_versions(state)
    loads = checkpoint(registration.find_unregistered_versions(listing, tables, ledger))
    newer_loads = loads.where(F.col("s3_modified") > F.col("table_snapshot"))
    updated_registry = registration.advance_snapshots(
        tables, newer_loads, now, order="s3_modified"
    )
    state.commit(
        insert={LEDGER: as_ready_loads(loads, state.highest_stored(LEDGER, "id"), now)},
        replace={REGISTRY: updated_registry} if advance_snapshots else None,
    )
    return state.last_inserted(LEDGER)


def enqueue_messages(
    state: StateStore,
    messages: DataFrame,
    now: datetime,
    progress: StreamProgress | None = None,
) -> None:
    """Insert a ready load for each routed queue message.

    A message's acknowledgement is written to ``MESSAGES`` in the same commit, so it is never
    visible without its load. Object metadata is not fetched: the load uses the receipt time as
    ``s3_modified``, and has size 0 until ``measure_queued`` runs.
    """
    routed = checkpoint(registration.route_messages(messages, state.read(REGISTRY)))
    queued = routed.where(F.col("outcome") == QUEUED).select(
        "arrival_seq",
        "table_id",
        "is_cdc",
        "s3_key",
        F.col("table_snapshot").alias("snapshot"),
        F.col("received_at").alias("s3_modified"),
        F.lit(0).alias("s3_size"),
    )
    numbered = running(queued, [], ["arrival_seq"], load_no=running_count())
    loads = as_ready_loads(numbered, state.highest_stored(LEDGER, "id"), now)
    state.commit(insert={LEDGER: loads, MESSAGES: routed}, progress=progress)


def measure_queued(state: StateStore, list_objects: Listing, now: datetime) -> None:
    """Update ready loads of size 0 with their current object size, so batch byte limits apply.

    ``list_objects`` receives these loads and must return a listing that covers their keys.
    """
    unsized_loads = checkpoint(
        filter_ready_loads(state.read(LEDGER)).where(F.col("s3_size") == 0)
    )
    if unsized_loads.isEmpty():
        return
    versions = registration.deduplicate_versions(list_objects(unsized_loads))
    sizes = registration.attach_present(unsized_loads.select("id", "s3_key"), versions)
    sized_loads = unsized_loads.drop("s3_size").join(
        sizes.where("s3_size != 0").select("id", "s3_size"), "id"
    )
    state.commit(
        upsert={LEDGER: set_audit_timestamps(sized_loads, now, is_update=True)}
    )
