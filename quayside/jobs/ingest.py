"""Ingest dispatched batches and record the final status of each load."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.messages import JobEnv
from quayside.functions.times import timestamp_literal
from quayside.jobs.dispatch import UNLIMITED_BATCHES_POLICY, DispatchPolicy, poll
from quayside.jobs.publish import FILE_COLUMNS, Publisher
from quayside.jobs.register import ARRIVALS, register_arrivals
from quayside.operators import manifest
from quayside.operators.joins import lookup_join
from quayside.operators.ledger import build_status_updates
from quayside.operators.registration import RegistrationRules
from quayside.operators.runs import filter_active_runs
from quayside.schemas import (
    FAILED,
    INGESTED,
    INGESTING,
    INGESTING_ERROR,
    LEDGER,
    REGISTRY,
    RUNS,
    SUCCEEDED,
)
from quayside.session import create_local_dataframe
from quayside.sources.state import Changes, StreamProgress, StateStore
from quayside.workspace import checkpoint

# High-water mark of the load IDs processed by ``ingest_arrivals``, stored as stream progress.
_INGESTED_ARRIVALS = "ingested arrivals"
_MISSING_ID_SENTINEL = -(2**63)


def _files(entries: DataFrame) -> DataFrame:
    return manifest.resolve_targets(entries).withColumnRenamed("load_s3_key", "s3_key")


def publish_entries(publisher: Publisher, entries: DataFrame) -> DataFrame:
    """Publish the manifest entries with complete file metadata, without updating the ledger."""
    return publisher.publish(_files(entries).dropna(subset=FILE_COLUMNS))


def ingest_runs(publisher: Publisher, runs: DataFrame) -> DataFrame:
    """Publish the files listed in the runs' envelopes, and return a per-file report."""
    return publish_entries(publisher, manifest.decode_manifest(runs))


def ingest_request(publisher: Publisher, job_input: str) -> DataFrame:
    """Call ``ingest_runs`` for a single envelope, given its ``input`` JSON."""
    envelope = json.dumps({"input": job_input})
    return ingest_runs(
        publisher,
        create_local_dataframe(publisher.spark, [[envelope]], "envelope string"),
    )


def ingest_loads(publisher: Publisher, entries: DataFrame) -> DataFrame:
    """Publish the entries' files and return the loads with their final ``status``."""
    loads = checkpoint(_files(entries))
    outcomes = publisher.publish(loads.dropna(subset=FILE_COLUMNS)).select(
        *FILE_COLUMNS, "outcome"
    )
    is_ingested = F.col("outcome") == INGESTED
    status = F.when(is_ingested, INGESTED).otherwise(INGESTING_ERROR)
    return lookup_join(
        loads, outcomes.where(is_ingested), FILE_COLUMNS, "left"
    ).withColumn("status", status)


def _read_ledger_range(state: StateStore, loads: DataFrame) -> DataFrame:
    """Read the ledger between the minimum and maximum ``load_id``, skipping older history."""
    min_id, max_id = loads.agg(F.min("load_id"), F.max("load_id")).first()
    return state.read(LEDGER, F.col("id").between(min_id, max_id))


def store_statuses(
    state: StateStore,
    loads: DataFrame,
    now: datetime,
    extra_upserts: Changes | None = None,
    progress: StreamProgress | None = None,
) -> None:
    """Upsert load statuses. Publishing is slow, so only this step is retried on a conflict."""
    status_updates = build_status_updates(_read_ledger_range(state, loads), loads, now)
    state.commit(
        upsert={LEDGER: status_updates, **(extra_upserts or {})}, progress=progress
    )


def get_unfinished_entries(state: StateStore) -> DataFrame:
    """Return each ingesting load's first entry in the latest active run that contains it."""
    entry_fields = [
        "run_id",
        "name",
        "s3_prefix",
        "snapshot",
        "load_s3_key",
        "load_is_cdc",
    ]
    latest_entry = F.max_by(
        F.struct(*entry_fields), F.struct("run_id", -F.col("position"))
    )
    ingesting_loads = state.read(LEDGER).where(F.col("status") == INGESTING)
    return (
        manifest.decode_manifest(filter_active_runs(state.read(RUNS)))
        .groupBy("load_id")
        .agg(latest_entry.alias("entry"))
        .join(
            ingesting_loads.select(F.col("id").alias("load_id")), "load_id", "left_semi"
        )
        .select("load_id", "entry.*")
    )


def finish_open_runs(
    state: StateStore, publisher: Publisher, now: datetime
) -> DataFrame:
    """Ingest the loads of all active runs, then store their statuses and close the runs.

    Also used to resume after an interruption. It reads the saved envelopes, because replanning
    might pick a newer snapshot and publish the same files twice. Returns the loads with
    their ``run_id``, partition and ``status``.
    """
    loads = checkpoint(ingest_loads(publisher, get_unfinished_entries(state)))
    runs = filter_active_runs(state.read(RUNS))
    closed_runs = _build_closed_runs(
        runs, _read_ledger_range(state, manifest.decode_manifest(runs)), loads, now
    )
    state.transact(store_statuses, loads, now, {RUNS: closed_runs})
    return loads


def _build_closed_runs(
    runs: DataFrame, ledger: DataFrame, loads: DataFrame, now: datetime
) -> DataFrame:
    """Close runs. A run succeeds only if it has loads and all were ingested, now or earlier."""
    ingested_loads = (
        loads.select("load_id", "status")
        .union(ledger.select("id", "status"))
        .where(F.col("status") == INGESTED)
    )
    run_results = (
        manifest.decode_manifest(runs)
        .join(ingested_loads, "load_id", "left")
        .groupBy("run_id")
        .agg(F.bool_and(F.isnotnull("status")).alias("is_done"))
    )
    final_state = F.when(F.col("is_done"), SUCCEEDED).otherwise(FAILED)
    closed_runs = runs.join(run_results, "run_id", "left")
    return closed_runs.withColumns(
        {"run_state": final_state, "stopped_at": timestamp_literal(now)}
    )


def ingest_arrivals(state: StateStore, publisher: Publisher, now: datetime) -> None:
    """Ingest ready loads added by notifications, without batching, each under its own snapshot.

    Runs incrementally: only IDs added since the last call are read, skipping older history.
    """
    progress = StreamProgress(
        _INGESTED_ARRIVALS,
        state.highest_stored(ARRIVALS, "load_id", default=_MISSING_ID_SENTINEL),
    )
    start_id = state.position(_INGESTED_ARRIVALS, default=_MISSING_ID_SENTINEL) + 1
    if start_id > progress.batch_id:
        return
    is_new = F.col("id") >= start_id
    new_load_ids = (
        state.read(ARRIVALS).select(F.col("load_id").alias("id")).where(is_new)
    )
    ready_loads = manifest.filter_ready_loads(state.read(LEDGER, is_new)).join(
        new_load_ids, "id"
    )
    joined = manifest.join_loads_to_tables(ready_loads, state.read(REGISTRY))
    loads = ingest_loads(
        publisher, manifest.build_manifest(joined, snapshot_from="load")
    )
    state.transact(store_statuses, loads, now, None, progress)


def run_service(
    state: StateStore,
    publisher: Publisher,
    events: DataFrame,
    listing: DataFrame,
    env: JobEnv,
    now: datetime,
    rules: RegistrationRules = RegistrationRules(),
    policy: DispatchPolicy = UNLIMITED_BATCHES_POLICY,
) -> DataFrame:
    """Register, dispatch and ingest once. Returns the ingested loads with their statuses."""
    state.transact(register_arrivals, events, listing, now, rules)
    state.transact(poll, env, now, policy)
    return finish_open_runs(state, publisher, now)
