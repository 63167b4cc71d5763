"""Reconcile load statuses in the ledger with run outcomes."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.times import timestamp_literal
from quayside.operators.ledger import mark_ingest_error
from quayside.operators.runs import (
    MAX_RETRIES,
    STUCK_AFTER,
    UNFINISHED_STATUSES,
    apply_run_outcomes,
    filter_active_runs,
    retry_stuck_loads,
    get_run_entries,
)
from quayside.schemas import FAILED, INGESTING, LEDGER, RUNNING, RUNS, SUCCEEDED
from quayside.sources.state import StateStore
from quayside.workspace import checkpoint

RUN_TIMEOUT = timedelta(hours=48)


def _store_changed_loads(state: StateStore, loads: DataFrame) -> DataFrame:
    loads = checkpoint(loads)
    state.commit(upsert={LEDGER: loads.where(F.col("status") != F.col("old_status"))})
    return loads


def close_runs(
    state: StateStore,
    now: datetime,
    unfinished_statuses: tuple[str, ...] = UNFINISHED_STATUSES,
) -> DataFrame:
    """Store each unfinished load's outcome, and return all loads with their old and new status."""
    loads = apply_run_outcomes(
        state.read(LEDGER), state.read(RUNS), now, unfinished_statuses
    )
    return _store_changed_loads(state, loads)


def requeue(
    state: StateStore,
    now: datetime,
    stuck_after: timedelta = STUCK_AFTER,
    max_retries: int = MAX_RETRIES,
) -> DataFrame:
    """Requeue stuck loads, or abandon them once their retries are exhausted, and return them."""
    stuck = retry_stuck_loads(
        state.read(LEDGER), state.read(RUNS), now, stuck_after, max_retries
    )
    return _store_changed_loads(state, stuck)


def abandon_runs(
    state: StateStore, now: datetime, timeout: timedelta = RUN_TIMEOUT
) -> DataFrame:
    """Mark timed-out runs as failed so that their loads can be retried, and return those loads.

    Loads that also belong to a successful run, or to an active run within the timeout, are skipped.
    """
    runs = state.read(RUNS)
    ledger = state.read(LEDGER)
    is_timed_out = F.col("started_at") < timestamp_literal(now - timeout)
    orphaned_loads = (
        get_run_entries(runs, RUNNING, SUCCEEDED)
        .groupBy("load_id")
        .agg(
            F.bool_and(is_timed_out & (F.col("run_state") == RUNNING)).alias(
                "is_stranded"
            )
        )
        .where("is_stranded")
    )
    ingesting_loads = ledger.where(F.col("status") == INGESTING)
    failed_loads = checkpoint(mark_ingest_error(ingesting_loads, orphaned_loads, now))
    run_updates = {"run_state": F.lit(FAILED), "stopped_at": timestamp_literal(now)}
    state.commit(
        upsert={
            LEDGER: failed_loads,
            RUNS: filter_active_runs(runs).where(is_timed_out).withColumns(run_updates),
        }
    )
    return failed_loads


def reconcile_statuses(state: StateStore, now: datetime) -> None:
    """Fail timed-out runs, store the outcomes of finished runs and requeue stuck loads.

    Outcomes are not applied to ready loads: a requeued load would revert to its last run's failure.
    """
    state.transact(abandon_runs, now)
    state.transact(close_runs, now, (INGESTING,))
    state.transact(requeue, now)
