"""Load status updates, partition audits and concurrency metrics derived from job run history."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import coalesce_zero
from quayside.functions.keys import key_basename
from quayside.functions.times import timestamp_literal
from quayside.operators.components import connected_components
from quayside.operators.joins import lookup_join
from quayside.operators.manifest import MAX_BATCHES, decode_manifest
from quayside.operators.ordered import running_count, running, total
from quayside.schemas import (
    FAILED,
    INGESTED,
    INGESTING,
    INGESTING_ERROR,
    PARTITION_COLUMNS,
    READY,
    REJECTED,
    RUNNING,
    SUCCEEDED,
)
from quayside.workspace import checkpoint

UNFINISHED_STATUSES = (READY, INGESTING)
MAX_RETRIES = 3
STUCK_AFTER = timedelta(hours=1)


def filter_active_runs(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("run_state") == RUNNING)


def get_run_entries(runs: DataFrame, *states: str) -> DataFrame:
    """Return the manifest entries of runs in any of the given ``states``."""
    return decode_manifest(runs.where(F.col("run_state").isin(*states)))


def _update_status(loads: DataFrame, status: Column, now: datetime) -> DataFrame:
    """Set ``status``, keep its previous value in ``old_status``, and update ``modified`` on change."""
    old_status = F.col("status")
    modified = F.when(status != old_status, timestamp_literal(now)).otherwise(
        F.col("modified")
    )
    return loads.withColumns(
        {"old_status": old_status, "status": status, "modified": modified}
    )


def apply_run_outcomes(
    ledger: DataFrame,
    runs: DataFrame,
    now: datetime,
    unfinished_statuses: tuple[str, ...] = UNFINISHED_STATUSES,
) -> DataFrame:
    """Return the ledger with each load in ``unfinished_statuses`` updated from its latest run.

    Adds the latest ``run_id`` and the load's ``old_status``.
    """
    latest_runs = (
        decode_manifest(runs)
        .groupBy(F.col("load_id").alias("id"))
        .agg(
            F.max("run_id").alias("run_id"),
            F.max_by("run_state", "run_id").alias("run_state"),
        )
    )
    run_state = F.col("run_state")
    status = (
        F.when(~F.col("status").isin(*unfinished_statuses), F.col("status"))
        .when(run_state == SUCCEEDED, INGESTED)
        .when(run_state.isin(FAILED, REJECTED), INGESTING_ERROR)
        .when(run_state == RUNNING, INGESTING)
        .otherwise(F.col("status"))
    )
    return _update_status(ledger.join(latest_runs, "id", "left"), status, now).drop(
        "run_state"
    )


def retry_stuck_loads(
    ledger: DataFrame,
    runs: DataFrame,
    now: datetime,
    stuck_after: timedelta = STUCK_AFTER,
    max_retries: int = MAX_RETRIES,
) -> DataFrame:
    """Return failed and abandoned loads, reset to ready unless their retries are exhausted.

    Loads referenced by a successful or active run are excluded. Adds ``old_status`` and
    ``attempts``, the number of failed or rejected runs for the load.
    """
    run_state = F.col("run_state")
    run_history = (
        decode_manifest(runs)
        .groupBy(F.col("load_id").alias("id"))
        .agg(
            F.bool_or(run_state.isin(SUCCEEDED, RUNNING)).alias("is_covered"),
            F.count_distinct(
                F.when(run_state.isin(FAILED, REJECTED), F.col("run_id"))
            ).alias("attempts"),
        )
    )
    is_stale = F.col("modified") < timestamp_literal(now - stuck_after)
    stuck_loads = (
        ledger.where(F.col("status").isin(INGESTING, INGESTING_ERROR) & is_stale)
        .join(run_history, "id", "left")
        .fillna({"is_covered": False, "attempts": 0})
        .where(~F.col("is_covered"))
        .drop("is_covered")
    )
    status = F.when(F.col("attempts") <= max_retries, READY).otherwise(INGESTING_ERROR)
    return _update_status(stuck_loads, status, now)


def double_dispatched_loads(runs: DataFrame) -> DataFrame:
    """Return loads referenced by more than one successful or active run."""
    return (
        get_run_entries(runs, SUCCEEDED, RUNNING)
        .where(F.col("load_id").isNotNull())
        .groupBy("load_id")
        .agg(
            F.count_distinct("run_id").alias("run_count"),
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
            F.count_distinct("snapshot").alias("snapshot_count"),
        )
        .where(F.col("run_count") > 1)
    )


def reconcile_published(
    runs: DataFrame, s3_prefix: str, full_loads: DataFrame, change_rows: DataFrame
) -> DataFrame:
    """Reconcile a prefix's published partitions with those expected from successful runs."""
    partition_keys = ["is_cdc", *PARTITION_COLUMNS]
    expected = (
        get_run_entries(runs, SUCCEEDED)
        .where(F.col("s3_prefix") == s3_prefix)
        .dropna(subset=["snapshot", "load_s3_key"])
        .withColumns(
            {"is_cdc": F.col("load_is_cdc"), "identifier": key_basename("load_s3_key")}
        )
        .groupBy(*partition_keys)
        .agg(F.count_distinct("run_id").alias("run_count"))
    )
    actual = (
        full_loads.select(F.lit(False).alias("is_cdc"), *PARTITION_COLUMNS)
        .union(change_rows.select(F.lit(True), *PARTITION_COLUMNS))
        .groupBy(*partition_keys)
        .agg(F.count("*").alias("row_count"))
    )
    verdict = (
        F.when(F.col("row_count") == 0, "missing")
        .when(F.col("run_count") == 0, "unexplained")
        .when(F.col("run_count") > 1, "written_again")
        .otherwise("ok")
    )
    return (
        expected.join(actual, partition_keys, "full")
        .fillna(0)
        .withColumn("verdict", verdict)
    )


def run_concurrency(runs: DataFrame, limit: int = MAX_BATCHES) -> DataFrame:
    """Count the runs active when each run started, using a sweep line over start and stop events."""
    started_at = F.col("started_at")
    stopped_at = F.col("stopped_at")
    is_active_after_start = F.coalesce(stopped_at > started_at, F.lit(True))
    launched_runs = runs.where(F.col("run_state") != REJECTED)
    start_events = launched_runs.select(
        "run_id", started_at, F.lit(True), is_active_after_start.cast("int")
    )
    stop_events = launched_runs.where(stopped_at > started_at).select(
        "run_id", stopped_at, F.lit(False), F.lit(-1)
    )
    concurrency = running(
        start_events.union(stop_events).toDF("run_id", "time", "is_start", "step"),
        by=[],
        order=["time", "is_start", "run_id"],
        open_runs=total(F.col("step")).before(),
    )
    active_run_count = coalesce_zero("open_runs")
    return concurrency.where("is_start").select(
        "run_id",
        F.col("time").alias("started_at"),
        active_run_count.alias("open_runs"),
        (active_run_count >= limit).alias("over_limit"),
    )


def rerun_groups(runs: DataFrame) -> DataFrame:
    """Group runs that are connected, directly or transitively, by writes to a shared partition."""
    partition_keys = ["s3_prefix", "load_is_cdc", *PARTITION_COLUMNS]
    writes = checkpoint(
        decode_manifest(runs)
        .withColumn("identifier", key_basename("load_s3_key"))
        .select("run_id", *partition_keys)
        .dropna()
    )
    # Linking each run to a partition's first run yields the same components as linking all pairs.
    shared_partitions = (
        writes.groupBy(*partition_keys)
        .agg(F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"))
        .where(F.col("first_run") < F.col("last_run"))
    )
    roots = connected_components(
        lookup_join(writes, shared_partitions, partition_keys).select(
            "run_id", "first_run"
        )
    )
    run_groups = runs.join(roots, F.col("run_id") == F.col("node"), "left").select(
        "run_id", F.coalesce("root", "run_id").alias("group_id")
    )
    aggregates = {
        "group_size": running_count().overall(),
        "replay_order": running_count(),
    }
    return running(run_groups, ["group_id"], ["run_id"], **aggregates)
