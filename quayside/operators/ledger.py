"""Build ledger inserts and updates. Each function returns only the rows that need to be written."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.times import timestamp_literal
from quayside.operators.joins import lookup_join
from quayside.schemas import INGESTING, INGESTING_ERROR, LEDGER, READY


def set_audit_timestamps(df: DataFrame, now: datetime, is_update: bool) -> DataFrame:
    """Set ``modified`` on update. On insert, default ``created`` and ``modified`` to ``now``."""
    now_ts = timestamp_literal(now)
    if is_update:
        return df.withColumn("modified", now_ts)
    defaults = {
        "created": now_ts,
        "modified": now_ts,
        "deleted": F.lit(None).cast("timestamp_ntz"),
    }
    overrides = {
        name: F.coalesce(name, defaults[name])
        for name in df.columns
        if name in defaults
    }
    return df.withColumns(defaults | overrides)


def as_ready_loads(loads: DataFrame, id_offset: int, now: datetime) -> DataFrame:
    """Convert loads to ready ledger rows, with ``id_offset`` plus the 1-based ``load_no`` as ID."""
    columns = {"id": F.col("load_no") + id_offset, "status": F.lit(READY)}
    return set_audit_timestamps(loads.withColumns(columns), now, is_update=False)


def build_status_updates(
    ledger: DataFrame, statuses: DataFrame, now: datetime
) -> DataFrame:
    """Apply ``statuses`` and return the changed ledger rows. Each ``load_id`` must be unique."""
    new_statuses = statuses.select(
        F.col("load_id").alias("id"), F.col("status").alias("new_status")
    )
    changed = lookup_join(ledger, new_statuses, ["id"]).where(
        F.col("status") != F.col("new_status")
    )
    updated = changed.withColumn("status", F.col("new_status")).select(*LEDGER.columns)
    return set_audit_timestamps(updated, now, is_update=True)


def _mark_status(
    ledger: DataFrame, loads: DataFrame, status: str, now: datetime
) -> DataFrame:
    statuses = loads.select("load_id").distinct().withColumn("status", F.lit(status))
    return build_status_updates(ledger, statuses, now)


def mark_ingesting(ledger: DataFrame, loads: DataFrame, now: datetime) -> DataFrame:
    return _mark_status(ledger, loads, INGESTING, now)


def mark_ingest_error(ledger: DataFrame, loads: DataFrame, now: datetime) -> DataFrame:
    return _mark_status(ledger, loads, INGESTING_ERROR, now)
