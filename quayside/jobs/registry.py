"""Register and retire tables in the registry of a running service."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType

from quayside.functions.times import timestamp_literal
from quayside.operators.ledger import set_audit_timestamps
from quayside.operators.routing import filter_active_tables
from quayside.schemas import CATALOG, REGISTRY
from quayside.session import create_local_dataframe
from quayside.sources.catalog import build_catalog
from quayside.sources.feeds import Feed
from quayside.sources.state import StateStore


def add_table(state: StateStore, feed: Feed, marker: str, now: datetime) -> int:
    """Register a table with its full-load and change feed schemas, and return its id.

    ``marker`` is the file in the feed's folder that signals the start of each full load. Until the
    first marker arrives, the table's snapshot is ``now``.
    """
    if not all(
        isinstance(DataType.fromDDL(dtype), AtomicType)
        for dtype in feed.columns.values()
    ):
        raise ValueError("a CSV column cannot be nested")
    registry = state.read(REGISTRY)
    catalog = state.read(CATALOG)
    uses_prefix = (F.col("s3_prefix") == feed.s3_prefix) & F.col("deleted").isNull()
    if conflict := registry.where((F.col("name") == feed.name) | uses_prefix).first():
        raise ValueError(f"table {conflict.id} already has that name or prefix")

    table_id = state.highest_stored(REGISTRY, "id") + 1
    new_entry = create_local_dataframe(
        state.spark,
        [(table_id, feed.name, feed.s3_prefix, f"{feed.s3_prefix}/{marker}")],
        "id bigint, name string, s3_prefix string, snapshot_s3_key string",
    ).withColumn("snapshot", timestamp_literal(now))
    schemas = {source.source_table: source.columns for source in (feed, feed.changes())}
    retained = catalog.where(~F.col("table_name").isin(*schemas))
    state.commit(
        insert={REGISTRY: set_audit_timestamps(new_entry, now, is_update=False)},
        replace={
            CATALOG: retained.unionByName(
                build_catalog(state.spark, schemas, feed.options)
            )
        },
    )
    return table_id


def retire_table(state: StateStore, name: str, now: datetime) -> None:
    """Soft-delete the active tables with this name, so that no more files are routed to them."""
    matched = filter_active_tables(state.read(REGISTRY)).where(F.col("name") == name)
    if matched.isEmpty():
        raise LookupError(f"no live table is named {name}")
    retired = matched.withColumn("deleted", timestamp_literal(now))
    state.commit(upsert={REGISTRY: set_audit_timestamps(retired, now, is_update=True)})
