"""Register loads from S3 event notifications.

The result is equivalent to processing notifications one at a time in ``arrival_seq`` order: resolve
the object version, route it to a table, skip it if it is already registered, and start a new table
snapshot if it is a marker file.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import evaluate_once, coalesce_zero
from quayside.functions.keys import INCOMING_PREFIX, key_has_prefix
from quayside.functions.messages import (
    PUT_EVENTS,
    event_key,
    is_write_event,
    parse_notification,
)
from quayside.functions.times import timestamp_literal
from quayside.operators.joins import lookup_join, prefilter_join_tables
from quayside.operators.manifest import join_loads_to_tables, filter_ready_loads
from quayside.operators.ordered import nearest_non_null, running, total
from quayside.operators.routing import (
    filter_active_tables,
    find_routed_objects,
    route_by_directory,
    route_by_prefix,
    route_to_owner,
)
from quayside.schemas import VERSION_KEY
from quayside.workspace import checkpoint

REGISTERED = "registered"
QUEUED = "queued"
INVALID_EVENT = "invalid_event"
MISSING_OBJECT = "missing_object"
UNKNOWN_TABLE = "unknown_table"
ERRORS = (INVALID_EVENT, MISSING_OBJECT, UNKNOWN_TABLE)


@dataclass(frozen=True)
class RegistrationRules:
    """Settings for which events count as writes and how their keys are matched to tables.

    ``version`` selects whether a notification resolves to the object version at the time it was
    received or to the current version. With ``by_receipt``, ``received_at`` is used to order the
    notifications and to timestamp their loads.
    """

    event_names: tuple[str, ...] = PUT_EVENTS
    match: Literal["directory", "prefix"] = "directory"
    include_deleted: bool = False
    version: Literal["received", "present"] = "received"
    by_receipt: bool = False

    @property
    def order(self) -> tuple[str, ...]:
        return ("received_at", "arrival_seq") if self.by_receipt else ("arrival_seq",)

    def route(self, objects: DataFrame, tables: DataFrame) -> DataFrame:
        route_fn = {"directory": route_by_directory, "prefix": route_by_prefix}[
            self.match
        ]
        return route_fn(
            objects, tables if self.include_deleted else filter_active_tables(tables)
        )


class RegistrationResult(NamedTuple):
    """Registration output: one ``outcomes`` row per event, one ``loads`` row per new version."""

    outcomes: DataFrame
    loads: DataFrame


def parse_notifications(
    events: DataFrame, event_names: tuple[str, ...] = PUT_EVENTS
) -> DataFrame:
    """Add each event's ``s3_key`` and an ``is_put`` flag for writes under the incoming prefix."""
    notification = F.col("_notice")
    is_put = is_write_event(notification, event_names) & key_has_prefix(
        "s3_key", INCOMING_PREFIX
    )
    return (
        events.withColumn("_notice", evaluate_once(parse_notification(F.col("body"))))
        .withColumn("s3_key", event_key(notification))
        .withColumn("is_put", F.coalesce(is_put, F.lit(False)))
        .drop("_notice")
    )


def _select_put_notifications(notices: DataFrame) -> DataFrame:
    return notices.where("is_put").select("arrival_seq", "received_at", "s3_key")


def filter_put_events(
    events: DataFrame, event_names: tuple[str, ...] = PUT_EVENTS
) -> DataFrame:
    """Return the write events under the incoming prefix, each with its ``s3_key``."""
    return _select_put_notifications(parse_notifications(events, event_names))


def deduplicate_versions(listing: DataFrame) -> DataFrame:
    """Deduplicate by key and modification time, keeping the largest size (0 if all are null)."""
    return listing.groupBy(*VERSION_KEY).agg(
        coalesce_zero(F.max("s3_size")).alias("s3_size")
    )


def flag_known_versions(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Deduplicate listed versions and flag those in the ledger, in any status, as ``is_known``."""
    is_load = F.col("is_load")
    return (
        listing.select(*VERSION_KEY, "s3_size", F.lit(False).alias("is_load"))
        .union(ledger.select(*VERSION_KEY, F.lit(None), F.lit(True)))
        .groupBy(*VERSION_KEY)
        .agg(
            coalesce_zero(F.max("s3_size")).alias("s3_size"),
            F.bool_or(is_load).alias("is_known"),
            F.bool_or(~is_load).alias("is_listed"),
        )
        .where("is_listed")
        .drop("is_listed")
    )


def attach_metadata(notices: DataFrame, versions: DataFrame) -> DataFrame:
    """As-of join each notification to its key's latest version at ``received_at``, if any.

    Notifications and deduplicated versions are unioned into one timeline per key. A regular join
    would pair every notification for a frequently overwritten key with every one of its versions.
    """
    version_struct = F.struct(*(name for name in versions.columns if name != "s3_key"))
    writes = versions.select(
        "s3_key",
        F.col("s3_modified").alias("received_at"),
        version_struct.alias("_written"),
    )
    # Writes have a null arrival_seq, so they sort before notifications with the same timestamp.
    timeline = running(
        notices.unionByName(writes, allowMissingColumns=True),
        by=["s3_key"],
        order=["received_at", "arrival_seq"],
        _version=nearest_non_null(F.col("_written")),
    )
    return timeline.where(F.col("arrival_seq").isNotNull()).select(
        *notices.columns, "_version.*"
    )


def attach_present(notices: DataFrame, versions: DataFrame) -> DataFrame:
    """Left join each notification to its key's latest version, regardless of ``received_at``."""
    version_struct = F.struct(*(name for name in versions.columns if name != "s3_key"))
    latest = versions.groupBy("s3_key").agg(
        F.max_by(version_struct, "s3_modified").alias("_version")
    )
    return lookup_join(notices, latest, ["s3_key"], "left").select(
        *notices.columns, "_version.*"
    )


def resolve_versions(
    notices: DataFrame,
    listing: DataFrame,
    ledger: DataFrame,
    rules: RegistrationRules = RegistrationRules(),
) -> tuple[DataFrame, DataFrame]:
    """Materialize the parsed ``notices`` and resolve each put event to an object version.

    Returns the materialized notifications, and the put events with the version columns from
    ``flag_known_versions``.
    """
    attach_fn = {"received": attach_metadata, "present": attach_present}[rules.version]
    notices, listing, ledger = prefilter_join_tables(
        notices, ["s3_key"], listing, ledger
    )
    return notices, attach_fn(
        _select_put_notifications(notices), flag_known_versions(listing, ledger)
    )


def find_new_loads(
    arrivals: DataFrame, order: Sequence[str] = ("arrival_seq",)
) -> DataFrame:
    """Return the first notification for each version that has a table but is not in the ledger.

    ``arrivals`` must already be resolved to versions and routed to tables.
    """
    version_columns = [
        name for name in arrivals.columns if name not in ("arrival_seq", "received_at")
    ]
    sort_key = F.struct(*order) if len(order) > 1 else F.col(order[0])
    return (
        arrivals.where(~F.col("is_known") & F.col("table_id").isNotNull())
        .groupBy(*version_columns)
        .agg(*(F.min_by(name, sort_key).alias(name) for name in order))
    )


def assign_snapshots(
    loads: DataFrame, order: Sequence[str], counted: Column | None = None
) -> DataFrame:
    """Set ``snapshot`` to the timestamp of the table's last marker at or before each load.

    Falls back to the table's current snapshot if there is no such marker. Snapshots follow
    ``order``, so a late-arriving marker moves its table's snapshot back in time.

    The same pass adds ``old_snapshot``, the snapshot in effect just before each load, and
    ``load_no``, a one-based sequence number across all tables. If ``counted`` is given, only rows
    matching that predicate increment the sequence.
    """
    previous_marker = F.col("_marker")
    numbered_loads = running(
        loads,
        by=[],
        order=["table_id", *order],
        _marker=nearest_non_null(
            F.when(F.col("is_marker"), F.struct("table_id", "s3_modified"))
        ).before(),
        load_no=total(F.lit(1) if counted is None else counted.cast("int")),
    )
    marker_time = F.when(
        previous_marker["table_id"] == F.col("table_id"), previous_marker["s3_modified"]
    )
    old_snapshot = F.coalesce(marker_time, "table_snapshot")
    new_snapshot = F.when(F.col("is_marker"), F.col("s3_modified")).otherwise(
        old_snapshot
    )
    return numbered_loads.withColumns(
        {"old_snapshot": old_snapshot, "snapshot": new_snapshot}
    ).drop("_marker")


def register_events(
    events: DataFrame,
    listing: DataFrame,
    tables: DataFrame,
    ledger: DataFrame,
    rules: RegistrationRules = RegistrationRules(),
) -> RegistrationResult:
    """Determine each event's outcome and the resulting loads. A bad event never fails the rest."""
    has_no_key = F.col("s3_key").isNull()
    unparsed_body = F.when(has_no_key, F.col("body")).alias("unread_body")
    parsed = parse_notifications(events, rules.event_names)
    parsed = parsed.select(
        "arrival_seq", "received_at", "s3_key", "is_put", unparsed_body
    )
    notices, arrivals = resolve_versions(parsed, listing, ledger, rules)
    arrivals = checkpoint(rules.route(arrivals, tables).drop("name", "s3_prefix"))
    loads = checkpoint(
        assign_snapshots(find_new_loads(arrivals, rules.order), rules.order)
    )

    non_put_events = notices.where(~F.col("is_put")).drop("is_put")
    non_put_events = non_put_events.withColumn(
        "outcome", F.when(has_no_key, INVALID_EVENT).otherwise("ignored")
    )
    rejection_reason = (
        F.when(F.col("s3_modified").isNull(), MISSING_OBJECT)
        .when(F.col("table_id").isNull(), UNKNOWN_TABLE)
        .otherwise("duplicate")
    )
    load_columns = [
        "load_no",
        "table_id",
        "is_cdc",
        "is_marker",
        "s3_modified",
        "s3_size",
        "snapshot",
    ]
    put_events = (
        arrivals.select(
            "arrival_seq", "received_at", "s3_key", rejection_reason.alias("outcome")
        )
        .join(
            loads.select("arrival_seq", *load_columns, "old_snapshot"),
            "arrival_seq",
            "left",
        )
        .withColumn("outcome", F.nvl2("load_no", F.lit(REGISTERED), "outcome"))
    )
    return RegistrationResult(
        put_events.unionByName(non_put_events, allowMissingColumns=True), loads
    )


def _get_marker_keys(tables: DataFrame) -> DataFrame:
    return filter_active_tables(tables).select(
        F.col("id").alias("table_id"),
        F.concat(F.lit(INCOMING_PREFIX), "snapshot_s3_key").alias("s3_key"),
    )


def find_new_markers(
    events: DataFrame, listing: DataFrame, tables: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return only the marker files among the loads that ``register_events`` would add."""
    notices = parse_notifications(events).drop("body", "receipt_handle")
    marker_events = lookup_join(
        notices, _get_marker_keys(tables), ["s3_key"], "left_semi"
    )
    arrivals = route_to_owner(
        resolve_versions(marker_events, listing, ledger)[1], tables
    )
    return find_new_loads(arrivals.where("is_marker"))


def advance_snapshots(
    tables: DataFrame, loads: DataFrame, now: datetime, order: str = "arrival_seq"
) -> DataFrame:
    """Return the registry with each table's snapshot set to its last marker's time in ``loads``.

    Also adds ``old_snapshot`` and the ``new_markers`` count.
    """
    snapshot_updates = (
        loads.where("is_marker")
        .groupBy(F.col("table_id").alias("id"))
        .agg(
            F.count("*").alias("new_markers"),
            F.max_by("s3_modified", order).alias("_to"),
        )
    )
    updated_columns = {
        "old_snapshot": F.col("snapshot"),
        "snapshot": F.coalesce("_to", "snapshot"),
        "modified": F.nvl2("_to", timestamp_literal(now), "modified"),
        "new_markers": coalesce_zero("new_markers"),
    }
    return (
        tables.join(snapshot_updates, "id", "left")
        .withColumns(updated_columns)
        .drop("_to")
    )


def find_unregistered_versions(
    listing: DataFrame, tables: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Build loads for listed versions that belong to a table but are missing from the ledger.

    The listing has no arrival order, so each load takes its snapshot from the last marker written
    at or before it.
    """
    unregistered = (
        flag_known_versions(listing, ledger).where(~F.col("is_known")).drop("is_known")
    )
    missing_loads = find_routed_objects(unregistered, tables).drop("name", "s3_prefix")
    markers = lookup_join(listing, _get_marker_keys(tables), ["s3_key"]).select(
        "table_id", "s3_modified"
    )
    timeline = missing_loads.unionByName(
        markers.distinct().withColumn("is_marker", F.lit(True)),
        allowMissingColumns=True,
    )
    # The added marker rows have a null s3_key, so they sort before loads from the same second.
    is_load = F.col("s3_key").isNotNull()
    with_snapshots = assign_snapshots(
        timeline, ["s3_modified", "s3_key"], counted=is_load
    )
    return with_snapshots.where(is_load)


def preview_registration(
    events: DataFrame,
    listing: DataFrame,
    tables: DataFrame,
    ledger: DataFrame,
    rules: RegistrationRules = RegistrationRules(),
) -> DataFrame:
    """Return the loads registration would ``insert`` and the ready loads already ``pending``."""
    notices = parse_notifications(events, rules.event_names).drop(
        "body", "receipt_handle"
    )
    inserts = find_new_loads(
        rules.route(resolve_versions(notices, listing, ledger, rules)[1], tables)
    )
    pending = join_loads_to_tables(filter_ready_loads(ledger), tables)
    output_columns = ["table_id", "s3_prefix", "s3_key", "s3_modified", "s3_size"]
    return pending.select(
        F.lit("pending").alias("action"), F.col("id").alias("load_id"), *output_columns
    ).unionByName(
        inserts.select(F.lit("insert").alias("action"), *output_columns),
        allowMissingColumns=True,
    )


def route_messages(messages: DataFrame, tables: DataFrame) -> DataFrame:
    """Route queue messages to tables and assign each an outcome, trusting the message contents.

    The event type, object existence and ledger are not checked, and deleted tables still match.
    A message without a receipt handle cannot be acknowledged and is skipped.
    """
    has_receipt_handle = F.coalesce(F.col("receipt_handle") != "", F.lit(False))
    outcome = (
        F.when(~has_receipt_handle, "skipped")
        .when(F.col("s3_key").isNull(), INVALID_EVENT)
        .when(F.col("table_id").isNull(), UNKNOWN_TABLE)
        .otherwise(QUEUED)
    )
    return route_by_directory(
        parse_notifications(messages).drop("body", "is_put"), tables
    ).withColumns(
        {
            "outcome": outcome,
            "acknowledged": has_receipt_handle,
            "table_id": F.when(has_receipt_handle, F.col("table_id")),
        }
    )
