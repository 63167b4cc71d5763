"""Rebuild records from published full loads and change files.

Published rows are stored as delivered: duplicated, out of order and sometimes malformed. These
operators use aggregations that partially aggregate before the shuffle, so frequently updated
records do not cause data skew.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import coalesce_zero
from quayside.functions.times import SNAPSHOT_FORMAT, strict_time, timestamp_literal
from quayside.operators.joins import lookup_join
from quayside.operators.ordered import nearest_non_null, running

INSERT, UPDATE, DELETE = "I", "U", "D"

# Sort order for duplicate deliveries of a change. Value columns break any remaining ties.
DELIVERY_ORDER = ("snapshot", "identifier", "oper", "timestamp")


@dataclass(frozen=True)
class RecordSchema:
    """A feed's column names, column types and primary key.

    Duplicate keys in a full load are resolved by keeping the greatest row when ordered by
    ``precedence``, which lists all non-key columns.
    """

    columns: Mapping[str, str]
    key: str
    precedence: tuple[str, ...]

    @property
    def values(self) -> list[str]:
        return [name for name in self.columns if name != self.key]


def parse_seq_number(seq: Column) -> Column:
    """Parse the source log sequence number; null unless ``seq`` is 1 to 18 ASCII digits."""
    return F.when(seq.rlike(r"\A[0-9]{1,18}\z"), seq.try_cast("bigint"))


def change_rejection_reason(layout: RecordSchema) -> Column:
    """Return the reason a change row cannot be applied, or null if it is valid."""
    return (
        F.when(parse_seq_number(F.col("seq")).isNull(), "bad_seq")
        .when(F.col(layout.key).isNull(), "no_id")
        .when(
            ~F.col("oper").isin(INSERT, UPDATE, DELETE) | F.col("oper").isNull(),
            "bad_oper",
        )
    )


def filter_valid_changes(raw_changes: DataFrame, layout: RecordSchema) -> DataFrame:
    """Return valid change rows with ``seq_number`` added. Does not deduplicate."""
    valid_changes = raw_changes.where(change_rejection_reason(layout).isNull())
    return valid_changes.withColumn("seq_number", parse_seq_number(F.col("seq")))


def deduplicate_changes(raw_changes: DataFrame, layout: RecordSchema) -> DataFrame:
    """Deduplicate valid changes by key and ``seq_number``, keeping the earliest delivery."""
    # This is a sort-based aggregation, and files arrive nearly sorted by sequence number.
    return (
        filter_valid_changes(raw_changes, layout)
        .groupBy("seq_number", layout.key)
        .agg(F.min(F.struct(*DELIVERY_ORDER, *layout.values)).alias("_change"))
        .select(layout.key, "seq_number", "_change.*")
    )


def find_deleted_keys(
    full_loads: DataFrame, raw_changes: DataFrame, layout: RecordSchema
) -> DataFrame:
    """Return keys whose latest change is a delete and that appear in no later full load."""
    latest_change = F.col("last")
    latest_loads = full_loads.groupBy(layout.key).agg(
        F.max("snapshot").alias("last_load")
    )
    return (
        filter_valid_changes(raw_changes, layout)
        .groupBy(layout.key)
        .agg(F.min(F.struct(-F.col("seq_number"), *DELIVERY_ORDER)).alias("last"))
        .where(latest_change["oper"] == DELETE)
        .join(latest_loads, layout.key, "left")
        .where(
            F.isnull("last_load") | (F.col("last_load") <= latest_change["snapshot"])
        )
        .select(layout.key)
    )


def _precedence_struct(layout: RecordSchema) -> Column:
    """Build a struct of values in precedence order, so ``max`` selects the row to keep."""
    return F.struct(*layout.precedence)


def _values(layout: RecordSchema, record: Column) -> list[Column]:
    return [record[name].alias(name) for name in layout.values]


def records(full_loads: DataFrame, layout: RecordSchema) -> DataFrame:
    """Deduplicate full loads to one row per snapshot and non-null key."""
    return (
        full_loads.where(F.col(layout.key).isNotNull())
        .groupBy("snapshot", layout.key)
        .agg(F.max(_precedence_struct(layout)).alias("_record"))
        .select("snapshot", layout.key, *_values(layout, F.col("_record")))
    )


def latest_snapshot(full_loads: DataFrame) -> str | None:
    return full_loads.agg(F.max("snapshot")).first()[0]


def apply_changes(
    full_load: DataFrame, changes: DataFrame, layout: RecordSchema
) -> DataFrame:
    """Apply deduplicated ``changes`` to one full load and return the records with ``last_seq``."""
    record = _precedence_struct(layout).alias("record")
    versions = changes.select(layout.key, "seq_number", "oper", record).unionByName(
        full_load.where(F.col(layout.key).isNotNull()).select(layout.key, record),
        allowMissingColumns=True,
    )
    latest = F.col("last")
    return (
        versions.groupBy(layout.key)
        .agg(F.max(F.struct("seq_number", "record", "oper")).alias("last"))
        .where(~latest["oper"].eqNullSafe(DELETE))
        .select(
            layout.key,
            *_values(layout, latest["record"]),
            latest["seq_number"].alias("last_seq"),
        )
    )


def state_as_of(
    full_loads: DataFrame, raw_changes: DataFrame, layout: RecordSchema, as_of: datetime
) -> DataFrame:
    """Reconstruct the table at ``as_of`` from the latest full load and changes up to that time."""
    snapshot = F.col("snapshot")
    base_snapshot = latest_snapshot(
        full_loads.where(snapshot <= as_of.strftime(SNAPSHOT_FORMAT))
    )
    base_snapshot = F.lit(base_snapshot).cast("string")
    is_effective = strict_time(F.col("timestamp")) <= timestamp_literal(as_of)
    changes = deduplicate_changes(raw_changes, layout).where(
        (snapshot >= base_snapshot) & is_effective
    )
    return apply_changes(
        full_loads.where(snapshot == base_snapshot), changes, layout
    ).select(layout.key, *layout.values, base_snapshot.alias("snapshot"), "last_seq")


def net_changes(raw_changes: DataFrame, layout: RecordSchema) -> DataFrame:
    """Collapse each snapshot's changes to one insert, update or delete per record."""
    is_delete = F.col("oper") == DELETE
    existed_before = F.col("existed")
    exists_after = F.col("record").isNotNull()
    net_oper = (
        F.when(existed_before & exists_after, UPDATE)
        .when(exists_after, INSERT)
        .when(existed_before, DELETE)
    )
    return (
        deduplicate_changes(raw_changes, layout)
        .groupBy("snapshot", layout.key)
        .agg(
            F.count("*").alias("change_count"),
            F.min("seq_number").alias("first_seq"),
            F.max("seq_number").alias("last_seq"),
            F.min_by(F.col("oper") != INSERT, "seq_number").alias("existed"),
            F.max_by(
                F.when(~is_delete, _precedence_struct(layout)), "seq_number"
            ).alias("record"),
        )
        .where(existed_before | exists_after)
        .select(
            "snapshot",
            layout.key,
            net_oper.alias("net_oper"),
            "change_count",
            "first_seq",
            "last_seq",
            *_values(layout, F.col("record")),
        )
    )


def record_history(raw_changes: DataFrame, layout: RecordSchema) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which a record was unchanged."""
    partition_by = [layout.key]
    order_by = ["seq_number"]
    record = F.col("record")
    next_change = F.col("closing")
    changes = deduplicate_changes(raw_changes, layout).select(
        layout.key,
        "seq_number",
        strict_time(F.col("timestamp")).alias("time"),
        F.when(F.col("oper") != DELETE, _precedence_struct(layout)).alias("record"),
    )
    changes = running(
        changes,
        partition_by,
        order_by,
        previous=nearest_non_null(F.struct(record)).before(),
    )
    versions = changes.where(~record.eqNullSafe(F.col("previous.record"))).drop(
        "previous"
    )
    versions = running(
        versions,
        partition_by,
        order_by,
        closing=nearest_non_null(F.struct("seq_number", "time")).after(),
    )
    return versions.where(record.isNotNull()).select(
        layout.key,
        F.col("seq_number").alias("from_seq"),
        next_change["seq_number"].alias("to_seq"),
        F.col("time").alias("valid_from"),
        next_change["time"].alias("valid_to"),
        *_values(layout, record),
        next_change.isNull().alias("is_current"),
    )


def _get_snapshot_pairs(full_loads: DataFrame) -> DataFrame:
    """Pair each ``snapshot`` except the last with its ``next_snapshot``."""
    snapshots = full_loads.select("snapshot").distinct()
    next_snapshot = nearest_non_null(F.col("snapshot")).after()
    return running(snapshots, [], ["snapshot"], next_snapshot=next_snapshot).dropna()


def _pair_consecutive_records(
    full_loads: DataFrame, snapshot_pairs: DataFrame, layout: RecordSchema
) -> DataFrame:
    """Return the ``earlier`` and ``later`` record per snapshot pair and key; null where absent."""
    exploded_pairs = snapshot_pairs.withColumn(
        "side", F.explode(F.array("snapshot", "next_snapshot"))
    )
    is_earlier = F.col("side") == F.col("snapshot")
    keyed_rows = full_loads.where(F.col(layout.key).isNotNull()).withColumnRenamed(
        "snapshot", "side"
    )
    return (
        lookup_join(keyed_rows, exploded_pairs, ["side"])
        .groupBy("snapshot", "next_snapshot", layout.key)
        .agg(
            F.max(F.when(is_earlier, _precedence_struct(layout))).alias("earlier"),
            F.max(F.when(~is_earlier, _precedence_struct(layout))).alias("later"),
        )
    )


def snapshot_diff(full_loads: DataFrame, layout: RecordSchema) -> DataFrame:
    """Compute the inserts, updates and deletes between consecutive full loads."""
    earlier, later = F.col("earlier"), F.col("later")
    oper = (
        F.when(earlier.isNull(), INSERT).when(later.isNull(), DELETE).otherwise(UPDATE)
    )
    return (
        _pair_consecutive_records(full_loads, _get_snapshot_pairs(full_loads), layout)
        .where(~earlier.eqNullSafe(later))
        .select(
            F.col("next_snapshot").alias("snapshot"),
            layout.key,
            F.col("snapshot").alias("previous_snapshot"),
            oper.alias("oper"),
            *_values(layout, F.coalesce(later, earlier)),
        )
    )


def replay_differences(
    full_loads: DataFrame, raw_changes: DataFrame, layout: RecordSchema
) -> DataFrame:
    """Replay each full load's changes and return records that differ from the next full load."""
    snapshot_pairs = _get_snapshot_pairs(full_loads)
    latest_record = F.max_by(
        F.when(F.col("oper") != DELETE, _precedence_struct(layout)), "seq_number"
    )
    group_cols = ["snapshot", "next_snapshot", layout.key]
    latest_changes = (
        lookup_join(
            deduplicate_changes(raw_changes, layout), snapshot_pairs, ["snapshot"]
        )
        .groupBy(*group_cols)
        .agg(F.count("*").alias("change_count"), latest_record.alias("changed"))
    )
    replayed = F.nvl2("change_count", "changed", "earlier")
    later = F.col("later")
    finding = (
        F.when(later.isNull(), "only_in_replay")
        .when(replayed.isNull(), "only_in_next")
        .otherwise("values_differ")
    )
    return (
        _pair_consecutive_records(full_loads, snapshot_pairs, layout)
        .join(latest_changes, group_cols, "full")
        .where(~replayed.eqNullSafe(later))
        .select(
            "snapshot",
            layout.key,
            "next_snapshot",
            finding.alias("finding"),
            coalesce_zero("change_count").alias("change_count"),
        )
    )
