"""Build job requests from ledger rows, and decode requests back into rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import messages
from quayside.functions.columns import evaluate_once, coalesce_zero
from quayside.functions.keys import (
    key_basename,
    object_uri,
    source_table_name,
    target_folder,
)
from quayside.functions.messages import ENTRY_FIELDS, JobEnv
from quayside.functions.times import format_snapshot, settle_cutoff, time_bucket
from quayside.operators.batching import BYTE_LIMIT, assign_batches
from quayside.operators.joins import prepare_reference_table
from quayside.operators.ordered import running_count, running, total
from quayside.schemas import READY

# Wait this long before dispatching a file, so that its full-load marker has time to arrive.
SETTLE_TIME = timedelta(seconds=30)
MAX_BATCHES = 10
DISPATCH_ORDER = ("s3_modified", "load_s3_key", "load_id")

type SnapshotFrom = Literal["table", "load"]


def filter_ready_loads(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("status") == READY)


def settled_loads(
    loads: DataFrame, now: datetime, settle_time: timedelta = SETTLE_TIME
) -> DataFrame:
    """Return the loads whose file is strictly older than ``settle_time``."""
    return loads.where(F.col("s3_modified") < settle_cutoff(now, settle_time))


def join_loads_to_tables(loads: DataFrame, tables: DataFrame) -> DataFrame:
    """Add the table's ``name``, ``s3_prefix`` and ``table_snapshot``, dropping unmatched loads."""
    table_metadata = tables.select(
        "id", "name", "s3_prefix", "snapshot"
    ).withColumnsRenamed({"id": "table_id", "snapshot": "table_snapshot"})
    return loads.join(prepare_reference_table(table_metadata), "table_id")


def build_manifest(
    joined_loads: DataFrame,
    snapshot_from: SnapshotFrom = "table",
    kept: Sequence[str] = (),
) -> DataFrame:
    """Convert loads already joined to their tables into job request entries.

    By default each load uses its table's current snapshot, which also covers files that arrived
    just before their marker. With ``snapshot_from="load"`` it uses the snapshot assigned at
    registration. ``kept`` lists extra columns to pass through.
    """
    snapshot_column = {"table": "table_snapshot", "load": "snapshot"}[snapshot_from]
    return joined_loads.select(
        "name",
        "s3_prefix",
        format_snapshot(F.col(snapshot_column)).alias("snapshot"),
        F.col("id").alias("load_id"),
        F.col("s3_key").alias("load_s3_key"),
        coalesce_zero("s3_size").alias("load_size"),
        F.col("is_cdc").alias("load_is_cdc"),
        "table_id",
        "s3_modified",
        *kept,
    )


def build_due_manifest(
    ledger: DataFrame,
    tables: DataFrame,
    now: datetime,
    settle_time: timedelta = SETTLE_TIME,
    snapshot_from: SnapshotFrom = "table",
) -> DataFrame:
    """Build the manifest of all ready, settled loads that belong to a registered table."""
    due_loads = settled_loads(filter_ready_loads(ledger), now, settle_time)
    return build_manifest(join_loads_to_tables(due_loads, tables), snapshot_from)


def order_loads(manifest: DataFrame) -> DataFrame:
    """Add a zero-based ``queue_position`` and ``bytes_ahead``, the total size of earlier loads."""
    aggregates = {
        "queue_position": running_count().before(),
        "bytes_ahead": total(F.col("load_size")).before(),
    }
    return running(manifest, [], DISPATCH_ORDER, **aggregates).fillna(
        0, list(aggregates)
    )


def queue_head_filter(
    manifest: DataFrame, num_batches: int, byte_limit: int = BYTE_LIMIT
) -> Column:
    """Return a predicate that selects enough of the oldest loads to fill ``num_batches``.

    Sizes are summed per minute to avoid sorting the loads. With each size capped at ``byte_limit``,
    a batch totals less than twice the limit. The first batches are therefore complete by the minute
    in which the cumulative size reaches twice the limit per batch.
    """
    minute = time_bucket(F.col("s3_modified"), timedelta(minutes=1))
    minute_totals = manifest.groupBy(minute.alias("minute")).agg(
        F.sum(F.least("load_size", F.lit(byte_limit))).alias("bytes")
    )
    minute_totals = running(minute_totals, [], ["minute"], so_far=total(F.col("bytes")))
    cutoff_candidates = minute_totals.where(
        F.col("so_far") >= 2 * num_batches * byte_limit
    )
    cutoff_minute = cutoff_candidates.agg(F.min("minute")).first()[0]
    return F.lit(True) if cutoff_minute is None else minute <= cutoff_minute


def batch_manifest(
    manifest: DataFrame,
    byte_limit: int = BYTE_LIMIT,
    by: Sequence[str] = (),
    max_loads: int | None = None,
) -> DataFrame:
    """Split the manifest into batches, oldest file first, closing each once it hits ``byte_limit``.

    ``max_loads`` caps the loads per batch by giving each load a minimum weight of
    ``ceil(byte_limit / max_loads)``.
    """
    if max_loads is None:
        return assign_batches(manifest, "load_size", DISPATCH_ORDER, byte_limit, by)
    weight = F.greatest("load_size", F.lit(-(-byte_limit // max_loads)))
    weighted = manifest.withColumn("_weight", weight)
    return assign_batches(weighted, "_weight", DISPATCH_ORDER, byte_limit, by).drop(
        "_weight"
    )


def limit_batches(
    batched: DataFrame, max_batches: int | None = MAX_BATCHES
) -> DataFrame:
    """Return the loads in the first ``max_batches`` batches, or all loads if it is None."""
    return (
        batched
        if max_batches is None
        else batched.where(F.col("batch_id") < max_batches)
    )


def collect_batches(batched: DataFrame) -> DataFrame:
    """Aggregate to one row per batch, with its totals and ``entries`` sorted by position."""
    indexed_entry = F.struct("position", F.struct(*ENTRY_FIELDS).alias("entry"))
    return batched.groupBy("batch_id").agg(
        F.count("*").alias("load_count"),
        F.sum("load_size").alias("total_bytes"),
        F.min_by("load_id", "position").alias("first_load_id"),
        F.max_by("load_id", "position").alias("last_load_id"),
        F.sort_array(F.collect_list(indexed_entry))["entry"].alias("entries"),
    )


def encode_manifest(batched: DataFrame, env: JobEnv) -> DataFrame:
    """Return one row per batch, with its totals and the encoded ``envelope`` for the ingest job."""
    envelope = messages.encode_envelope(env, F.col("entries"))
    return collect_batches(batched).withColumn("envelope", envelope).drop("entries")


def fill_load_defaults(entries: DataFrame) -> DataFrame:
    return entries.fillna({"load_size": 0, "load_is_cdc": False})


def decode_manifest(runs: DataFrame) -> DataFrame:
    """Explode each ``envelope`` into one row per entry, preserving the run's other columns.

    Adds the entry's fields, its zero-based ``position``, ``database_name`` and ``bucket``.
    """
    run_columns = [name for name in runs.columns if name != "envelope"]
    parsed_envelope = F.col("_parts")
    env = F.col("_env")
    entries = F.posexplode(messages.parse_entries(parsed_envelope["input"]))
    return fill_load_defaults(
        runs.select(
            *run_columns,
            evaluate_once(messages.parse_envelope(F.col("envelope"))).alias("_parts"),
        )
        .withColumn("_env", messages.parse_env(parsed_envelope["env"]))
        .select(*run_columns, env, entries.alias("position", "_entry"))
        .select(
            *run_columns,
            F.col("position").cast("bigint"),
            "_entry.*",
            env[messages.DATABASE_FIELD].alias("database_name"),
            env[messages.BUCKET_FIELD].alias("bucket"),
        )
    )


def resolve_targets(entries: DataFrame) -> DataFrame:
    """Add each entry's ``source_table``, ``target`` folder and partition ``identifier``."""
    is_cdc = F.col("load_is_cdc")
    return entries.withColumns(
        {
            "source_table": source_table_name("name", is_cdc),
            "target": target_folder("s3_prefix", is_cdc),
            "identifier": key_basename("load_s3_key"),
        }
    )


def resolve_locations(entries: DataFrame) -> DataFrame:
    """Apply ``resolve_targets`` and add the ``input_path`` and ``output_path`` in ``bucket``."""
    return resolve_targets(entries).withColumns(
        {
            "input_path": object_uri("bucket", "load_s3_key"),
            "output_path": object_uri("bucket", "target"),
        }
    )


def list_keys_by_prefix(joined_loads: DataFrame) -> DataFrame:
    """Return each key with its sorted ``position`` in its prefix and the prefix's ``key_count``."""
    ranked = running(
        joined_loads.select("s3_prefix", "s3_key", "id"),
        by=["s3_prefix"],
        order=["s3_key", "id"],
        rank=running_count(),
        key_count=running_count().overall(),
    )
    return ranked.select(
        "s3_prefix", (F.col("rank") - 1).alias("position"), "s3_key", "key_count"
    )


def _json_string(column_name: str) -> Column:
    json_array = F.to_json(F.array(column_name))
    return F.substring(json_array, 2, F.length(json_array) - 2)


def build_prefix_request_lines(keys: DataFrame) -> DataFrame:
    """Render each prefix's JSON request file as one row per key, to avoid collecting the keys."""
    position = F.col("position")
    header = F.format_string(
        '{"prefix": %s, "loadObjectKeys": [\n', _json_string("s3_prefix")
    )
    line = F.concat(
        F.when(position == 0, header).otherwise(""),
        _json_string("s3_key"),
        F.when(position == F.col("key_count") - 1, "]}").otherwise(","),
    )
    file_name = F.concat(F.sha2("s3_prefix", 256), F.lit(".json"))
    return keys.select(
        file_name.alias("s3_key"), position.alias("line_no"), line.alias("line")
    )
