"""Route object keys to the registry tables they belong to.

A prefix join would compare every key with every table. Instead, each key is truncated to every
folder depth in the registry and matched with an equi-join. This needs no aggregation afterwards
and works on streams. The registry is maintained manually and does not grow with the data, so the
routes are built in a single task, then measured and broadcast if they are small enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.keys import (
    CDC_SUFFIX,
    INCOMING_PREFIX,
    key_depth,
    key_folder,
    key_has_prefix,
)
from quayside.operators.joins import prepare_reference_table


def filter_active_tables(tables: DataFrame) -> DataFrame:
    return tables.where(F.col("deleted").isNull())


def route_to_owner(objects: DataFrame, tables: DataFrame) -> DataFrame:
    """Route each ``s3_key`` to its owner: the lowest-ID active table whose folders contain it."""
    return route_by_directory(objects, filter_active_tables(tables))


def find_routed_objects(objects: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the objects that match an active table, with that table's routing columns."""
    return route_to_owner(objects, tables).where(F.col("table_id").isNotNull())


def find_unrouted_objects(objects: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the objects under the incoming prefix that match no active table."""
    incoming = objects.where(key_has_prefix("s3_key", INCOMING_PREFIX))
    routed = route_to_owner(incoming, tables)
    return routed.where(F.col("table_id").isNull()).select(*objects.columns)


def route_by_directory(
    objects: DataFrame, tables: DataFrame, root: str = INCOMING_PREFIX
) -> DataFrame:
    """Route each ``s3_key`` to the lowest-ID table whose full-load or CDC folder contains it.

    Adds the table's ``table_id``, ``name``, ``s3_prefix`` and ``table_snapshot``, plus the flags
    ``is_cdc`` and ``is_marker``. Unmatched keys get null table columns and false flags.
    """
    table_prefix = F.concat(F.lit(root), "s3_prefix")
    folders = F.array(
        F.concat(table_prefix, F.lit("/")),
        F.concat(table_prefix, F.lit(f"{CDC_SUFFIX}/")),
    )
    routes = (
        tables.coalesce(1)
        .select(F.explode(folders).alias("folder"), _table_struct().alias("table"))
        .groupBy("folder")
        .agg(F.min("table").alias("table"))
    )
    joined, matches = _join_folder_routes(objects, routes)
    table = F.least(*matches) if len(matches) > 1 else matches[0]
    return classify_loads(_flatten_table_struct(joined, objects.columns, table), root)


def route_by_prefix(
    objects: DataFrame, tables: DataFrame, root: str = INCOMING_PREFIX
) -> DataFrame:
    """Route like ``route_by_directory``, but without requiring a slash after the prefix.

    Prefix ``a/T`` therefore also matches ``a/T2/``. Use this for ledgers populated with that rule.
    """
    parent_folder = key_folder(F.concat(F.lit(root), "s3_prefix"))
    sibling_tables = F.collect_list(_table_struct()).alias("tables")
    routes = (
        tables.coalesce(1).groupBy(parent_folder.alias("folder")).agg(sibling_tables)
    )
    joined, matches = _join_folder_routes(objects, routes)
    matching_tables = F.filter(
        F.flatten(F.array_compact(F.array(*matches))),
        lambda table: key_has_prefix(
            "s3_key", F.concat(F.lit(root), table["s3_prefix"])
        ),
    )
    table = F.array_min(matching_tables)
    return classify_loads(_flatten_table_struct(joined, objects.columns, table), root)


def compare_routing(objects: DataFrame, tables: DataFrame) -> DataFrame:
    """Compare each distinct key's owner with its prefix match over all tables, deleted or not."""
    keys = objects.select("s3_key").distinct()
    owners = route_to_owner(keys, tables).select(
        "s3_key", F.col("table_id").alias("owner_id")
    )
    is_mismatch = ~F.col("table_id").eqNullSafe(F.col("owner_id"))
    return route_by_prefix(owners, tables).select(
        "s3_key",
        "table_id",
        "is_cdc",
        "is_marker",
        "owner_id",
        is_mismatch.alias("differs"),
    )


def _table_struct() -> Column:
    """Return a registry row as a struct that sorts by table ID."""
    snapshot = F.col("snapshot").alias("table_snapshot")
    return F.struct(
        F.col("id").alias("table_id"), "name", "s3_prefix", snapshot, "snapshot_s3_key"
    )


def _flatten_table_struct(
    rows: DataFrame, passthrough_columns: list[str], table: Column
) -> DataFrame:
    return rows.withColumn("_table", table).select(*passthrough_columns, "_table.*")


def _join_folder_routes(
    objects: DataFrame, routes: DataFrame
) -> tuple[DataFrame, list[Column]]:
    """Left join the (folder, value) pairs in ``routes`` once per distinct folder depth."""
    routes = prepare_reference_table(routes)
    depths = routes.agg(F.collect_set(key_depth("folder"))).first()[0]
    matches = []
    for depth in sorted(depths) or [0]:
        folder_column = f"_folder_{depth}"
        match_column = f"_match_{depth}"
        prefix_length = F.length(F.substring_index("s3_key", "/", depth)) + min(
            depth, 1
        )
        join_condition = F.substring("s3_key", 1, prefix_length) == F.col(folder_column)
        objects = objects.join(
            routes.toDF(folder_column, match_column), join_condition, "left"
        )
        matches.append(F.col(match_column))
    return objects, matches


def classify_loads(routed: DataFrame, root: str = INCOMING_PREFIX) -> DataFrame:
    """Add ``is_cdc`` and ``is_marker``, checking each key only against its own table."""
    cdc_folder = F.concat(F.lit(root), "s3_prefix", F.lit(f"{CDC_SUFFIX}/"))
    marker_key = F.concat(F.lit(root), "snapshot_s3_key")
    return routed.withColumns(
        {
            "is_cdc": F.coalesce(key_has_prefix("s3_key", cdc_folder), F.lit(False)),
            "is_marker": F.coalesce(F.col("s3_key") == marker_key, F.lit(False)),
        }
    ).drop("snapshot_s3_key")
