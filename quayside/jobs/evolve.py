"""Publish files with schema drift and evolve the catalog to match."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import storage
from quayside.functions.columns import quote_identifier, sql_text
from quayside.jobs.publish import Publisher
from quayside.operators.evolution import build_added_column_rows, detect_column_changes
from quayside.schemas import CATALOG
from quayside.session import create_local_dataframe
from quayside.sources.catalog import schema_to_columns, get_declared_schemas
from quayside.sources.published import PublishedTable
from quayside.sources.state import StateStore
from quayside.workspace import checkpoint


def _extend_catalog(state: StateStore, changes: DataFrame) -> None:
    catalog = state.read(CATALOG)
    new_columns = changes.join(catalog, ["table_name", "column_name"], "left_anti")
    state.commit(insert={CATALOG: build_added_column_rows(catalog, new_columns)})


def evolve_and_publish(
    state: StateStore, root: str, layouts: DataFrame, database: str | None = None
) -> DataFrame:
    """Extend the catalog for files from ``resolve_layouts``, then publish them by column name.

    The catalog is committed first, so an interruption before publishing only leaves null columns.
    Lines that do not match their file's header are quarantined. Returns the changes per column.
    """
    changes = checkpoint(detect_column_changes(layouts))
    state.transact(_extend_catalog, changes)
    publisher = Publisher(
        root, state.read(CATALOG), on_bad_line="skip_line", database=database
    )
    publisher.publish(layouts)
    return changes


def compute_column_completeness(
    root: str, catalog: DataFrame, feeds: DataFrame
) -> DataFrame:
    """Return the ``row_count`` and non-null ``value_count`` of every column.

    Each (``source_table``, ``target``) in ``feeds`` is read as one table using its catalog schema.
    """
    spark = catalog.sparkSession
    feed_schemas = feeds.select("source_table", "target").distinct()
    feed_schemas = feed_schemas.join(get_declared_schemas(catalog), "source_table")
    flag_dfs = [
        create_local_dataframe(
            spark, [], "table_name string, column_name string, is_filled boolean"
        )
    ]
    for table_name, target, declared_schema, *_ in feed_schemas.collect():
        table = PublishedTable(
            spark, storage.join(root, target), schema_to_columns(declared_schema)
        )
        not_null_entries = ", ".join(
            f"{sql_text(c)}, {quote_identifier(c)} IS NOT NULL" for c in table.columns
        )
        flag_dfs.append(
            table.read().selectExpr(
                sql_text(table_name), f"explode(map({not_null_entries}))"
            )
        )
    return (
        reduce(DataFrame.union, flag_dfs)
        .groupBy("table_name", "column_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("is_filled").alias("value_count"),
        )
    )
