"""The catalog of declared CSV schemas.

Files use the strict line format, where each column is a 32-bit ``int`` or a string, unless their
table declares options for Spark's CSV reader.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.schemas import CATALOG
from quayside.session import create_local_dataframe

# Ordered mapping of column names to SQL types.
type Columns = Mapping[str, str]

# Metadata columns that precede the table's data columns in a CDC file.
CHANGE_COLUMNS = {"seq": "string", "oper": "string", "timestamp": "string"}


def build_catalog(
    spark: SparkSession,
    schemas: Mapping[str, Columns],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build catalog rows for schemas declared in code, all with the same reader ``options``."""
    data_types = {
        data_type for columns in schemas.values() for data_type in columns.values()
    }
    needs_csv_reader = options or data_types - {"int", "string"}
    csv_options = json.dumps(dict(options or {})) if needs_csv_reader else None
    rows = [
        (table_name, ordinal, name, data_type, csv_options, False)
        for table_name, columns in schemas.items()
        for ordinal, (name, data_type) in enumerate(columns.items(), 1)
    ]
    return create_local_dataframe(spark, rows, CATALOG.ddl)


def get_declared_schemas(catalog: DataFrame) -> DataFrame:
    """Return one row per ``source_table``, with sorted (ordinal, name, kind) in ``declared``.

    Each row also includes the table's ``csv_options`` and its ``added_columns`` count.
    """
    is_typed = (F.col("column_type") == "int") | F.col("csv_options").isNotNull()
    data_type = F.when(is_typed, F.col("column_type")).otherwise("string")
    column_struct = F.struct(
        "ordinal", F.col("column_name").alias("name"), data_type.alias("kind")
    )
    # Coalesce to avoid a shuffle: the catalog is hand-maintained and does not grow with the data.
    return (
        catalog.coalesce(1)
        .groupBy(F.col("table_name").alias("source_table"))
        .agg(
            F.sort_array(F.collect_set(column_struct)).alias("declared"),
            F.max("csv_options").alias("csv_options"),
            F.count_if("is_added").alias("added_columns"),
        )
    )


def schema_to_columns(schema: Sequence[tuple[int, str, str]]) -> dict[str, str]:
    """Map column names to types. Duplicates get an ordinal suffix as Parquet needs unique names."""
    columns: dict[str, str] = {}
    for ordinal, name, data_type in schema:
        while name.lower() in map(str.lower, columns):
            name = f"{name}_{ordinal}"
        columns[name] = data_type
    return columns


def merge_schemas(schemas: Iterable[Columns]) -> dict[str, str]:
    """Merge schemas by case-insensitive column name, falling back to string on type conflicts."""
    merged: dict[str, tuple[str, str]] = {}
    for columns in schemas:
        for name, data_type in columns.items():
            existing_name, existing_type = merged.get(name.lower(), (name, data_type))
            merged[name.lower()] = (
                existing_name,
                data_type if data_type == existing_type else "string",
            )
    return dict(merged.values())
