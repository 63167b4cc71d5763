"""Handle schema evolution of a feed based on its file headers.

The catalog is append-only, so older partitions stay readable alongside newer ones:

- a declared name at a different position is a **moved** column;
- an unknown name at the position of a declared one is a **renamed** column, which keeps its declared
  name and type, but only if nothing else moved or was added: a wrong guess would mix two columns;
- any other unknown name is an **added** column, appended as a string and null in older partitions;
- a missing declared name is a **dropped** column, null in the files that lack it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.file_checks import with_normalized_names
from quayside.schemas import CATALOG


def _index_of(values: Column, value: Column) -> Column:
    """Return the zero-based index of ``value``, or -1 if it is absent."""
    return F.array_position(values, value).cast("int") - 1


def resolve_layouts(files: DataFrame) -> DataFrame:
    """Add ``field_names``, which maps each field in a file's ``header`` to a column name.

    It is null if the file should be read in ``declared`` order, because its header either matches
    the schema or is invalid (unreadable, empty or duplicate names, or no declared names).
    """
    header_names = F.col("found")
    expected_names = F.col("expected")
    declared_names = F.col("declared")["name"]

    mismatched_names = F.filter(
        header_names, lambda name, index: ~name.eqNullSafe(F.get(expected_names, index))
    )

    def resolve_column_name(name: Column, index: Column) -> Column:
        name_match = F.get(declared_names, _index_of(expected_names, name))
        position_match = F.when(
            F.size(mismatched_names) == 1, F.get(declared_names, index)
        )
        return F.coalesce(name_match, position_match, name)

    is_valid_header = (
        (F.array_distinct(header_names) == header_names)
        & ~F.array_contains(header_names, "")
        & F.arrays_overlap(header_names, expected_names)
    )
    field_names = F.when(
        is_valid_header & (header_names != expected_names),
        F.transform(header_names, resolve_column_name),
    )
    return with_normalized_names(files).withColumn("field_names", field_names)


def with_compatible_layouts(files: DataFrame) -> DataFrame:
    """Fill in ``field_names`` from the ``header`` for backward compatibility with older layouts.

    A header containing only declared columns is mapped by name. One that provides only a field
    count maps to the leading columns, provided the rest are all among the ``added_columns``.
    """
    field_names = F.col("field_names")
    declared_names = F.col("declared")["name"]
    field_count = F.size("found")
    only_added_missing = (F.size(declared_names) - field_count).between(
        1, F.col("added_columns")
    )
    by_position = F.when(
        field_names.isNull() & only_added_missing,
        F.slice(declared_names, 1, field_count),
    )
    by_name = F.when(
        F.size(F.array_except(field_names, declared_names)) == 0, field_names
    )
    layouts = resolve_layouts(files.withColumnRenamed("field_names", "_given"))
    layouts = layouts.withColumn(
        "field_names", F.coalesce("_given", by_name, by_position)
    )
    return layouts.select(*files.columns)


def _declared_positions() -> Column:
    """Map ``field_names`` to their declared indexes. Leading columns may duplicate a name."""
    declared_names = F.col("declared")["name"]
    field_names = F.col("field_names")
    return F.transform(
        field_names,
        lambda name, index: F.when(
            F.get(declared_names, index) == name, index
        ).otherwise(_index_of(declared_names, name)),
    )


def columns_in_file_order() -> Column:
    """Return a file's ``declared`` columns, selected and ordered by its ``field_names``."""
    file_columns = F.transform(
        _declared_positions(), lambda index: F.get("declared", index)
    )
    return F.coalesce(file_columns, "declared")


def field_positions() -> Column:
    """Return each ``declared`` column's index in the file; null if the file matches the schema."""
    positions = F.transform(
        "declared", lambda _, index: _index_of(_declared_positions(), index)
    )
    return F.when(F.col("field_names") != F.col("declared")["name"], positions)


def detect_column_changes(layouts: DataFrame) -> DataFrame:
    """Count the files that add, drop, rename or move each column of feeds with schema changes."""
    field_names = F.col("field_names")
    declared_names = F.col("declared")["name"]
    name = F.col("column_name")
    file_index = _index_of(field_names, name)
    declared_index = _index_of(declared_names, name)
    is_matched = (file_index >= 0) & (declared_index >= 0)
    is_renamed = is_matched & (
        F.get("found", file_index) != F.get("expected", declared_index)
    )
    return (
        layouts.where(field_names.isNotNull())
        .withColumn(
            "column_name", F.explode(F.array_union(declared_names, field_names))
        )
        .groupBy(F.col("source_table").alias("table_name"), "column_name")
        .agg(
            F.count_if(declared_index < 0).alias("added_files"),
            F.count_if(file_index < 0).alias("dropped_files"),
            F.count_if(is_renamed).alias("renamed_files"),
            F.count_if(is_matched & (file_index != declared_index)).alias(
                "moved_files"
            ),
        )
    )


def build_added_column_rows(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Build catalog rows for the added columns reported by ``detect_column_changes``."""
    last_ordinals = catalog.groupBy("table_name").agg(
        F.max("ordinal").alias("last_ordinal")
    )
    rank = F.row_number().over(Window.partitionBy("table_name").orderBy("column_name"))
    return (
        changes.where(F.col("added_files") > 0)
        .join(last_ordinals, "table_name")
        .withColumns(
            {"ordinal": F.col("last_ordinal") + rank, "column_type": F.lit("string")}
        )
        .withColumns({"csv_options": F.lit(None), "is_added": F.lit(True)})
        .select(*CATALOG.columns)
    )
