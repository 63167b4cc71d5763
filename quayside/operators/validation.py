"""Validate CSV lines against their declared schemas, using a single query plan for all schemas.

Each line is first reduced to its shape: its field count and the positions that fail type checks.
Shapes are then compared with schemas. A file has few distinct shapes, so it is parsed only once
even when it is validated against many schemas.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.columns import evaluate_once, coalesce_zero, sum_if
from quayside.functions.csv_lines import is_blank, is_int_or_empty, split_fields
from quayside.operators.joins import lookup_join
from quayside.workspace import checkpoint

BAD_LINE_COLUMNS = (
    "s3_key",
    "line_no",
    "line",
    "source_table",
    "reason",
    "column_name",
)

# Identifies a file and how it is parsed: ``dialect`` is either empty or the source table whose
# CSV options apply.
FILE_DIALECT_COLUMNS = ["s3_key", "dialect"]

_SPLIT_COLUMNS = [*FILE_DIALECT_COLUMNS, "split_start"]
_SHAPE_COLUMNS = ["field_count", "bad_places"]
_EXPECTED_SHAPE_COLUMNS = [
    *FILE_DIALECT_COLUMNS,
    "source_table",
    "has_header",
    "width",
    "typed_places",
    "typed_names",
]
# Sentinel ``field_count`` values for blank or unparseable lines.
_BLANK, _BROKEN, _MALFORMED = 0, -1, -2


def expected_shape(declared_schema: Column) -> dict[str, Column]:
    """Return the ``width``, ``typed_places`` and ``typed_names`` used to validate against a schema."""
    typed_positions = F.transform(
        declared_schema, lambda column, index: F.when(column["kind"] != "string", index)
    )
    return {
        "width": F.size(declared_schema),
        "typed_places": F.array_compact(typed_positions),
        "typed_names": F.filter(
            declared_schema, lambda column: column["kind"] != "string"
        )["name"],
    }


def with_shapes(lines: DataFrame) -> DataFrame:
    """Add ``fields``, ``field_count`` and ``bad_places``, the ``typed_places`` with invalid values."""
    field_count = F.coalesce(F.array_size("fields"), F.lit(_BROKEN))
    invalid_positions = F.filter(
        "typed_places", lambda index: ~is_int_or_empty(F.get("fields", index))
    )
    shape = F.struct(
        F.when(is_blank(F.col("line")), _BLANK)
        .otherwise(field_count)
        .alias("field_count"),
        invalid_positions.alias("bad_places"),
    )
    return (
        lines.withColumn("fields", split_fields(F.col("line")))
        .withColumn("shape", evaluate_once(shape))
        .select(*lines.columns, "fields", "shape.*")
    )


def with_record_shapes(records: DataFrame, data_types: Sequence[str]) -> DataFrame:
    """Add shape columns like ``with_shapes``, checking parsed ``fields`` against SQL ``data_types``."""
    fields = [F.get("fields", index) for index in range(len(data_types))]
    invalid_positions = (
        F.when((field != "") & field.try_cast(data_type).isNull(), index)
        for index, (field, data_type) in enumerate(zip(fields, data_types))
    )
    field_count = F.when(F.col("is_malformed"), _MALFORMED).otherwise(len(data_types))
    shape = {
        "field_count": field_count,
        "bad_places": F.array_compact(F.array(*invalid_positions)),
    }
    return records.withColumns(shape)


def is_valid_shape() -> Column:
    """Return whether a shape has the expected field count and no type errors."""
    has_expected_width = F.col("field_count") == F.col("width")
    return has_expected_width & ~F.arrays_overlap("bad_places", "typed_places")


def is_invalid_shape() -> Column:
    """Return whether a shape fails validation. Blank lines do not count as invalid."""
    return (F.col("field_count") != _BLANK) & ~is_valid_shape()


def find_invalid_rows(
    df: DataFrame, type_error_reason: Column | str = "bad_int"
) -> DataFrame:
    """Return the rows with an invalid shape, adding the failure ``reason``.

    The reason is ``quoting``, ``malformed``, ``too_few_fields``, ``too_many_fields`` or the value
    of ``type_error_reason``. For type errors, ``column_name`` is the first invalid column.
    """
    field_count = F.col("field_count")
    width = F.col("width")
    reason = (
        F.when(field_count == _BROKEN, "quoting")
        .when(field_count == _MALFORMED, "malformed")
        .when(field_count < width, "too_few_fields")
        .when(field_count > width, "too_many_fields")
        .otherwise(type_error_reason)
    )
    first_invalid_position = F.array_min(
        F.array_intersect("bad_places", "typed_places")
    )
    column_name = F.map_from_arrays("typed_places", "typed_names")[
        first_invalid_position
    ]
    return df.where(is_invalid_shape()).withColumns(
        {"reason": reason, "column_name": F.when(field_count == width, column_name)}
    )


def count_shapes(scanned_lines: DataFrame, *extra_group_columns: str) -> DataFrame:
    """Return the line count (``lines``) and lowest line ID (``first_id``) per file split and shape."""
    return scanned_lines.groupBy(
        *_SPLIT_COLUMNS, *_SHAPE_COLUMNS, *extra_group_columns
    ).agg(F.min("line_id").alias("first_id"), F.count("*").alias("lines"))


def with_totals(files: DataFrame, shape_counts: DataFrame) -> DataFrame:
    """Add each file's ``feed``, ``good_lines``, ``bad_lines`` and ``header_id`` (header line ID).

    These are null for empty files. ``shape_counts`` is aggregated once per file and expected
    shape, regardless of how many times the file appears in ``files``.
    """
    first_split_line_id = F.when(F.col("split_start") == 0, F.col("first_id"))
    has_header = F.col("has_header")

    def count_data_lines(condition: Column) -> Column:
        return sum_if(condition, "lines") - F.min_by(
            condition & has_header, first_split_line_id
        ).cast("int")

    join_keys = [*FILE_DIALECT_COLUMNS, "width", "typed_places", "has_header"]
    totals = (
        files.select(*join_keys)
        .distinct()
        .join(shape_counts, FILE_DIALECT_COLUMNS)
        .groupBy(*join_keys, "feed")
        .agg(
            count_data_lines(is_valid_shape()).alias("good_lines"),
            count_data_lines(is_invalid_shape()).alias("bad_lines"),
            F.when(has_header, F.min(first_split_line_id))
            .otherwise(-1)
            .alias("header_id"),
        )
    )
    return files.join(totals, join_keys, "left")


def _compute_line_offsets(line_counts: DataFrame) -> DataFrame:
    """Compute the per-split ``line_offset`` that maps a ``line_id`` to a 1-based file line number."""
    preceding_splits = (
        Window.partitionBy(*FILE_DIALECT_COLUMNS)
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = (
        coalesce_zero(F.sum("lines").over(preceding_splits)) + 1 - F.col("first_id")
    )
    return (
        line_counts.groupBy(*_SPLIT_COLUMNS)
        .agg(F.min("first_id").alias("first_id"), F.sum("lines").alias("lines"))
        .select(*_SPLIT_COLUMNS, offset.alias("line_offset"))
    )


def locate_invalid_lines(
    scanned_lines: DataFrame, shape_counts: DataFrame, files: DataFrame
) -> DataFrame:
    """Return each invalid line once, attributed to the first schema it fails to match."""
    type_error_reason = F.when(F.col("dialect") == "", "bad_int").otherwise("bad_value")
    invalid_shapes = (
        find_invalid_rows(
            shape_counts.join(
                files.select(*_EXPECTED_SHAPE_COLUMNS).distinct(), FILE_DIALECT_COLUMNS
            ),
            type_error_reason,
        )
        .groupBy(*_SPLIT_COLUMNS, *_SHAPE_COLUMNS, "has_header")
        .agg(F.min(F.struct("source_table", "reason", "column_name")).alias("fault"))
        .join(_compute_line_offsets(shape_counts), _SPLIT_COLUMNS)
    )
    return (
        scanned_lines.join(invalid_shapes, [*_SPLIT_COLUMNS, *_SHAPE_COLUMNS])
        .where("line_id + line_offset > 1 OR NOT has_header")
        .selectExpr("s3_key", "line_id + line_offset AS line_no", "line", "fault.*")
    )


def number_lines(scanned_lines: DataFrame) -> DataFrame:
    """Assign a ``line_no`` to each scanned line without sorting the lines."""
    lines = checkpoint(scanned_lines).withColumn("dialect", F.lit(""))
    offsets = _compute_line_offsets(
        lines.withColumns({"first_id": F.col("line_id"), "lines": F.lit(1)})
    )
    lines_with_offsets = lookup_join(lines, offsets, _SPLIT_COLUMNS)
    return lines_with_offsets.selectExpr(
        "s3_key", "line_id + line_offset AS line_no", "line"
    )
