"""Inspect landed files, given as rows of ``s3_key``, ``line_no`` and ``line``, before ingest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import evaluate_once, sum_if
from quayside.functions.csv_lines import (
    comparable_name,
    field_int,
    field_text_or_null,
    split_header_fields,
    is_blank,
    split_fields,
)
from quayside.functions.keys import key_folder, source_table_name, target_folder
from quayside.functions.times import format_snapshot
from quayside.operators.joins import prepare_reference_table, lookup_join
from quayside.operators.ordered import running_count, running
from quayside.operators.routing import route_to_owner
from quayside.operators.validation import (
    BAD_LINE_COLUMNS,
    expected_shape,
    find_invalid_rows,
    is_valid_shape,
    with_shapes,
)
from quayside.sources.catalog import get_declared_schemas
from quayside.workspace import checkpoint


def list_files(lines: DataFrame) -> DataFrame:
    """Return one row per file, with its first line number as ``header_no``."""
    return lines.groupBy("s3_key").agg(F.min("line_no").alias("header_no"))


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line as ``header``, along with its ``header_no``."""
    renamed = lines.withColumnsRenamed({"line_no": "header_no", "line": "header"})
    return lookup_join(renamed, list_files(lines), ["s3_key", "header_no"])


def with_table_metadata(files: DataFrame, tables: DataFrame) -> DataFrame:
    """Add the ``source_table``, ``target`` and current ``snapshot`` of each key's owning table."""
    is_cdc = F.col("is_cdc")
    return route_to_owner(files, tables).select(
        *files.columns,
        source_table_name("name", is_cdc).alias("source_table"),
        target_folder("s3_prefix", is_cdc).alias("target"),
        format_snapshot(F.col("table_snapshot")).alias("snapshot"),
    )


def get_files_with_schemas(
    files: DataFrame, tables: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return files whose table has a line-format schema, adding table metadata and ``declared``."""
    schemas = get_declared_schemas(catalog).where(F.isnull("csv_options"))
    schemas = prepare_reference_table(schemas.select("source_table", "declared"))
    return with_table_metadata(files, tables).join(schemas, "source_table")


def filter_data_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Join ``lines`` to ``files``, excluding headers and blank lines."""
    is_data = (F.col("line_no") > F.col("header_no")) & ~is_blank(F.col("line"))
    return lookup_join(lines, files, ["s3_key"]).where(is_data)


def _get_lines_with_shapes(
    lines: DataFrame, tables: DataFrame, catalog: DataFrame
) -> DataFrame:
    files = get_files_with_schemas(list_files(lines), tables, catalog)
    shape_cols = expected_shape(F.col("declared"))
    files = files.withColumns(shape_cols).select(
        "s3_key", "header_no", "source_table", *shape_cols
    )
    return with_shapes(filter_data_lines(lines, files))


def bad_lines(lines: DataFrame, tables: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return data lines that violate their file's declared schema, with the failure reason."""
    return find_invalid_rows(_get_lines_with_shapes(lines, tables, catalog)).select(
        *BAD_LINE_COLUMNS
    )


def with_normalized_names(files: DataFrame) -> DataFrame:
    """Add normalized header (``found``) and declared (``expected``) column names.

    ``found`` is null if the header is unreadable.
    """
    return files.withColumns(
        {
            "found": F.transform(split_header_fields(F.col("header")), comparable_name),
            "expected": F.transform(F.col("declared")["name"], comparable_name),
        }
    )


def header_drift(lines: DataFrame, tables: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare each file's header with its declared columns, ignoring case and surrounding spaces."""
    header_names = F.col("found")
    expected_names = F.col("expected")
    drift_status = (
        F.when(header_names.isNull(), "unreadable")
        .when(header_names == expected_names, "match")
        .when(F.sort_array(header_names) == F.sort_array(expected_names), "reordered")
        .otherwise("changed")
    )

    def format_difference(names: Column, exclude: Column) -> Column:
        return F.array_join(F.sort_array(F.array_except(names, exclude)), ",")

    return with_normalized_names(
        get_files_with_schemas(extract_file_headers(lines), tables, catalog)
    ).select(
        "s3_key",
        "source_table",
        drift_status.alias("verdict"),
        format_difference(expected_names, exclude=header_names).alias(
            "missing_columns"
        ),
        format_difference(header_names, exclude=expected_names).alias("extra_columns"),
    )


def profile_columns(
    lines: DataFrame, tables: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute null and distinct counts, ranges and lengths per declared column over valid lines."""
    is_int = F.array_contains("typed_places", F.col("place"))
    field = F.col("field")
    value_counts = (
        _get_lines_with_shapes(lines, tables, catalog)
        .where(is_valid_shape())
        .select("*", F.posexplode_outer("fields").alias("place", "field"))
        .groupBy(
            "source_table",
            "place",
            F.when(is_int, field_text_or_null(field).try_cast("int")).alias("number"),
            F.when(~is_int, field_text_or_null(field)).alias("text"),
        )
        .count()
    )
    is_null = F.col("number").isNull() & F.col("text").isNull()
    metrics = {
        "row_count": F.sum("count"),
        "null_count": sum_if(is_null, "count"),
        "distinct_count": F.count_if(~is_null),
        "min_int": F.min("number"),
        "max_int": F.max("number"),
        "max_length": F.max(F.length("text")),
    }
    columns = get_declared_schemas(catalog).select(
        "source_table", F.posexplode("declared").alias("place", "column")
    )
    return (
        value_counts.groupBy("source_table", "place")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(columns, ["source_table", "place"])
        .select("source_table", "column.ordinal", "column.name", *metrics)
        .withColumnsRenamed({"source_table": "table_name", "name": "column_name"})
    )


def infer_schemas(lines: DataFrame, tables: DataFrame, catalog: DataFrame) -> DataFrame:
    """Infer a schema for each folder whose files have no owning table or no declared schema.

    Column names come from the header of the folder's first file. Types are inferred from all data
    lines with the same field count.
    """
    files = with_table_metadata(extract_file_headers(lines), tables)
    files = lookup_join(
        files, get_declared_schemas(catalog), ["source_table"], "left_anti"
    )
    files = checkpoint(files.withColumn("folder", key_folder("s3_key")))
    folders = files.groupBy("folder").agg(F.min_by("header", "s3_key").alias("header"))
    folders = folders.select(
        "folder", split_header_fields(F.col("header")).alias("names")
    )

    field_counts = folders.select("folder", F.array_size("names").alias("width"))
    files = lookup_join(
        files.select("s3_key", "header_no", "folder"), field_counts, ["folder"]
    )
    field = F.col("field")
    column_stats = (
        filter_data_lines(lines, files)
        .withColumn("fields", evaluate_once(split_fields(F.col("line"))))
        .where(F.array_size("fields") == F.col("width"))
        .select("folder", F.posexplode("fields").alias("place", "field"))
        .groupBy("folder", "place")
        .agg(
            F.count_if(field != "").alias("value_count"),
            F.count_if(field == "").alias("null_count"),
            F.count(field_int(field)).alias("int_count"),
        )
    )
    all_ints = (F.col("value_count") > 0) & (F.col("int_count") == F.col("value_count"))
    return (
        folders.select("folder", F.posexplode("names").alias("place", "name"))
        .join(column_stats, ["folder", "place"], "left")
        .fillna(0)
        .select(
            "folder",
            (F.col("place") + 1).alias("ordinal"),
            field_text_or_null(F.col("name")).alias("column_name"),
            F.when(all_ints, "int").otherwise("string").alias("column_type"),
            "value_count",
            "null_count",
        )
    )


def _find_duplicates_by(files: DataFrame, column: str) -> DataFrame:
    """Return files with a duplicate value in ``column``, adding ``first_key`` and ``copies``."""
    groups = files.groupBy(column).agg(
        F.min("s3_key").alias("first_key"), F.count("*").alias("copies")
    )
    return lookup_join(files, groups.where(F.col("copies") > 1), [column])


def resent_files(lines: DataFrame) -> DataFrame:
    """Find duplicate files that have identical data lines in the same order.

    Files are never reassembled and line text is never shuffled. An order-independent checksum
    rules out most files. The rest are compared by a 192-bit fingerprint of each line and its rank.
    """
    data_lines = filter_data_lines(lines, list_files(lines))
    checksums = data_lines.groupBy("s3_key").agg(
        F.sum(F.hash("line")).alias("line_sum")
    )
    candidates = _find_duplicates_by(checkpoint(checksums), "line_sum").select("s3_key")

    hashes = {f"hash_{seed}": F.xxhash64(F.lit(seed), "line") for seed in range(3)}
    hashed = lookup_join(data_lines, candidates, ["s3_key"]).withColumns(hashes)
    ranked = running(
        hashed.select("s3_key", "line_no", *hashes),
        ["s3_key"],
        ["line_no"],
        rank=running_count(),
    )
    fingerprints = ranked.groupBy("s3_key").agg(
        F.count("*").alias("line_count"),
        F.array(*(F.bit_xor(F.xxhash64(name, "rank")) for name in hashes)).alias(
            "fingerprint"
        ),
    )
    return _find_duplicates_by(checkpoint(fingerprints), "fingerprint").select(
        "s3_key", "first_key", "copies", "line_count"
    )
