"""Helpers for object keys and the table names and paths derived from them.

Keys are compared literally: matching is case-sensitive and has no wildcards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bucket layout and catalog naming conventions.
INCOMING_PREFIX = "incoming/"
OUTPUT_PREFIX = "output/"
CDC_SUFFIX = "__cdc"
TARGET_SUFFIX = ".parquet/"
SOURCE_TABLE_PREFIX = "incoming__"
PUBLISHED_TABLE_PREFIX = "published__"


def key_has_prefix(key: Column | str, prefix: Column | str) -> Column:
    """Check whether the key starts with ``prefix``, given as a column or a string literal."""
    return F.startswith(key, F.lit(prefix))


def key_basename(key: Column | str) -> Column:
    """Return the text after the key's last slash, which is empty for a trailing slash."""
    return F.substring_index(key, "/", -1)


def key_folder(key: Column | str) -> Column:
    """Return the key up to and including its last slash."""
    return F.left(key, F.length(key) - F.length(key_basename(key)))


def key_depth(key: Column | str) -> Column:
    """Count the slashes in the key."""
    return F.length(key) - F.length(F.replace(key, F.lit("/")))


def key_ancestors(key: Column | str) -> Column:
    """Return all ancestor directories of the key, starting with the root (an empty string)."""
    segments = F.split(key, "/")
    return F.transform(
        segments,
        lambda _, depth: F.array_join(
            F.array_append(F.slice(segments, 1, depth), ""), "/"
        ),
    )


def is_plain_path(key: Column | str) -> Column:
    """Check whether the key is a normalized relative path that cannot escape its root directory."""
    return ~F.rlike(key, F.lit(r"\A/|//|(\A|/)\.\.?(/|\z)|\x00"))


def object_uri(bucket: Column | str, key: Column | str) -> Column:
    return F.concat(F.lit("s3://"), bucket, F.lit("/"), key)


def _cdc_suffix(is_cdc: Column) -> Column:
    return F.when(is_cdc, CDC_SUFFIX).otherwise("")


def source_table_name(name: Column | str, is_cdc: Column) -> Column:
    """Return the catalog name for a table's full-load or CDC source files."""
    return F.concat(F.lit(SOURCE_TABLE_PREFIX), name, _cdc_suffix(is_cdc))


def target_folder(prefix: Column | str, is_cdc: Column) -> Column:
    """Return the output directory for a table's full-load or CDC data."""
    return F.concat(
        F.lit(OUTPUT_PREFIX), prefix, _cdc_suffix(is_cdc), F.lit(TARGET_SUFFIX)
    )


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes, preserving plus signs."""
    decoded = F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.when(text.contains("%"), decoded).otherwise(text)


def key_from_file_path(
    qualified_root: str, path_col: str = "_metadata.file_path"
) -> Column:
    """Return the object key of the row's source file, relative to the root."""
    return F.substr(
        percent_decode(F.col(path_col)), F.lit(len(qualified_root.rstrip("/")) + 2)
    )
