"""Hive-style partition paths, and helpers for inspecting partition directories on executors."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import sql_text
from quayside.schemas import PARTITION_COLUMNS
from quayside.session import repartition_requests
from quayside.storage import MAX_FILE_NAME_LENGTH, TaskFolder

# Partition path encoding: the placeholder for empty values and the characters to percent-encode.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED_CHARS_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")


def partition_path(partition: Mapping[str, str]) -> str:
    """Return a partition's path relative to the table root."""

    def escape_value(value: str) -> str:
        return (
            _ESCAPED_CHARS_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
            or _HIVE_DEFAULT_PARTITION
        )

    return "/".join(
        f"{name}={escape_value(value)}" for name, value in partition.items()
    )


def partition_at(folder: str) -> dict[str, str]:
    """Parse a path built by ``partition_path``. Non-partition paths return an empty dict."""
    pairs = (segment.split("=", 1) for segment in folder.split("/") if "=" in segment)
    return {
        name: "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)
        for name, value in pairs
    }


def partition_spec(partition: Mapping[str, str]) -> str:
    """Format a partition as a SQL ``PARTITION (...)`` clause."""
    pairs = (
        f"{name} = {sql_text(value or _HIVE_DEFAULT_PARTITION)}"
        for name, value in partition.items()
    )
    return f"PARTITION ({', '.join(pairs)})"


def has_valid_name_lengths() -> Column:
    """Check that all ``target`` and partition directory names are within the length limit."""
    partition_lengths = [
        len(name)
        + 1
        + F.octet_length(name)
        + 2 * F.regexp_count(name, F.lit(_ESCAPED_CHARS_PATTERN.pattern))
        for name in PARTITION_COLUMNS
    ]
    max_target_length = F.array_max(F.transform(F.split("target", "/"), F.octet_length))
    return F.greatest(max_target_length, *partition_lengths) <= MAX_FILE_NAME_LENGTH


def list_data_files(
    file_system: arrow_fs.FileSystem, folder: str
) -> list[arrow_fs.FileInfo]:
    """List a partition's data files, skipping empty and hidden files as Spark does."""
    infos = file_system.get_file_info(
        arrow_fs.FileSelector(folder, allow_not_found=True)
    )
    return [
        info
        for info in infos
        if info.size and not info.base_name.startswith(("_", "."))
    ]


def partition_row_counts(partitions_df: DataFrame, root: str) -> DataFrame:
    """Return each non-empty ``target`` partition with its ``row_count`` from Parquet footers."""
    root_folder = TaskFolder.at(partitions_df.sparkSession, root)
    partition_cols = partitions_df.drop("target").columns

    def add_row_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = root_folder.open()

        def count_rows(partition: dict[str, str]) -> int:
            folder = (
                base_path
                + partition["target"]
                + partition_path({name: partition[name] for name in partition_cols})
            )
            paths = (info.path for info in list_data_files(file_system, folder))
            return sum(
                pq.read_metadata(path, filesystem=file_system).num_rows
                for path in paths
            )

        for batch in batches:
            counts = pa.array(map(count_rows, batch.to_pylist()), pa.int64())
            yield batch.append_column("row_count", counts)

    schema = f"{partitions_df.schema.toNullable().toDDL()}, row_count bigint"
    return (
        repartition_requests(partitions_df)
        .mapInArrow(add_row_counts, schema)
        .where(F.col("row_count") > 0)
    )
