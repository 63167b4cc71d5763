"""Distributed listing and inspection of objects in the landing folder."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.keys import is_plain_path
from quayside.schemas import LISTING
from quayside.session import create_local_dataframe, repartition_requests
from quayside.storage import TaskFolder
from quayside.workspace import checkpoint_with_metrics

# Files with these suffixes are decompressed. All others are read as is.
COMPRESSION_SUFFIXES = (".gz", ".bz2", ".zst")

_ENTRIES_PER_BATCH = 10_000
_MAX_HEADER_BYTES = 2**20
_ENTRY_SCHEMA = f"{LISTING.ddl}, is_folder boolean"
_ARROW_ENTRY_SCHEMA = pa.schema(
    {
        "s3_key": pa.string(),
        "s3_modified": pa.timestamp("us"),
        "s3_size": pa.int64(),
        "is_folder": pa.bool_(),
    }
)


def _build_entry_batch(
    infos: Iterable[arrow_fs.FileInfo], base_path: str
) -> pa.RecordBatch:
    rows = [
        {
            "s3_key": info.path.removeprefix(base_path),
            "s3_modified": info.mtime_ns // 1000 if info.is_file else None,
            "s3_size": info.size,
            "is_folder": not info.is_file,
        }
        for info in infos
        if info.type in (arrow_fs.FileType.File, arrow_fs.FileType.Directory)
    ]
    return pa.RecordBatch.from_pylist(rows, _ARROW_ENTRY_SCHEMA)


def _list_folder_entries(
    root: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = root.open()
    folders = (
        base_path + folder
        for batch in batches
        for folder in batch["s3_key"].to_pylist()
    )
    selectors = (
        arrow_fs.FileSelector(folder, allow_not_found=True) for folder in folders
    )
    infos = (
        info for selector in selectors for info in file_system.get_file_info(selector)
    )
    for info_batch in batched(infos, _ENTRIES_PER_BATCH):
        yield _build_entry_batch(info_batch, base_path)


def scan_objects(spark: SparkSession, root: str, folder: str = "") -> DataFrame:
    """Recursively list the key, modification time and size of every file in a folder of ``root``.

    The folders at each depth are distributed across tasks. Unlike Spark's file index, the listing
    is never collected on the driver, and it includes empty and hidden files.
    """
    list_entries = partial(_list_folder_entries, TaskFolder.at(spark, root))
    folders = create_local_dataframe(spark, [[folder]], "s3_key string")
    files_by_depth = []
    while True:
        listing = folders.mapInArrow(list_entries, _ENTRY_SCHEMA)
        entries, metrics = checkpoint_with_metrics(
            listing, folders=F.count_if("is_folder")
        )
        files_by_depth.append(entries.where(~F.col("is_folder")).drop("is_folder"))
        if not metrics["folders"]:
            return reduce(DataFrame.union, files_by_depth)
        folders = repartition_requests(entries.where("is_folder").select("s3_key"))


def _find_files(
    root: TaskFolder, file_system: arrow_fs.FileSystem, base_path: str, keys: pa.Array
) -> dict[str, arrow_fs.FileInfo]:
    valid_keys = [
        key for key in keys.drop_null().unique().to_pylist() if root.can_hold(key)
    ]
    infos = file_system.get_file_info([base_path + key for key in valid_keys])
    return {
        key: info for key, info in zip(valid_keys, infos, strict=True) if info.is_file
    }


def look_up_objects(keys: DataFrame, root: str) -> DataFrame:
    """Return ``scan_objects`` metadata for each given ``s3_key`` that is a file under ``root``."""
    folder = TaskFolder.at(keys.sparkSession, root)

    def fetch_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = folder.open()
        for batch in batches:
            yield _build_entry_batch(
                _find_files(folder, file_system, base_path, batch["s3_key"]).values(),
                base_path,
            )

    requests = keys.select("s3_key").where(is_plain_path("s3_key")).distinct()
    return (
        repartition_requests(requests)
        .mapInArrow(fetch_metadata, _ENTRY_SCHEMA)
        .drop("is_folder")
    )


def open_decompressed(file_system: arrow_fs.FileSystem, path: str) -> pa.NativeFile:
    return file_system.open_input_stream(
        path, "detect" if path.endswith(COMPRESSION_SUFFIXES) else None
    )


def _is_corrupt_archive(file_system: arrow_fs.FileSystem, path: str) -> bool:
    if not path.endswith(COMPRESSION_SUFFIXES):
        return False
    with open_decompressed(file_system, path) as reader:
        try:
            while reader.read_buffer(2**20).size:
                pass
        except OSError:
            return True
    return False


def _read_first_line(file_system: arrow_fs.FileSystem, path: str) -> str:
    with io.BufferedReader(open_decompressed(file_system, path)) as reader:
        return (
            reader.readline(_MAX_HEADER_BYTES)
            .decode(errors="replace")
            .removesuffix("\n")
        )


def inspect_files(
    files: DataFrame, root: str, include_header: Column | bool = False
) -> DataFrame:
    """Add the current ``s3_size`` of each ``s3_key``, or null if it is not a file under ``root``.

    ``is_damaged`` flags corrupt compressed files, any one of which would fail an entire scan.
    Where ``include_header`` is true, the file's first line is returned as ``header``.
    """
    folder = TaskFolder.at(files.sparkSession, root)

    def inspect_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_system, base_path = folder.open()
        for batch in batches:
            keys = batch["_plain_key"].to_pylist()
            info_by_key = _find_files(
                folder, file_system, base_path, batch["_plain_key"]
            )
            corrupt_keys = {
                key
                for key in info_by_key
                if _is_corrupt_archive(file_system, base_path + key)
            }
            header_keys = (
                info_by_key.keys()
                & batch["_plain_key"].filter(batch["_wants_header"]).to_pylist()
            )
            headers = {
                key: _read_first_line(file_system, base_path + key)
                for key in header_keys - corrupt_keys
            }
            sizes = [
                info_by_key[key].size if key in info_by_key else None for key in keys
            ]
            yield (
                batch.drop_columns(["_plain_key", "_wants_header"])
                .append_column("s3_size", pa.array(sizes, pa.int64()))
                .append_column(
                    "is_damaged",
                    pa.array([key in corrupt_keys for key in keys], pa.bool_()),
                )
                .append_column("header", pa.array(map(headers.get, keys), pa.string()))
            )

    added_fields = StructType.fromDDL(
        "s3_size bigint, is_damaged boolean, header string"
    )
    plain_key = F.when(is_plain_path("s3_key"), F.col("s3_key"))
    requests = files.withColumns(
        {"_plain_key": plain_key, "_wants_header": F.lit(include_header)}
    )
    return repartition_requests(requests).mapInArrow(
        inspect_partition, StructType([*files.schema, *added_fields])
    )
