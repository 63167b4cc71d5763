"""Read landing files through Spark's file sources, regardless of file name.

Spark skips names that start with ``_`` or ``.``, treats a colon as a URI scheme separator, and
infers the codec from the file extension. Affected files are listed separately and read from
temporary copies with safe names.
"""

from __future__ import annotations

import hashlib
import re
import shutil
import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import storage
from quayside.functions.keys import key_from_file_path
from quayside.session import foreach_partition_arrow, create_local_dataframe, many_files
from quayside.sources.landing import (
    COMPRESSION_SUFFIXES,
    inspect_files,
    open_decompressed,
    scan_objects,
)
from quayside.storage import TaskFolder
from quayside.workspace import scratch_path

# Without this, a file stream ignores files that are a week older than the newest one it has seen.
NO_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "100000d"}

# File extensions that Hadoop or Spark map to a compression codec.
_CODEC_SUFFIX_PATTERN = (
    r"(?i)\.(gz|gzip|bz2|zst|zstd|deflate|snappy|lz4|lzo|lzo_deflate|br)$"
)
# In-progress files written by Hadoop or ``whole_file``, and Hadoop checksum files.
_AUXILIARY_FILE_PATTERN = r"(\._COPYING_|(\A|/)\.([0-9a-f]{32}\.draft|[^/]*\.crc))\z"
_BYTES_PER_READ = 2**20

# A function that reads the given paths with a Spark file source.
type Scan = Callable[[list[str]], DataFrame]


class FileSplit(NamedTuple):
    """A byte range of a file that can be read independently when prefixed with ``lead``."""

    s3_key: str
    start: int
    end: int
    lead: str


def with_line_ids(lines_df: DataFrame) -> DataFrame:
    """Add a ``line_id`` that is consecutive within each split. Apply directly to a file scan."""
    return lines_df.withColumn("line_id", F.monotonically_increasing_id())


def read_files(
    spark: SparkSession,
    root: str,
    keys: Iterable[str],
    scratch_dir: str,
    scan: Scan,
    pieces: Sequence[FileSplit] = (),
) -> DataFrame:
    """Read one or more files by key, ignoring duplicate keys. Copies are staged in ``scratch_dir``.

    Adds ``s3_key``, ``split_start`` (the split's byte offset) and ``line_id`` to each row.
    Files listed in ``pieces`` are read from staged copies of those byte ranges, one per split.
    """

    def read_with_metadata(folder: str, names: Iterable[str]) -> DataFrame:
        paths = [storage.literal_path(storage.join(folder, name)) for name in names]
        return with_line_ids(_with_file_metadata(scan(paths), folder))

    keys = sorted(set(keys) - {split.s3_key for split in pieces})
    scannable_keys = list(filter(_is_scannable, keys))
    dfs = [read_with_metadata(root, scannable_keys)] if scannable_keys else []
    if aliases := {_hash_key(key): key for key in keys if not _is_scannable(key)}:
        aliases_df = create_local_dataframe(
            spark, aliases.items(), "_alias string, s3_key string"
        )
        foreach_partition_arrow(
            aliases_df,
            partial(
                _copy_files,
                TaskFolder.at(spark, root),
                TaskFolder.at(spark, scratch_dir),
            ),
        )
        staged_df = read_with_metadata(scratch_dir, aliases).withColumnRenamed(
            "s3_key", "_alias"
        )
        dfs.append(staged_df.join(aliases_df, "_alias").drop("_alias"))
    if pieces:
        aliased_splits = [(f"{uuid.uuid4().hex}.zst", *split) for split in pieces]
        schema = "_alias string, s3_key string, split_start bigint, _end bigint, _lead string"
        splits_df = create_local_dataframe(spark, aliased_splits, schema)
        folders = TaskFolder.at(spark, root), TaskFolder.at(spark, scratch_dir)
        foreach_partition_arrow(splits_df, partial(_copy_splits, *folders))
        staged_df = read_with_metadata(
            scratch_dir, (alias for alias, *_ in aliased_splits)
        ).withColumnRenamed("s3_key", "_alias")
        joined_df = staged_df.drop("split_start").join(F.broadcast(splits_df), "_alias")
        dfs.append(joined_df.drop("_alias", "_end", "_lead"))
    return reduce(DataFrame.unionByName, dfs)


def read_lines(
    spark: SparkSession, root: str, keys: Iterable[str], scratch_dir: str
) -> DataFrame:
    """Read text with ``read_files``, one row per ``line``, splitting only on line feeds."""
    return read_files(spark, root, keys, scratch_dir, partial(_lines, spark.read))


def list_skipped_files(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Return the ``s3_key`` of each data file under ``folder`` that ``stream_lines`` skips."""
    files_df = scan_objects(spark, root, folder).select("s3_key")
    return files_df.where(_needs_separate_read(folder) & ~is_auxiliary_file())


def is_auxiliary_file() -> Column:
    """Check whether ``s3_key`` is an in-progress or checksum file rather than a data file."""
    return F.col("s3_key").rlike(_AUXILIARY_FILE_PATTERN)


def append_file_lines(lines_df: DataFrame, files_df: DataFrame, root: str) -> DataFrame:
    """Add line IDs to ``lines_df`` and append the lines of the readable files in ``files_df``.

    The file list is collected to the driver, so it should be small.
    """
    spark = files_df.sparkSession
    readable_df = inspect_files(files_df, root).where(
        "s3_size IS NOT NULL AND NOT is_damaged"
    )
    if files_df.isEmpty() or not (
        keys := [row.s3_key for row in readable_df.collect()]
    ):
        return with_line_ids(lines_df)
    extra_lines_df = read_lines(spark, root, keys, scratch_path(spark, "copies"))
    return with_line_ids(lines_df).unionByName(extra_lines_df)


def scan_folder(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Read all files under a folder of ``root``, with the same output as ``read_lines``."""
    with many_files(spark):
        lines_df = _read_folder_lines(spark.read, root, folder)
    return append_file_lines(lines_df, list_skipped_files(spark, root, folder), root)


def stream_lines(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Stream lines from files arriving under ``folder``, except those in ``list_skipped_files``."""
    return _read_folder_lines(
        spark.readStream.options(**NO_MAX_FILE_AGE_OPTIONS), root, folder
    )


def _lines(reader, paths: str | list[str], **options: bool) -> DataFrame:
    return reader.schema("line string").text(paths, lineSep="\n", **options)


def _read_folder_lines(reader, root: str, folder: str) -> DataFrame:
    path = storage.literal_path(storage.join(root, folder))
    # The file path filter is pushed down, so excluded files are never opened.
    return _with_file_metadata(
        _lines(reader, path, recursiveFileLookup=True), root
    ).where(~_needs_separate_read(folder))


def _with_file_metadata(df: DataFrame, root: str) -> DataFrame:
    key = key_from_file_path(storage.qualify_path(df.sparkSession, root)).alias(
        "s3_key"
    )
    return df.select(key, F.col("_metadata.file_block_start").alias("split_start"), "*")


def _needs_separate_read(folder: str) -> Column:
    """Check whether a scan of the whole folder would skip the file or could fail on it."""
    relative_path = F.substr("s3_key", F.lit(len(folder) + 1))
    return relative_path.rlike(r"(\A|/)[_.]|:") | relative_path.rlike(
        _CODEC_SUFFIX_PATTERN
    )


def _is_scannable(key: str) -> bool:
    name = key.rpartition("/")[2]
    if name.startswith(("_", ".")) or name.endswith("._COPYING_") or ":" in key:
        return False
    return name.endswith(COMPRESSION_SUFFIXES) or not re.search(
        _CODEC_SUFFIX_PATTERN, name
    )


def _hash_key(key: str) -> str:
    return hashlib.sha256(key.encode()).hexdigest()


def _copy_files(
    source: TaskFolder, destination: TaskFolder, aliased_keys: Iterable[tuple[str, str]]
) -> None:
    (source_fs, source_path), (dest_fs, dest_path) = source.open(), destination.open()
    dest_fs.create_dir(dest_path)
    for alias, key in aliased_keys:
        with (
            open_decompressed(source_fs, source_path + key) as reader,
            storage.whole_file(dest_fs, dest_path + alias) as writer,
        ):
            shutil.copyfileobj(reader, writer)


def _copy_splits(
    source: TaskFolder, destination: TaskFolder, pieces: Iterable[tuple]
) -> None:
    (source_fs, source_path), (dest_fs, dest_path) = source.open(), destination.open()
    dest_fs.create_dir(dest_path)
    for alias, key, start, end, prefix in pieces:
        with (
            source_fs.open_input_file(source_path + key) as reader,
            storage.whole_file(dest_fs, dest_path + alias) as output_file,
            pa.CompressedOutputStream(output_file, "zstd") as writer,
        ):
            writer.write(prefix.encode())
            for offset in range(start, end, _BYTES_PER_READ):
                writer.write(reader.read_at(min(_BYTES_PER_READ, end - offset), offset))
