"""Write text files with exact file names, which Spark's built-in writers do not support."""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import storage
from quayside.functions.keys import is_plain_path
from quayside.functions.times import epoch_micros
from quayside.session import foreach_partition_arrow
from quayside.storage import TaskFolder
from quayside.workspace import shared_folder


def _iter_text_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield the key and concatenated text of each run of consecutive lines with the same key."""
    for batch in batches:
        runs = pc.run_end_encode(batch["s3_key"])
        lines = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], batch["line"])
        chunks = pc.binary_join(lines, pa.scalar("", batch["line"].type))
        yield from zip(
            runs.values.to_pylist(),
            (chunk.as_buffer() for chunk in chunks),
            strict=True,
        )


def _write_parts(
    folder: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = folder.open()
    for key, chunks in groupby(_iter_text_chunks(batches), itemgetter(0)):
        part_name = uuid.uuid4().hex
        with file_system.open_output_stream(base_path + part_name) as writer:
            for _, chunk in chunks:
                writer.write(chunk)
        yield pa.record_batch({"s3_key": [key], "part": [part_name]})


def _concatenate_parts(
    parts: TaskFolder, root: TaskFolder, files: Iterator[tuple]
) -> None:
    (parts_fs, parts_path), (dest_fs, dest_path) = parts.open(), root.open()
    for key, part_names in files:
        dest_fs.create_dir((dest_path + key).rpartition("/")[0])
        with storage.whole_file(dest_fs, dest_path + key) as writer:
            for part_name in part_names:
                with parts_fs.open_input_stream(parts_path + part_name) as reader:
                    shutil.copyfileobj(reader, writer)


def _validate_keys_within_root(files: DataFrame) -> DataFrame:
    invalid_path_error = F.raise_error(
        F.concat(F.lit("not a path inside the folder: "), "s3_key")
    )
    key = F.when(is_plain_path("s3_key"), F.col("s3_key")).otherwise(invalid_path_error)
    return files.withColumn("s3_key", key)


def write_text_files(
    lines_df: DataFrame, root: str, order_by: Sequence[str] = ("line_no",)
) -> None:
    """Write one file per ``s3_key`` under ``root``, with ``line`` values sorted by ``order_by``.

    Files are written atomically as UTF-8, with a line feed after every line. Large files are
    sorted and encoded in parallel as part files; only the final concatenation is serial.
    """
    sort_cols = ["s3_key", *order_by]
    write_presorted_text_files(
        lines_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols), root
    )


def write_presorted_text_files(lines_df: DataFrame, root: str) -> None:
    """Write files like ``write_text_files``, preserving the existing partition and row order."""
    spark = lines_df.sparkSession
    storage.make_folder(spark, root)
    with storage.TemporaryFolder(spark, shared_folder(spark)) as scratch_dir:
        parts_folder = TaskFolder.at(spark, scratch_dir)
        parts_df = (
            lines_df.select("s3_key", F.concat("line", F.lit("\n")).alias("line"))
            .mapInArrow(
                partial(_write_parts, parts_folder), "s3_key string, part string"
            )
            .withColumn("place", F.monotonically_increasing_id())
        )
        # If each task's rows are sorted by key, a file has at most one part per task.
        files = parts_df.groupBy("s3_key").agg(
            F.sort_array(F.collect_list(F.struct("place", "part")))["part"].alias(
                "parts"
            )
        )
        foreach_partition_arrow(
            _validate_keys_within_root(files),
            partial(_concatenate_parts, parts_folder, TaskFolder.at(spark, root)),
        )


def _set_file_mtimes(root: TaskFolder, files: Iterator[tuple]) -> None:
    for key, micros in files:
        os.utime(f"{root.path}/{key}", ns=(micros * 1000, micros * 1000))


def set_modification_times(files: DataFrame, root: str) -> None:
    """Set the modification time of each ``s3_key`` under ``root`` to its ``s3_modified``.

    Executors can do this only on a mounted file system. Otherwise, the driver updates files one
    at a time through the Hadoop client.
    """
    spark = files.sparkSession
    folder = TaskFolder.at(files.sparkSession, root)
    mtimes_df = _validate_keys_within_root(
        files.select("s3_key", epoch_micros(F.col("s3_modified")).alias("micros"))
    )
    if folder.is_mounted:
        foreach_partition_arrow(mtimes_df, partial(_set_file_mtimes, folder))
        return
    for key, micros in mtimes_df.toLocalIterator():
        storage.set_modification_time(spark, storage.join(root, key), micros // 1000)
