"""Read landed files once, parse each line, and stage its fields and shape for publishing."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quayside import storage
from quayside.functions.columns import sql_text
from quayside.operators.joins import (
    fits_broadcast,
    lookup_join,
    estimate_broadcast_size,
)
from quayside.operators.validation import (
    FILE_DIALECT_COLUMNS,
    is_invalid_shape,
    with_record_shapes,
    with_shapes,
)
from quayside.sources.scans import read_lines, with_line_ids
from quayside.sources.typed_csv import read_records

# A scan needs all its paths on the driver, so files are scanned in batches of about this size.
FILES_PER_BATCH = 100_000

_BYTES_PER_SHARD = 16 * 2**20
_STAGE_OPTIONS = {
    # Small row groups let many tasks publish one large file in parallel.
    "parquet.block.size": str(4 * 2**20),
    # These high-cardinality columns are not worth a new dictionary in every row group.
    "parquet.enable.dictionary#fields.list.element": "false",
    "parquet.enable.dictionary#line_id": "false",
    **storage.NO_SUCCESS_FILE,
}
_STAGED_COLUMNS = (
    "feed",
    *FILE_DIALECT_COLUMNS,
    "split_start",
    "line_id",
    "fields",
    "field_count",
    "bad_places",
)


class Workload(NamedTuple):
    """Batch count and size of the input files, plus the schemas of those not in the line format."""

    waves: int
    total_bytes: int
    dialects: list[Row]


@dataclass(frozen=True)
class StagedLines:
    """Staged lines and shapes. ``is_suspect`` flags lines that may violate a schema of their file.

    Only flagged lines keep their raw text in ``line``. A file's lines are stored once, under its
    ``feed``: the first source table that references it. Feeds are hash-partitioned into shards, so
    that reading a small feed does not require scanning a large one.
    """

    lines: DataFrame
    shards: int

    def holds(self, feeds: Iterable[str]) -> str:
        """Return a SQL predicate that selects the lines of the given feeds."""
        feed_literals = [sql_text(feed) for feed in feeds]
        shard_exprs = [_shard_expr(literal, self.shards) for literal in feed_literals]
        return f"feed IN ({', '.join(feed_literals)}) AND shard IN ({', '.join(shard_exprs)})"


def _shard_expr(feed_expr: str, num_shards: int) -> str:
    return f"pmod(xxhash64({feed_expr}), {num_shards})"


def stage_files(
    files: DataFrame,
    root: str,
    scratch_dir: str,
    workload: Workload,
    named_lines: DataFrame | None = None,
) -> StagedLines:
    """Stage the lines of ``files``, which has the ``expected_shape`` columns, in ``scratch_dir``.

    If given, ``named_lines`` supplies the lines of the files flagged ``is_named``.
    """
    num_shards = workload.total_bytes // _BYTES_PER_SHARD + 1
    staging_dir = storage.join(scratch_dir, "lines")
    derived_columns = (
        is_invalid_shape().alias("is_suspect"),
        F.when(is_invalid_shape(), F.col("line")).alias("line"),
        F.expr(_shard_expr("feed", num_shards)).alias("shard"),
    )
    for scan_id, lines in enumerate(
        _scan_files(_aggregate_by_key(files), root, scratch_dir, workload, named_lines)
    ):
        staged = lines.select(*_STAGED_COLUMNS, *derived_columns)
        writer = staged.write.options(**_STAGE_OPTIONS).partitionBy("shard")
        writer.parquet(storage.join(staging_dir, f"scan={scan_id}"))
    reader = files.sparkSession.read.schema(staged.schema)
    return StagedLines(reader.parquet(storage.literal_path(staging_dir)), num_shards)


def _aggregate_by_key(files: DataFrame) -> DataFrame:
    """Merge schema constraints per file and dialect. If the widths conflict, no line matches."""
    return files.groupBy(*FILE_DIALECT_COLUMNS).agg(
        F.min("source_table").alias("feed"),
        F.bool_or("is_named").alias("is_named"),
        F.when(F.min("width") == F.max("width"), F.min("width"))
        .otherwise(0)
        .alias("width"),
        F.array_distinct(F.flatten(F.collect_set("typed_places"))).alias(
            "typed_places"
        ),
    )


def _scan_files(
    files: DataFrame,
    root: str,
    scratch_dir: str,
    workload: Workload,
    named_lines: DataFrame | None,
) -> Iterator[DataFrame]:
    """Yield each scan's lines with their shapes, joined to their file metadata."""
    if named_lines is not None:
        is_preloaded = F.col("is_named") & (F.col("dialect") == "")
        yield with_shapes(
            lookup_join(
                with_line_ids(named_lines), files.where(is_preloaded), ["s3_key"]
            )
        )
        files = files.where(~is_preloaded)
    spark = files.sparkSession
    schemas = {row.dialect: row for row in workload.dialects}
    for batch_id in range(workload.waves):
        batch = files.where(
            F.pmod(F.xxhash64("s3_key"), F.lit(workload.waves)) == batch_id
        )
        keys_by_dialect = batch.groupBy("dialect").agg(
            F.collect_list("s3_key"), estimate_broadcast_size(batch)
        )
        for dialect, keys, size_bytes in keys_by_dialect.collect():
            metadata = batch.where(F.col("dialect") == dialect)
            metadata = (
                F.broadcast(metadata)
                if fits_broadcast(metadata, size_bytes)
                else metadata
            )
            if dialect:
                yield _read_records_with_shapes(
                    spark, root, keys, scratch_dir, schemas[dialect]
                ).join(metadata, "s3_key")
            else:
                yield with_shapes(
                    read_lines(spark, root, keys, scratch_dir).join(metadata, "s3_key")
                )


def _read_records_with_shapes(
    spark: SparkSession, root: str, keys: list[str], scratch_dir: str, schema: Row
) -> DataFrame:
    dtypes = [column.kind for column in schema.declared]
    options = json.loads(schema.csv_options)
    return with_record_shapes(
        read_records(spark, root, keys, scratch_dir, len(dtypes), options), dtypes
    )
