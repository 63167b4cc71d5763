"""SparkSession setup and helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # A micro-batch runs more distinct stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Rows arrive grouped by file, so a task with few files can skip the sort before writing.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Recording the Python call site of every Column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Lets Spark remove the checkpoints of earlier micro-batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

CONCURRENT_JOBS = 8

ROWS_PER_TASK_KEY = "spark.quayside.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 100_000


def start_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with ``overrides`` applied to the default configuration."""
    conf = {**DEFAULT_SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName("quayside").config(map=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the number of rows that justifies a separate task."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, str(_DEFAULT_ROWS_PER_TASK)))


def get_bytes_per_task(spark: SparkSession) -> int:
    """Return the maximum number of bytes a task should read from files."""
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


@contextmanager
def many_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune the session for reading many small files, preserving user-set values.

    These changes are visible to other threads, so they must not affect running jobs.
    """
    small_file_conf = {
        # Avoid launching one listing task per path.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": (
            spark.sparkContext.defaultParallelism
        ),
        # By default each small file counts as 4 MB, so large files in the scan get too few splits.
        "spark.sql.files.openCostInBytes": 64 * 2**10,
    }
    unset_keys = [key for key in small_file_conf if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, small_file_conf[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small local DataFrame that Spark can size and scan without a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def repartition_requests(df: DataFrame) -> DataFrame:
    """Repartition storage requests, one per row, across all cores.

    The rows are so small that adaptive query execution would coalesce them into one partition.
    """
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_partitions, F.xxhash64(*df.columns))


def foreach_partition_arrow(
    df: DataFrame, action: Callable[[Iterator[tuple]], None]
) -> None:
    """Run ``action`` on each partition after ``repartition_requests``, passing rows via Arrow."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        action(row for batch in batches for row in zip(*batch.to_pydict().values()))
        return iter(())

    repartition_requests(df).mapInArrow(process_partition, "unused int").collect()


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
