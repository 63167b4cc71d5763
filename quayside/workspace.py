"""Scratch space in the cluster's shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayside import storage
from quayside.session import get_rows_per_task

# Maximum number of checkpoint files per task, even if the files are nearly empty.
_FILES_PER_TASK = 64


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quayside-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    app_id = spark.sparkContext.applicationId
    return storage.join(shared_folder(spark), app_id, f"{prefix}-{uuid.uuid4().hex}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` once in the shared folder, so that they survive executor loss.

    The result is coalesced to a partition count that suits its row count. Data that fits in a
    single partition can be grouped and sorted without a shuffle.
    """
    return checkpoint_with_metrics(rows)[0]


def checkpoint_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``checkpoint``, but also collect the row count (``rows``) and aggregates in the same pass."""
    rows, metrics = checkpoint_preserving_partitions(rows, **aggregates)
    num_files = rows.rdd.getNumPartitions()
    num_partitions = 1 + max(
        metrics["rows"] // get_rows_per_task(rows.sparkSession),
        num_files // _FILES_PER_TASK,
    )
    return rows.coalesce(num_partitions), metrics


def checkpoint_preserving_partitions(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``checkpoint_with_metrics``, but without coalescing, for rows that are costly to process."""
    spark = rows.sparkSession
    folder = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    observation = Observation()
    metric_columns = (aggregate.alias(name) for name, aggregate in aggregates.items())
    rows = rows.observe(
        observation, F.expr("count(*) AS rows"), *metric_columns
    ).checkpoint()
    return rows, observation.get
