"""Checkpoint the intermediate results of shuffle-heavy jobs."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame

from quayside.workspace import checkpoint_preserving_partitions

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_step(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory and clean up the upstream shuffle files.

    A job then needs disk space for its largest step rather than for all steps combined.
    Checkpointing an aggregate before joining it back also gives each side of the join its own
    shuffle, which adaptive query execution needs to split a skewed key across tasks.
    """
    return checkpoint_step_with_metrics(rows)[0]


def checkpoint_step_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``checkpoint_step``, but collect the row count and ``aggregates`` in the same pass."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return checkpoint_preserving_partitions(rows, **aggregates)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
