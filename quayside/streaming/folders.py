"""Watch a folder so that every file is processed once, regardless of its name or age."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quayside.schemas import Table
from quayside.sources import scans
from quayside.sources.state import StateStore
from quayside.streaming.batches import with_heartbeat
from quayside.workspace import checkpoint_with_metrics

PROCESSED_FILES = Table("swept_files", {"s3_key": "string"}, key=("s3_key",))


@dataclass(frozen=True)
class WatchedFolder:
    """A watched ``folder`` under ``root``. Files must appear atomically and never be overwritten."""

    spark: SparkSession
    root: str
    folder: str = ""

    def stream(self) -> DataFrame:
        """Stream lines from the files that Spark's file source can read."""
        return with_heartbeat(scans.stream_lines(self.spark, self.root, self.folder))

    def sweep(self, state: StateStore) -> DataFrame | None:
        """Return any files the stream skips that the caller has not yet added to ``PROCESSED_FILES``."""
        files = scans.list_skipped_files(self.spark, self.root, self.folder)
        if state.has(PROCESSED_FILES):
            files = files.join(state.read(PROCESSED_FILES), "s3_key", "left_anti")
        files, metrics = checkpoint_with_metrics(files)
        return files if metrics["rows"] else None
