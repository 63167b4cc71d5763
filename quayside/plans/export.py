"""Access to a point-in-time export of the service: a folder with one Parquet table per schema."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.keys import key_has_prefix
from quayside.functions.messages import JobEnv
from quayside.operators.changes import RecordSchema
from quayside.schemas import CATALOG, LEDGER, LINES, PARTITION_COLUMNS, REGISTRY, Table
from quayside.sources.catalog import CHANGE_COLUMNS
from quayside.sources.feeds import Feed
from quayside.sources.published import PublishedTable, create_database
from quayside.sources.state import StateStore, scan_table
from quayside.sources.text_files import write_text_files
from quayside.storage import join
from quayside.streaming.batches import StreamOptions
from quayside.workspace import scratch_path

# The export timestamp and the target environment for job requests.
EXPORT_TIME = datetime(2024, 3, 1)
JOB_ENV = JobEnv(database="lake", bucket="landing-test")

# The sample feed. Its published tables are included in the export and store its ID as a bigint.
_SAMPLE_VALUE_COLUMNS = {
    "sample_name": "string",
    "inserted_dtm": "string",
    "updated_dtm": "string",
}
SAMPLE_FEED = Feed(
    "vendor__sample", "vendor/SAMPLE", {"sample_id": "int", **_SAMPLE_VALUE_COLUMNS}
)
SAMPLE_CHANGE_FEED = SAMPLE_FEED.changes()
SAMPLE_SCHEMA = RecordSchema(
    {"sample_id": "bigint", **_SAMPLE_VALUE_COLUMNS},
    key="sample_id",
    precedence=("updated_dtm", "sample_name", "inserted_dtm"),
)
SAMPLE_ROWS = Table(
    "sample_rows",
    {**SAMPLE_SCHEMA.columns, **dict.fromkeys(PARTITION_COLUMNS, "string")},
)
SAMPLE_CHANGES = Table("sample_changes", {**CHANGE_COLUMNS, **SAMPLE_ROWS.columns})


@dataclass(frozen=True)
class Export:
    """Reads an export's tables and restores working copies from them."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        return join(self.folder, f"{table.name}.parquet")

    def __getitem__(self, table: Table) -> DataFrame:
        return scan_table(self.spark, table, self.path(table))

    def state(self, *tables: Table) -> StateStore:
        """Create a state store seeded with the exported registry, ledger, catalog and ``tables``."""
        table_paths = {
            table: self.path(table) for table in (REGISTRY, LEDGER, CATALOG, *tables)
        }
        return StateStore(self.spark, scratch_path(self.spark, "state")).adopt(
            table_paths
        )

    def bucket(self, prefix: str = "", root: str | None = None) -> str:
        """Restore landing files, optionally filtered by ``prefix``, and return the bucket root."""
        root = root or scratch_path(self.spark, "bucket")
        write_text_files(self[LINES].where(key_has_prefix("s3_key", prefix)), root)
        return root

    def published(self, table: Table, path: str | None = None) -> PublishedTable:
        """Create a working copy of an exported published table, with its partitions restored."""
        path = path or scratch_path(self.spark, table.name)
        working_copy = PublishedTable(self.spark, path, table.columns)
        working_copy.write_scattered(self[table], "append")
        return working_copy

    def database(self) -> str:
        """Create a database for the working copies' catalog tables and return its name."""
        name = f"{JOB_ENV.database}_{uuid.uuid4().hex}"
        create_database(self.spark, name, scratch_path(self.spark, "database"))
        return name

    def stream_options(self) -> StreamOptions:
        """Return options for a new stream with its clock fixed at ``EXPORT_TIME``."""
        return StreamOptions(
            scratch_path(self.spark, "progress"), clock=lambda: EXPORT_TIME
        )
