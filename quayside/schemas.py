"""Schema definitions and status values for the service's tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

READY = "ready"
INGESTING = "ingesting"
INGESTED = "ingested"
INGESTING_ERROR = "ingesting_error"
LOAD_STATUSES = (READY, INGESTING, INGESTED, INGESTING_ERROR)

RUNNING = "RUNNING"
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
REJECTED = "REJECTED"

# Every published table is partitioned by full-load snapshot and source file.
PARTITION_COLUMNS = ("snapshot", "identifier")


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name, columns with their SQL types, and primary key."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )


_AUDIT_COLUMNS = {
    "id": "bigint",
    "created": "timestamp_ntz",
    "modified": "timestamp_ntz",
    "deleted": "timestamp_ntz",
}
_VERSION_COLUMNS = {
    "s3_key": "string",
    "s3_modified": "timestamp_ntz",
    "s3_size": "bigint",
}

# Identifies a single version of an object.
VERSION_KEY = ("s3_key", "s3_modified")

REGISTRY = Table(
    "source_tables",
    {
        **_AUDIT_COLUMNS,
        "name": "string",
        "snapshot": "timestamp_ntz",
        "snapshot_s3_key": "string",
        "s3_prefix": "string",
    },
    key=("id",),
)

LEDGER = Table(
    "load_ledger",
    {
        **_AUDIT_COLUMNS,
        "table_id": "bigint",
        "status": "string",
        "snapshot": "timestamp_ntz",
        "is_cdc": "boolean",
        **_VERSION_COLUMNS,
    },
    key=("id",),
)

RUNS = Table(
    "job_runs",
    {
        "run_id": "bigint",
        "started_at": "timestamp_ntz",
        "stopped_at": "timestamp_ntz",
        "run_state": "string",
        "envelope": "string",
    },
    key=("run_id",),
)

# A table with ``csv_options``, a JSON object for Spark's CSV reader, may have columns of any type.
# ``is_added`` flags columns added by schema evolution, which are missing from older files.
CATALOG = Table(
    "catalog_columns",
    {
        "table_name": "string",
        "ordinal": "int",
        "column_name": "string",
        "column_type": "string",
        "csv_options": "string",
        "is_added": "boolean",
    },
    key=("table_name", "ordinal"),
)

LISTING = Table("object_versions", _VERSION_COLUMNS)

EVENTS = Table(
    "arrival_events",
    {
        "arrival_seq": "bigint",
        "received_at": "timestamp_ntz",
        "receipt_handle": "string",
        "body": "string",
    },
    key=("arrival_seq",),
)

LINES = Table(
    "file_lines",
    {"s3_key": "string", "line_no": "bigint", "line": "string"},
    key=("s3_key", "line_no"),
)
