"""Test data builders and helpers for comparing results."""

import io
import json
import uuid
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from quayside.functions.messages import JobEnv
from quayside.schemas import Table
from quayside.session import create_local_dataframe, start_session
from quayside.sources.state import StateStore

NOW = datetime(2024, 3, 1)
ENV = JobEnv("lake", "landing-test")


def start_test_session(warehouse_dir: Path) -> SparkSession:
    spark = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(warehouse_dir),
            "spark.ui.showConsoleProgress": "false",
            # Deliberately non-UTC: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]):
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@contextmanager
def started_jobs(spark: SparkSession):
    """Yield a list that is populated on exit with the IDs of Spark jobs started in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def at(hour: int, minute: int = 0, second: float = 0) -> datetime:
    """Return the timestamp at the given offset from midnight on 1 February 2024."""
    return datetime(2024, 2, 1) + timedelta(hours=hour, minutes=minute, seconds=second)


def table(table_id: int, prefix: str, **overrides) -> dict:
    return {
        "id": table_id,
        "created": at(0),
        "modified": at(0),
        "name": prefix.replace("/", "__").lower(),
        "snapshot": at(9),
        "snapshot_s3_key": f"{prefix}/L1.csv",
        "s3_prefix": prefix,
        **overrides,
    }


def version(key: str, modified: datetime, size: int | None = 1) -> dict:
    return {"s3_key": f"incoming/{key}", "s3_modified": modified, "s3_size": size}


def load(
    load_id: int, key: str, modified: datetime = at(10), size: int = 1, **overrides
) -> dict:
    return {
        "id": load_id,
        "created": modified,
        "modified": modified,
        "table_id": 1,
        "status": "ready",
        "snapshot": at(9),
        "is_cdc": "__cdc/" in key,
        **version(key, modified, size),
        **overrides,
    }


def notice_body(key, name: str = "PutObject", source: str = "aws.s3") -> str:
    detail = {"eventName": name, "requestParameters": {"key": key}}
    return json.dumps({"source": source, "detail": detail})


def event(seq: int, key: str, received: datetime = at(23), **overrides) -> dict:
    return {
        "arrival_seq": seq,
        "received_at": received,
        "receipt_handle": "r",
        "body": notice_body(f"incoming/{key}"),
        **overrides,
    }


def entry(load_id: int, key: str, **overrides) -> dict:
    return {
        "name": "v__t",
        "s3_prefix": "v/T",
        "snapshot": "20240201090000",
        "load_id": load_id,
        "load_s3_key": f"incoming/{key}",
        "load_size": 1,
        "load_is_cdc": "__cdc/" in key,
        **overrides,
    }


def run(run_id: int, state: str, *entries: dict | None, **overrides) -> dict:
    return {
        "run_id": run_id,
        "started_at": at(11),
        "run_state": state,
        "envelope": json.dumps(
            {"env": ENV.to_json(), "input": json.dumps({"tables": entries})}
        ),
        **overrides,
    }


def frame(spark: SparkSession, schema: Table, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    row_values = ([row.get(name) for name in schema.columns] for row in rows)
    return create_local_dataframe(spark, row_values, schema.ddl)


def create_state_store(
    spark: SparkSession, base_dir: Path, tables: Mapping[Table, list[dict]]
) -> StateStore:
    state = StateStore(spark, str(base_dir / "state"))
    state.commit(
        replace={schema: frame(spark, schema, rows) for schema, rows in tables.items()}
    )
    return state


def land(root: Path, files: Mapping[str, str | bytes]) -> str:
    """Write files to a bucket's incoming directory and return the bucket root."""
    for key, content in files.items():
        path = root / "incoming" / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(root)


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, or as scalars if a single column is requested."""
    rows = [tuple(row) for row in df.select(*(columns or "*")).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def reference_batches(sizes: Iterable[int], limit: int) -> list[tuple[int, int, int]]:
    """Batch loads sequentially and return each load's batch ID, position and running total."""
    assignments, batch_id, batch_sizes = [], 0, []
    for size in sizes:
        batch_sizes.append(size)
        assignments.append((batch_id, len(batch_sizes) - 1, sum(batch_sizes)))
        if sum(batch_sizes) >= limit:
            batch_id, batch_sizes = batch_id + 1, []
    return assignments


def query(data_dir: Path | str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a directory of Parquet tables and return its columns and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches(
    columns: list[str], rows: Iterable, data_dir: Path | str, statement: str
) -> None:
    expected_columns, expected_rows = query(data_dir, statement)
    actual = Counter(map(tuple, rows))
    expected = Counter(expected_rows)
    assert columns == expected_columns
    missing = list(expected - actual)
    extra = list(actual - expected)
    assert not missing and not extra, f"missing {missing[:3]}, extra {extra[:3]}"
