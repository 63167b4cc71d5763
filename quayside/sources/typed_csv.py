"""Read feeds that need Spark's full CSV reader: typed columns, multiline values, custom options."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.keys import key_basename
from quayside.schemas import PARTITION_COLUMNS
from quayside.sources.catalog import Columns
from quayside.sources.csv_pieces import plan_csv_splits
from quayside.sources.scans import read_files

# Expect one header line and quotes escaped by doubling. Fail on malformed records.
DEFAULT_OPTIONS = {"header": "true", "escape": '"', "mode": "FAILFAST"}

# An explicit line separator stops the reader from normalizing carriage returns inside values.
MULTILINE_OPTIONS = {"multiLine": "true", "lineSep": "\n"}

_RAW_RECORD_OPTIONS = {
    "header": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "malformed",
}


def _read_csv(
    spark: SparkSession,
    root: str,
    keys: Iterable[str],
    scratch_dir: str,
    schema: str,
    options: Mapping[str, str],
) -> DataFrame:
    keys = list(keys)
    reader = spark.read.schema(schema).options(**options)
    splits = plan_csv_splits(spark, root, keys, options)
    return read_files(spark, root, keys, scratch_dir, reader.csv, splits)


def scan_csv(
    spark: SparkSession,
    root: str,
    keys: Iterable[str],
    scratch_dir: str,
    columns: Columns,
    options: Mapping[str, str],
) -> DataFrame:
    """Read CSV files with an explicit schema, adding the source file name as ``identifier``.

    Declared columns whose names match a partition column are dropped.
    """
    schema = ", ".join(
        f"_{index} {dtype}" for index, dtype in enumerate(columns.values())
    )
    data_columns = [
        (index, name)
        for index, name in enumerate(columns)
        if name.lower() not in PARTITION_COLUMNS
    ]
    return _read_csv(
        spark, root, keys, scratch_dir, schema, {**DEFAULT_OPTIONS, **options}
    ).select(
        *(F.col(f"_{index}").alias(name) for index, name in data_columns),
        key_basename("s3_key").alias("identifier"),
    )


def read_records(
    spark: SparkSession,
    root: str,
    keys: Iterable[str],
    scratch_dir: str,
    num_fields: int,
    options: Mapping[str, str],
) -> DataFrame:
    """Read like ``read_lines``, parsing each record (header included) into string ``fields``.

    Parsing is permissive. Records without exactly ``num_fields`` fields are flagged
    ``is_malformed`` and keep their raw text in ``line``. For valid records, ``line`` holds the
    fields serialized back to CSV.
    """
    fields = [f"_{index}" for index in range(num_fields)]
    schema = ", ".join(f"{name} string" for name in [*fields, "malformed"])
    read_options = {**DEFAULT_OPTIONS, **options, **_RAW_RECORD_OPTIONS}
    write_options = {
        **read_options,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    records_df = _read_csv(spark, root, keys, scratch_dir, schema, read_options)
    return records_df.withColumns(
        {
            "fields": F.array(*fields),
            "is_malformed": F.isnotnull("malformed"),
            "line": F.coalesce("malformed", F.to_csv(F.struct(*fields), write_options)),
        }
    ).drop(*fields, "malformed")
