"""Published tables: gzip Parquet, partitioned by snapshot and then by source file."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import batched
from typing import Literal
from urllib.parse import quote, unquote

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import storage
from quayside.functions.columns import quote_identifier, sql_text
from quayside.schemas import PARTITION_COLUMNS
from quayside.session import foreach_partition_arrow, create_local_dataframe, many_files
from quayside.sources.catalog import Columns
from quayside.sources.partitions import (
    partition_path,
    partition_at,
    partition_row_counts,
    partition_spec,
)
from quayside.workspace import checkpoint_preserving_partitions

type WriteMode = Literal["replace", "append"]

# A Parquet file needs at least one column.
_PLACEHOLDER_COLUMNS = {"_blank": "string"}
# Retention markers in the table root are named <prefix><snapshot>. Older snapshots are expired.
_RETAINED_FROM_PREFIX = "_kept_from_"
_WRITER_OPTIONS = {"partitionOverwriteMode": "dynamic", **storage.NO_SUCCESS_FILE}
_PARTITIONS_PER_STATEMENT = 500


@dataclass(frozen=True)
class PublishedTable:
    """A published table accessed by path. Partition values are always strings, never inferred."""

    spark: SparkSession
    path: str
    columns: Columns
    partition: tuple[str, ...] = PARTITION_COLUMNS

    @property
    def payload(self) -> dict[str, str]:
        """The columns stored in the data files, excluding any named like a partition column."""
        data_columns = {
            name: dtype
            for name, dtype in self.columns.items()
            if name.lower() not in self.partition
        }
        return data_columns or _PLACEHOLDER_COLUMNS

    @property
    def schema(self) -> dict[str, str]:
        return self.payload | dict.fromkeys(self.partition, "string")

    def exists(self) -> bool:
        return storage.exists(self.spark, self.path)

    def write(self, df: DataFrame, mode: WriteMode = "replace") -> None:
        """Overwrite only the partitions present in ``df``, or append to them.

        There is no shuffle, so each task writes one file per table partition in its data.
        """
        cast_exprs = [
            f"CAST({quote_identifier(name)} AS {dtype}) {quote_identifier(name)}"
            for name, dtype in self.schema.items()
        ]
        (
            df.selectExpr(*cast_exprs)
            .write.mode({"replace": "overwrite", "append": "append"}[mode])
            .options(**_WRITER_OPTIONS)
            .partitionBy(*self.partition)
            .parquet(self.path, compression="gzip")
        )

    def write_scattered(self, df: DataFrame, mode: WriteMode = "replace") -> None:
        """Rebalance by the partition columns, splitting large partitions, then ``write``."""
        self.write(df.hint("rebalance", *self.partition), mode)

    def clear(self, partitions_df: DataFrame) -> None:
        """Truncate the given partitions, which ``write`` cannot do with an empty DataFrame.

        A row with a single null serializes to zero bytes of CSV, so one write can overwrite all
        the partitions with empty files. Spark skips these files, but they are deleted afterwards
        for compatibility with other readers.
        """
        targets_df = partitions_df.select(F.lit("").alias("target"), *self.partition)
        non_empty_df, metrics = checkpoint_preserving_partitions(
            partition_row_counts(targets_df, self.path).select(*self.partition)
        )
        if not metrics["rows"]:
            return
        writer = non_empty_df.withColumn(
            "nothing", F.lit(None).cast("string")
        ).write.mode("overwrite")
        writer = writer.options(**_WRITER_OPTIONS).partitionBy(*self.partition)
        writer.csv(self.path, compression="none")
        table_folder = storage.TaskFolder.at(self.spark, self.path)
        partition_cols = self.partition

        def remove_placeholders(partitions: Iterator[tuple]) -> None:
            file_system, base_path = table_folder.open()
            for values in partitions:
                selector = arrow_fs.FileSelector(
                    base_path + partition_path(dict(zip(partition_cols, values)))
                )
                for info in file_system.get_file_info(selector):
                    if info.size == 0 and info.extension == "csv":
                        file_system.delete_file(info.path)

        foreach_partition_arrow(non_empty_df, remove_placeholders)

    def read(self) -> DataFrame:
        """Read all unexpired rows, discovering partitions by listing directories."""
        if not self.exists():
            return create_local_dataframe(self.spark, [], _to_ddl(self.schema))
        with many_files(self.spark):
            reader = self.spark.read.schema(_to_ddl(self.schema))
            df = reader.parquet(storage.literal_path(self.path))
        if cutoff := self.kept_from():
            df = df.where(F.col("snapshot") >= cutoff)
        return _restore_empty_partition_values(df, self.partition)

    def snapshots(self, expired: bool = False) -> list[str]:
        """Return retained (or ``expired``) snapshots, newest first. Lists only the table root."""
        partitions = map(partition_at, self._names())
        cutoff = self.kept_from()
        all_snapshots = [
            partition["snapshot"] for partition in partitions if "snapshot" in partition
        ]
        return sorted(
            (name for name in all_snapshots if (name < cutoff) == expired), reverse=True
        )

    def kept_from(self) -> str:
        """Return the retention cutoff snapshot, or an empty string if nothing has expired."""
        markers = [
            name for name in self._names() if name.startswith(_RETAINED_FROM_PREFIX)
        ]
        return max(
            (unquote(name.removeprefix(_RETAINED_FROM_PREFIX)) for name in markers),
            default="",
        )

    def expire_before(self, snapshot: str) -> None:
        """Write a retention marker to the table root that expires all older snapshots."""
        marker_path = storage.join(
            self.path, _RETAINED_FROM_PREFIX + quote(snapshot, safe="")
        )
        storage.make_folder(self.spark, marker_path)

    def expose(
        self, database: str, name: str, written_partitions: DataFrame | None = None
    ) -> CatalogTable:
        """Register an external table in the catalog, or sync its columns and partitions.

        Pass the partitions written since the last call to avoid a full partition listing.
        """
        table = CatalogTable(self.spark, quote_identifier(database, name), self)
        is_new = not self.spark.catalog.tableExists(table.name)
        storage.make_folder(self.spark, self.path)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table.name} ({_to_ddl(self.schema)}) USING parquet "
            f"PARTITIONED BY ({', '.join(self.partition)}) LOCATION {sql_text(self.path)}"
        )
        existing_columns = {
            column.lower() for column in self.spark.table(table.name).columns
        }
        if new_columns := {
            column: dtype
            for column, dtype in self.payload.items()
            if column.lower() not in existing_columns
        }:
            self.spark.sql(
                f"ALTER TABLE {table.name} ADD COLUMNS ({_to_ddl(new_columns)})"
            )
        table.refresh(None if is_new else written_partitions)
        return table

    def _names(self) -> list[str]:
        return storage.list_names(self.spark, self.path)


@dataclass(frozen=True)
class CatalogTable:
    """A published table accessed through the Spark catalog."""

    spark: SparkSession
    name: str
    folders: PublishedTable

    def read(
        self, snapshot: str | None = None, identifier: str | None = None
    ) -> DataFrame:
        """Read the table, pruning partitions by ``snapshot`` and ``identifier`` if given."""
        df = self.spark.table(self.name)
        for column, value in zip(PARTITION_COLUMNS, (snapshot, identifier)):
            if value is not None:
                df = df.where(
                    F.col(column) == value if value else F.col(column).isNull()
                )
        return _restore_empty_partition_values(df, self.folders.partition)

    def latest_snapshot(self) -> str | None:
        return next(iter(self.folders.snapshots()), None)

    def refresh(self, written_partitions: DataFrame | None = None) -> None:
        """Register the given partitions (all by default) in the catalog, excluding expired ones."""
        if written_partitions is None:
            self.spark.catalog.recoverPartitions(self.name)
            self._drop_expired()
            return
        retained_df = written_partitions.where(
            F.col("snapshot") >= self.folders.kept_from()
        )
        rows = retained_df.select(*self.folders.partition).toLocalIterator()
        self._alter("ADD IF NOT EXISTS", (row.asDict() for row in rows))
        self.spark.catalog.refreshTable(self.name)

    def expire_before(self, snapshot: str) -> int:
        """Permanently drop older partitions from the catalog and return the number dropped."""
        self.folders.expire_before(snapshot)
        return self._drop_expired()

    def _drop_expired(self) -> int:
        def list_partitions(snapshot: str) -> DataFrame:
            spec = partition_spec({"snapshot": snapshot})
            return self.spark.sql(f"SHOW PARTITIONS {self.name} {spec}")

        expired_dfs = map(list_partitions, self.folders.snapshots(expired=True))
        paths = (row.partition for df in expired_dfs for row in df.collect())
        return self._alter("DROP IF EXISTS", map(partition_at, paths))

    def _alter(self, action: str, partitions: Iterable[Mapping[str, str]]) -> int:
        count = 0
        separator = ", " if action.startswith("DROP") else " "
        for batch in batched(
            map(partition_spec, partitions), _PARTITIONS_PER_STATEMENT
        ):
            self.spark.sql(f"ALTER TABLE {self.name} {action} {separator.join(batch)}")
            count += len(batch)
        return count


def create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)} LOCATION {sql_text(location)}"
    )


def _restore_empty_partition_values(
    df: DataFrame, partition_cols: Iterable[str]
) -> DataFrame:
    """Restore empty partition values, which Spark reads back as null."""
    return df.fillna("", list(partition_cols))


def _to_ddl(columns: Columns) -> str:
    return ", ".join(
        f"{quote_identifier(name)} {dtype}" for name, dtype in columns.items()
    )
