"""Feed definitions. A feed is either a table's full loads or its CDC files."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.keys import (
    CDC_SUFFIX,
    INCOMING_PREFIX,
    OUTPUT_PREFIX,
    PUBLISHED_TABLE_PREFIX,
    SOURCE_TABLE_PREFIX,
    TARGET_SUFFIX,
    key_has_prefix,
)
from quayside.schemas import CATALOG, REGISTRY
from quayside.sources.catalog import (
    CHANGE_COLUMNS,
    Columns,
    schema_to_columns,
    build_catalog,
    get_declared_schemas,
)
from quayside.sources.published import PublishedTable
from quayside.sources.state import StateStore
from quayside.storage import join


@dataclass(frozen=True)
class Feed:
    """A feed's name, S3 prefix and declared columns, with derived table names and paths.

    ``options`` are passed to Spark's CSV reader, which is used if the feed has any options or has
    column types other than ``int`` and ``string``.
    """

    name: str
    s3_prefix: str
    columns: Columns
    options: Mapping[str, str] = field(default_factory=dict)

    def changes(self) -> Feed:
        """Return the CDC feed for the same table."""
        return replace(
            self,
            name=self.name + CDC_SUFFIX,
            s3_prefix=self.s3_prefix + CDC_SUFFIX,
            columns={**CHANGE_COLUMNS, **self.columns},
        )

    @property
    def folder(self) -> str:
        return f"{INCOMING_PREFIX}{self.s3_prefix}/"

    @property
    def target(self) -> str:
        return f"{OUTPUT_PREFIX}{self.s3_prefix}{TARGET_SUFFIX}"

    @property
    def source_table(self) -> str:
        return SOURCE_TABLE_PREFIX + self.name

    @property
    def published_name(self) -> str:
        return PUBLISHED_TABLE_PREFIX + self.name

    def catalog(self, spark: SparkSession) -> DataFrame:
        """Build a catalog containing only this feed's schema."""
        return build_catalog(spark, {self.source_table: self.columns}, self.options)

    def published(self, spark: SparkSession, root: str) -> PublishedTable:
        """Return the feed's published table in the bucket at ``root``."""
        return PublishedTable(spark, join(root, self.target), self.columns)

    def files(self, objects: DataFrame, snapshot: Column) -> DataFrame:
        """Select this feed's keys from ``objects`` with metadata to publish under ``snapshot``."""
        return objects.where(key_has_prefix("s3_key", self.folder)).select(
            F.lit(self.source_table).alias("source_table"),
            F.lit(self.target).alias("target"),
            snapshot.alias("snapshot"),
            "s3_key",
        )


def get_registered_feed(state: StateStore, name: str, is_cdc: bool = False) -> Feed:
    """Return the full-load or CDC feed of the active table with this name and the lowest ID."""
    is_active_match = (F.col("name") == name) & F.col("deleted").isNull()
    table = state.read(REGISTRY).where(is_active_match).orderBy("id").first()
    if not table:
        raise LookupError(f"no live table is named {name}")
    feed = Feed(name, table.s3_prefix, {})
    feed = feed.changes() if is_cdc else feed
    schemas = get_declared_schemas(state.read(CATALOG))
    schema = schemas.where(F.col("source_table") == feed.source_table).first()
    if not schema:
        raise LookupError(f"the catalog does not declare {feed.source_table}")
    options = json.loads(schema.csv_options or "{}")
    return replace(feed, columns=schema_to_columns(schema.declared), options=options)
