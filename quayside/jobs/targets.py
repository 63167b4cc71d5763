"""Transform the staged lines of accepted files into rows of their target tables."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quayside.functions.columns import quote_identifier, sql_text
from quayside.jobs.staging import StagedLines
from quayside.operators.evolution import field_positions
from quayside.operators.joins import (
    fits_broadcast,
    lookup_join,
    estimate_broadcast_size,
)
from quayside.operators.validation import FILE_DIALECT_COLUMNS, is_valid_shape
from quayside.schemas import PARTITION_COLUMNS
from quayside.session import CONCURRENT_JOBS
from quayside.sources.catalog import Columns, schema_to_columns

# A target gets one extra write task for each multiple of these file and row counts.
_FILES_PER_TASK = 8
_ROWS_PER_TASK = 50_000
# Approximate bounds on the copies per group when a file is published under many snapshots.
_FEWEST_COPIES, _MOST_COPIES = 4, 64
# File lists up to this size are inlined in the query plan as a literal, saving a broadcast job.
_MAX_LISTED_FILES = 32


class PublishTarget(NamedTuple):
    """An output folder with its source table ``schemas``, staged ``feeds`` and totals.

    ``list_bytes`` is the in-memory size of its file list. ``fans_out`` is true if a file has more
    copies than the tasks reading its lines should write. ``listed`` holds the file list if it is
    small enough to inline.
    """

    folder: str
    schemas: dict[str, Columns]
    feeds: list[str]
    files: int
    rows: int
    list_bytes: int
    has_empty_file: bool
    fans_out: bool
    listed: Sequence[Row] = ()

    @property
    def tasks(self) -> int:
        return 1 + self.files // _FILES_PER_TASK + self.rows // _ROWS_PER_TASK


class AcceptedFiles:
    """The files to publish, with one row per file and target partition."""

    def __init__(self, files: DataFrame, staged: StagedLines):
        self._files = files.withColumn("places", field_positions())
        self._stage = staged
        read_columns = [
            *FILE_DIALECT_COLUMNS,
            "source_table",
            "header_id",
            "width",
            "typed_places",
            "places",
        ]
        self._places = self._files.select(*read_columns, "target", *PARTITION_COLUMNS)
        self._place_type = self._places.drop(
            *FILE_DIALECT_COLUMNS
        ).schema.simpleString()
        self._by_broadcast = _select_valid_fields(
            staged.lines.join(F.broadcast(self._places), FILE_DIALECT_COLUMNS)
        )

    def targets(self) -> list[PublishTarget]:
        """Return the targets by descending row count. Each registered table has at most two."""
        file_stats = self._files.groupBy(
            "target", "source_table", "declared", "feed", "s3_key"
        ).agg(
            F.count("*").alias("files"),
            F.sum("good_lines").alias("rows"),
            estimate_broadcast_size(self._places).alias("bytes"),
            _count_copy_groups(),
        )
        target_stats = file_stats.groupBy("target").agg(
            F.sort_array(F.collect_set(F.struct("source_table", "declared"))),
            F.collect_set("feed"),
            *map(F.sum, ("files", "rows", "bytes")),
            F.min("rows") == 0,
            F.max("groups") > 1,
        )
        targets = [
            PublishTarget(
                folder,
                {name: schema_to_columns(schema) for name, schema in sources},
                *stats,
            )
            for folder, sources, *stats in target_stats.collect()
        ]
        return sorted(self._with_short_lists(targets), key=lambda target: -target.rows)

    def rows(self, target: PublishTarget, target_schema: Columns) -> DataFrame:
        """Return the target's rows as strings, with the ``target_schema`` and partition columns."""
        source_dfs = [
            _align_fields_by_name(
                self._lines(target, source_table), source_schema, target_schema
            )
            for source_table, source_schema in target.schemas.items()
        ]
        df = reduce(DataFrame.union, source_dfs)
        return df if target.fans_out else df.coalesce(target.tasks)

    def partitions(self, target: PublishTarget) -> DataFrame:
        """Return the partitions of the target's files, each with its row count in ``rows``."""
        target_files = self._files.where(F.col("target") == target.folder)
        return target_files.groupBy(*PARTITION_COLUMNS).agg(
            F.sum("good_lines").alias("rows")
        )

    def _with_short_lists(self, targets: list[PublishTarget]) -> list[PublishTarget]:
        routes_by_target = defaultdict(list)
        if small_targets := [
            target.folder for target in targets if target.files <= _MAX_LISTED_FILES
        ]:
            for route in self._places.where(
                F.col("target").isin(small_targets)
            ).collect():
                routes_by_target[route.target].append(route)
        return [
            target._replace(listed=routes_by_target[target.folder])
            for target in targets
        ]

    def _with_listed(self, lines: DataFrame, routes: list[Row]) -> DataFrame:
        """Join a few ``routes`` of one source table via a map literal, skipping other files."""
        routes_by_key = defaultdict(list)
        for route in routes:
            routes_by_key[route.s3_key].append(route.asDict())
        map_type = f"map<string, array<{self._place_type}>>"
        map_literal = (
            f"from_json({sql_text(json.dumps(routes_by_key))}, {sql_text(map_type)})"
        )
        keys = ", ".join(map(sql_text, routes_by_key))
        dialect = sql_text(routes[0].dialect)
        lines = lines.where(f"s3_key IN ({keys}) AND dialect = {dialect}")
        return lines.selectExpr("*", f"inline({map_literal}[s3_key])")

    def _lines(self, target: PublishTarget, source_table: str) -> DataFrame:
        route_filter = f"target = {sql_text(target.folder)} AND source_table = {sql_text(source_table)}"
        feed_filter = self._stage.holds(target.feeds)
        if target.listed and not target.fans_out:
            inline_routes = [
                route for route in target.listed if route.source_table == source_table
            ]
            return _select_valid_fields(
                self._with_listed(self._stage.lines.where(feed_filter), inline_routes)
            )
        # Targets are written concurrently, so they share the broadcast size limit.
        can_broadcast = fits_broadcast(
            self._places, CONCURRENT_JOBS * target.list_bytes
        )
        if can_broadcast and not target.fans_out:
            return self._by_broadcast.where(f"{route_filter} AND {feed_filter}")
        lines = self._stage.lines.where(feed_filter)
        routes = self._places.where(route_filter)
        if not target.fans_out:
            return _select_valid_fields(
                lookup_join(lines, routes, FILE_DIALECT_COLUMNS)
            )

        group_counts = (
            self._files.where(route_filter)
            .groupBy(*FILE_DIALECT_COLUMNS)
            .agg(_count_copy_groups())
            .where("groups > 1")
        )
        unsalted = lookup_join(
            lines,
            lookup_join(routes, group_counts, FILE_DIALECT_COLUMNS, "left_anti"),
            FILE_DIALECT_COLUMNS,
        )
        unsalted = _select_valid_fields(unsalted).coalesce(target.tasks)
        return unsalted.unionByName(
            _select_valid_fields(
                _repartition_and_fan_out(lines, routes, group_counts, target.tasks)
            )
        )


def _count_copy_groups() -> Column:
    """Build an aggregate for the number of ``groups`` to split a file's copies into."""
    num_copies = F.count("*")
    desired_groups = F.greatest(
        F.sum("good_lines") / _ROWS_PER_TASK, num_copies / _MOST_COPIES
    )
    return F.floor(F.least(desired_groups, num_copies / _FEWEST_COPIES)).alias("groups")


def _repartition_and_fan_out(
    lines: DataFrame, routes: DataFrame, group_counts: DataFrame, num_tasks: int
) -> DataFrame:
    """Shuffle each file chunk to one task per copy group, then fan it out with a salted join."""
    salt = F.pmod(F.xxhash64("snapshot"), "groups")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("groups") - 1))
    routes = lookup_join(routes, group_counts, FILE_DIALECT_COLUMNS).withColumn(
        "groups", salt
    )
    lines = lookup_join(lines, group_counts, FILE_DIALECT_COLUMNS).withColumn(
        "groups", all_salts
    )
    lines = lines.repartition(
        num_tasks, "s3_key", "groups", F.floor(F.col("line_id") / _ROWS_PER_TASK)
    )
    return lookup_join(lines, routes, [*FILE_DIALECT_COLUMNS, "groups"]).drop("groups")


def _select_valid_fields(lines: DataFrame) -> DataFrame:
    """Keep valid non-header lines, with ``fields`` in schema order. Needs joined file metadata."""
    ordered_fields = F.transform("places", lambda position: F.get("fields", position))
    valid_lines = lines.where(
        is_valid_shape() & (F.col("line_id") != F.col("header_id"))
    )
    return valid_lines.withColumn("fields", F.coalesce(ordered_fields, "fields"))


def _align_fields_by_name(
    lines: DataFrame, source_schema: Columns, target_schema: Columns
) -> DataFrame:
    """Map ``source_schema`` fields to ``target_schema`` by name. Missing columns are null."""
    positions = {
        column.lower(): position for position, column in enumerate(source_schema)
    }
    select_exprs = [
        f"nullif(get(fields, {positions.get(column.lower(), -1)}), '') AS {quote_identifier(column)}"
        for column in target_schema
    ]
    return lines.selectExpr(*select_exprs, *PARTITION_COLUMNS)
