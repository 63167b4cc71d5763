"""Resolve parsed CLI options into job inputs and configuration."""

from __future__ import annotations

import json
from argparse import Namespace
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.keys import INCOMING_PREFIX
from quayside.functions.messages import JobEnv, build_put_notification
from quayside.functions.times import utc_now
from quayside.jobs.dispatch import DispatchPolicy
from quayside.jobs.publish import Publisher
from quayside.jobs.settling import PollSchedule
from quayside.operators.changes import RecordSchema
from quayside.operators.registration import RegistrationRules, filter_put_events
from quayside.operators.validation import number_lines
from quayside.schemas import EVENTS, LINES, LISTING
from quayside.session import create_local_dataframe
from quayside.sources import landing, scans
from quayside.sources.feeds import Feed, get_registered_feed
from quayside.sources.published import PublishedTable, create_database
from quayside.sources.state import StateStore, scan_table
from quayside.storage import join, literal_path


@dataclass(frozen=True)
class CommandContext:
    """Context for one command run. The command must declare the options of each member it uses."""

    spark: SparkSession
    args: Namespace

    @cached_property
    def state(self) -> StateStore:
        return StateStore(self.spark, self.args.state)

    @cached_property
    def now(self) -> datetime:
        return self.args.now or utc_now()

    @property
    def env(self) -> JobEnv:
        return (
            self.args.env
            if "env" in self.args
            else JobEnv(self.args.database, self.args.bucket)
        )

    @property
    def root(self) -> str:
        if self.args.root:
            return self.args.root
        if "env" in self.args or "bucket" in self.args:
            return f"s3a://{self.env.bucket}"
        raise SystemExit(
            "give --listing or --root" if "listing" in self.args else "give --root"
        )

    @property
    def rules(self) -> RegistrationRules:
        return RegistrationRules(
            tuple(self.args.event_names), self.args.match, self.args.include_deleted
        )

    def policy(self, **limits: int | None) -> DispatchPolicy:
        return DispatchPolicy(
            self.args.byte_limit,
            settle=timedelta(seconds=self.args.settle_seconds),
            snapshot_from=self.args.snapshot_from,
            max_loads=self.args.max_loads,
            **limits,
        )

    def polls(self) -> PollSchedule | None:
        """Return the poll schedule, or None if loads use their own snapshot and need no marker."""
        durations = (self.args.poll_seconds, self.args.settle_seconds)
        schedule = PollSchedule(*(timedelta(seconds=seconds) for seconds in durations))
        return schedule if self.args.snapshot_from == "table" else None

    def database(self) -> str:
        """Create the database for published tables if needed and return its name."""
        name = self.args.env.database if "env" in self.args else self.args.database
        create_database(self.spark, name, join(self.root, "databases", name))
        return name

    def publisher(self, catalog: DataFrame) -> Publisher:
        mode = self.args.mode
        on_bad_line = self.args.on_bad_line
        return Publisher(
            self.root, catalog, mode, on_bad_line, database=self.database()
        )

    @property
    def events_folder(self) -> str:
        if not self.args.events:
            raise SystemExit("give --events")
        return self.args.events

    def events(self) -> DataFrame:
        return scan_table(self.spark, EVENTS, self.events_folder)

    def event_stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(EVENTS.ddl).options(
            **scans.NO_MAX_FILE_AGE_OPTIONS
        )
        reader = reader.option("maxFilesPerTrigger", self.args.files_per_group)
        return reader.parquet(
            literal_path(self.events_folder), recursiveFileLookup=True
        )

    def notice_lines(self) -> DataFrame | None:
        """Return the raw notifications supplied instead of events, or None if there are none."""
        if self.args.notices:
            return number_lines(scans.scan_folder(self.spark, self.args.notices, ""))
        body = (
            build_put_notification(self.args.object_key)
            if self.args.object_key
            else self.args.notice
        )
        return (
            None
            if body is None
            else create_local_dataframe(self.spark, [("", 1, body)], LINES.ddl)
        )

    def listing(self, events: DataFrame | None = None) -> DataFrame:
        """Return ``--listing`` if set, else the objects in ``events``, else all incoming ones."""
        return self.objects(
            events and filter_put_events(events, self.rules.event_names)
        )

    def objects(self, keys: DataFrame | None) -> DataFrame:
        if self.args.listing:
            return scan_table(self.spark, LISTING, self.args.listing)
        if keys is None:
            return landing.scan_objects(self.spark, self.root, INCOMING_PREFIX)
        return landing.look_up_objects(keys, self.root)

    def lines(self) -> DataFrame:
        return number_lines(scans.scan_folder(self.spark, self.root, self.args.folder))

    def feed(self, is_cdc: bool = False) -> Feed:
        return get_registered_feed(self.state, self.args.table, is_cdc)

    def published(self, is_cdc: bool = False) -> PublishedTable:
        return self.feed(is_cdc).published(self.spark, self.root)

    def layout(self) -> RecordSchema:
        columns = self.published().payload
        key = self.args.key
        if missing_cols := [
            name for name in (key, *self.args.precedence) if name not in columns
        ]:
            raise SystemExit(
                f"{self.args.table} has no column {', '.join(missing_cols)}"
            )
        precedence_cols = dict.fromkeys([*self.args.precedence, *columns])
        return RecordSchema(
            columns, key, tuple(name for name in precedence_cols if name != key)
        )

    def deliver(self, df: DataFrame) -> None:
        if self.args.output:
            df.write.parquet(self.args.output)
        else:
            df.show(truncate=60)


def print_value_counts(df: DataFrame, column: str) -> dict[str, int]:
    """Print and return the row count for each value of a low-cardinality column."""
    counts = dict(sorted(df.groupBy(column).count().collect()))
    print(json.dumps(counts))
    return counts
