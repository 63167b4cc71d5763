"""Shared CLI options and command registration."""

from __future__ import annotations

import inspect
from argparse import ArgumentTypeError
from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from quayside.cli.invocation import CommandContext
from quayside.functions.keys import INCOMING_PREFIX
from quayside.functions.messages import PUT_EVENTS, JobEnv
from quayside.functions.times import as_utc
from quayside.jobs.settling import PollSchedule
from quayside.operators.batching import BYTE_LIMIT
from quayside.operators.manifest import MAX_BATCHES, SETTLE_TIME

# A command handler, which may return an exit code.
type Action = Callable[[CommandContext], int | None]


def _parse_timestamp(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _parse_column_spec(text: str) -> tuple[str, str]:
    name, _, data_type = text.partition(":")
    return name, data_type or "string"


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text} is not NAME=VALUE")
    return name, value


# All options are defined here so they behave consistently across commands.
OPTIONS = {
    "state": {
        "required": True,
        "help": "folder of the stored ledger, registry and catalog",
    },
    "registry": {"help": "Parquet registry of source tables"},
    "catalog": {"help": "Parquet catalog of declared columns"},
    "ledger": {
        "help": "existing Parquet ledger to continue; it is not copied or changed"
    },
    "runs": {"help": "existing Parquet history of runs to continue"},
    "events": {"help": "Parquet arrival events"},
    "notices": {
        "help": "instead of --events: a folder of files with one JSON notice per line"
    },
    "notice": {"help": "instead of --events: one JSON notice"},
    "object-key": {"help": "instead of --events: the key of one object"},
    "advance-snapshots": {
        "action": "store_true",
        "help": "let newer markers move snapshots",
    },
    "listing": {"help": "Parquet listing of the bucket (default: ask --root)"},
    "root": {"help": "the bucket, with incoming/ and output/ (default: s3a://BUCKET)"},
    "bucket": {"required": True, "help": "the bucket's name in job envelopes"},
    "database": {
        "required": True,
        "help": "database in which published tables are named",
    },
    "env": {
        "required": True,
        "type": JobEnv.from_json,
        "help": "an envelope's env JSON",
    },
    "input": {"required": True, "help": "an envelope's input JSON"},
    "now": {
        "type": _parse_timestamp,
        "help": "the clock, in UTC (default: the real one)",
    },
    "event-names": {
        "nargs": "+",
        "default": PUT_EVENTS,
        "help": "events that count as writes",
    },
    "match": {"choices": ("directory", "prefix"), "default": "directory"},
    "include-deleted": {"action": "store_true", "help": "route to deleted tables too"},
    "byte-limit": {
        "type": int,
        "default": BYTE_LIMIT,
        "help": "bytes at which a batch closes",
    },
    "max-batches": {"type": int, "default": MAX_BATCHES, "help": "batches per poll"},
    "max-loads": {
        "type": int,
        "default": 10_000,
        "help": "loads at which a batch closes",
    },
    "poll-seconds": {"type": float, "default": PollSchedule.interval.total_seconds()},
    "max-open-runs": {"type": int, "help": "limit on open runs, earlier ones included"},
    "settle-seconds": {"type": float, "default": SETTLE_TIME.total_seconds()},
    "snapshot-from": {"choices": ("table", "load"), "default": "table"},
    "mode": {"choices": ("replace", "append"), "default": "replace"},
    "on-bad-line": {
        "choices": ("skip_line", "refuse_file", "refuse_partition"),
        "default": "refuse_file",
    },
    "checkpoint": {
        "required": True,
        "help": "folder in which the stream saves its progress",
    },
    "interval": {
        "help": 'such as "30 seconds" (default: stop when the input is worked off)'
    },
    "files-per-group": {
        "type": int,
        "default": 1000,
        "help": "event files per micro-batch",
    },
    "run": {
        "action": "store_true",
        "help": "store the result; without this, nothing is written",
    },
    "requests": {"required": True, "help": "folder for the JSON requests"},
    "folder": {
        "default": INCOMING_PREFIX,
        "help": "the folder of the bucket whose files are read",
    },
    "table": {"required": True, "help": "the table's name in the registry"},
    "prefix": {"required": True, "help": "the table's folder below incoming/"},
    "marker": {
        "required": True,
        "help": "the file in that folder that opens each full load",
    },
    "columns": {
        "required": True,
        "nargs": "+",
        "type": _parse_column_spec,
        "metavar": "NAME[:TYPE]",
    },
    "csv-options": {
        "nargs": "+",
        "default": (),
        "type": _parse_setting,
        "metavar": "NAME=VALUE",
    },
    "key": {"required": True, "help": "the column that identifies a record"},
    "precedence": {
        "nargs": "+",
        "default": (),
        "help": "columns that rank a repeated key's rows",
    },
    "keep": {"type": int, "default": 2, "help": "how many snapshots stay"},
    "export": {"required": True, "help": "folder of exported tables"},
    "output": {
        "help": "new Parquet folder for the result (default: show its first rows)"
    },
}
ARRIVAL_OPTIONS = (
    "events",
    "listing",
    "root",
    "event-names",
    "match",
    "include-deleted",
)
BATCH_OPTIONS = (
    "bucket",
    "database",
    "byte-limit",
    "max-loads",
    "settle-seconds",
    "snapshot-from",
)
PUBLISH_OPTIONS = ("root", "mode", "on-bad-line")
STREAMING_OPTIONS = ("checkpoint", "files-per-group")
TABLE_OPTIONS = ("state", "root", "table")
RECORD_OPTIONS = (*TABLE_OPTIONS, "key", "precedence")


class Command(NamedTuple):
    name: str
    summary: str
    options: tuple[str, ...]
    run: Action


class CommandRegistry(list[Command]):
    """Registered commands, in the order they appear in the help output."""

    def add(self, name: str, *options: str) -> Callable[[Action], Action]:
        """Return a decorator that registers a function as a command with the given options."""

        def decorator(action: Action) -> Action:
            self.append(Command(name, get_doc_summary(action), options, action))
            return action

        return decorator


def get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
