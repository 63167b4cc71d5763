"""Run the service's jobs and reports from a scheduler or a shell."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Iterable, Sequence

from pyspark.errors import PySparkRuntimeError
from pyspark.sql import SparkSession

from quayside.cli import reports, service, tables
from quayside.cli.invocation import CommandContext
from quayside.cli.options import OPTIONS, Command
from quayside.session import start_session

_COMMAND_GROUPS = {
    "report": (
        "Check or summarize the live service. Changes nothing.",
        reports.LIVE_REPORTS,
    ),
    "plan": ("Run a ready-made job or report on an export.", reports.PLANS),
}


def _add_commands(parser: ArgumentParser, commands: Iterable[Command], metavar: str):
    subparsers = parser.add_subparsers(required=True, metavar=metavar)
    for command in commands:
        help_text = command.summary.replace("%", "%%")
        subparser = subparsers.add_parser(
            command.name, help=help_text, description=command.summary
        )
        for option in dict.fromkeys(command.options):
            subparser.add_argument(f"--{option}", **OPTIONS[option])
        subparser.set_defaults(command=command)
    return subparsers


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="quayside", description=__doc__)
    subparsers = _add_commands(parser, [*service.COMMANDS, *tables.COMMANDS], "COMMAND")
    for name, (summary, commands) in _COMMAND_GROUPS.items():
        _add_commands(subparsers.add_parser(name, help=summary), commands, "NAME")
    return parser


def _get_or_create_session() -> SparkSession:
    """Return the active session unchanged, or create one with the recommended settings."""
    try:
        return SparkSession.active()
    except PySparkRuntimeError:
        return start_session()


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    return args.command.run(CommandContext(_get_or_create_session(), args)) or 0
