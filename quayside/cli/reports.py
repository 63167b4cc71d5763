"""Commands for reporting on the live service and running plans on exported tables."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from quayside.cli.invocation import CommandContext
from quayside.cli.options import RECORD_OPTIONS, TABLE_OPTIONS, Command, get_doc_summary
from quayside.operators import (
    bucket_reports,
    change_checks,
    changes,
    file_checks,
    ledger_checks,
    ledger_reports,
    routing,
    row_checks,
    runs,
    sketches,
)
from quayside.plans.index import discover_plans
from quayside.schemas import CATALOG, LEDGER, REGISTRY, RUNS, Table


class _ReportInput(NamedTuple):
    """A report argument's reader function and the CLI options it requires."""

    read: Callable[[CommandContext], object]
    options: tuple[str, ...]


def _state_table_input(table: Table) -> _ReportInput:
    return _ReportInput(lambda ctx: ctx.state.read(table), ("state",))


def _build_report_command(
    name: str, report_fn: Callable[..., DataFrame], *inputs: _ReportInput
) -> Command:
    def run(ctx: CommandContext) -> None:
        ctx.deliver(report_fn(*(source.read(ctx) for source in inputs)))

    options = [option for source in inputs for option in source.options]
    return Command(name, get_doc_summary(report_fn), (*options, "output"), run)


_LEDGER, _TABLES, _CATALOG, _RUNS = map(
    _state_table_input, (LEDGER, REGISTRY, CATALOG, RUNS)
)
_NOW = _ReportInput(lambda ctx: ctx.now, ("now",))
_LISTING = _ReportInput(CommandContext.listing, ("listing", "root"))
_LINES = _ReportInput(CommandContext.lines, ("root", "folder"))
_FULL_LOADS = _ReportInput(lambda ctx: ctx.published().read(), TABLE_OPTIONS)
_CHANGES = _ReportInput(lambda ctx: ctx.published(is_cdc=True).read(), TABLE_OPTIONS)
_LAYOUT = _ReportInput(CommandContext.layout, RECORD_OPTIONS)
_KEY = _ReportInput(lambda ctx: ctx.args.key, ("key",))
_SESSION = _ReportInput(lambda ctx: ctx.spark, ())
_EXPORT = _ReportInput(lambda ctx: ctx.args.export, ("export",))

LIVE_REPORTS = [
    _build_report_command("audit_ledger", ledger_checks.audit_ledger, _LEDGER, _TABLES),
    _build_report_command(
        "identifier_collisions", ledger_checks.identifier_collisions, _LEDGER
    ),
    _build_report_command(
        "reconcile_bucket_ledger",
        ledger_checks.reconcile_with_listing,
        _LEDGER,
        _LISTING,
    ),
    _build_report_command(
        "snapshot_drift", ledger_checks.snapshot_drift, _LEDGER, _TABLES
    ),
    _build_report_command("file_size_outliers", ledger_checks.size_outliers, _LEDGER),
    _build_report_command("approx_size_quantiles", sketches.size_quantiles, _LEDGER),
    _build_report_command(
        "backlog_by_table", ledger_reports.backlog_by_table, _LEDGER, _TABLES
    ),
    _build_report_command("load_latency", ledger_reports.load_latency, _LEDGER, _RUNS),
    _build_report_command(
        "snapshot_generations", ledger_reports.snapshot_generations, _LEDGER
    ),
    _build_report_command(
        "double_dispatched_loads", runs.double_dispatched_loads, _RUNS
    ),
    _build_report_command("run_concurrency", runs.run_concurrency, _RUNS),
    _build_report_command("rerun_groups", runs.rerun_groups, _RUNS),
    _build_report_command(
        "route_by_loose_prefix", routing.compare_routing, _LISTING, _TABLES
    ),
    _build_report_command(
        "unrouted_folders", bucket_reports.unrouted_folders, _LISTING, _TABLES
    ),
    _build_report_command(
        "feed_silences", bucket_reports.feed_silences, _LISTING, _TABLES, _NOW
    ),
    _build_report_command("folder_size_rollup", bucket_reports.folder_sizes, _LISTING),
    _build_report_command(
        "bad_lines", file_checks.bad_lines, _LINES, _TABLES, _CATALOG
    ),
    _build_report_command(
        "header_drift", file_checks.header_drift, _LINES, _TABLES, _CATALOG
    ),
    _build_report_command(
        "profile_incoming_columns",
        file_checks.profile_columns,
        _LINES,
        _TABLES,
        _CATALOG,
    ),
    _build_report_command(
        "infer_undeclared_schemas", file_checks.infer_schemas, _LINES, _TABLES, _CATALOG
    ),
    _build_report_command("resent_files", file_checks.resent_files, _LINES),
    _build_report_command(
        "duplicate_record_keys", row_checks.duplicate_keys, _FULL_LOADS, _LAYOUT
    ),
    _build_report_command("snapshot_diff", changes.snapshot_diff, _FULL_LOADS, _LAYOUT),
    _build_report_command(
        "state_as_of", changes.state_as_of, _FULL_LOADS, _CHANGES, _LAYOUT, _NOW
    ),
    _build_report_command(
        "replay_reconciliation",
        changes.replay_differences,
        _FULL_LOADS,
        _CHANGES,
        _LAYOUT,
    ),
    _build_report_command("record_history", changes.record_history, _CHANGES, _LAYOUT),
    _build_report_command("net_changes", changes.net_changes, _CHANGES, _LAYOUT),
    _build_report_command(
        "daily_change_activity", change_checks.daily_activity, _CHANGES, _LAYOUT
    ),
    _build_report_command(
        "change_sequence_gaps", change_checks.sequence_gaps, _CHANGES
    ),
    _build_report_command(
        "out_of_order_change_files", change_checks.file_order, _CHANGES
    ),
    _build_report_command(
        "change_order_violations",
        change_checks.order_violations,
        _FULL_LOADS,
        _CHANGES,
        _LAYOUT,
    ),
    _build_report_command("approx_hot_records", sketches.hot_keys, _CHANGES, _KEY),
    _build_report_command("audit_sample", row_checks.sample_per_file, _CHANGES),
]

PLANS = [
    _build_report_command(name, plan, _SESSION, _EXPORT)
    for name, plan in discover_plans().items()
]
