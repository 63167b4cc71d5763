"""Commands for managing source tables and maintaining published tables."""

from __future__ import annotations

import json
import uuid

from quayside.cli.invocation import CommandContext
from quayside.cli.options import RECORD_OPTIONS, TABLE_OPTIONS, CommandRegistry
from quayside.jobs import evolve, maintenance, registry
from quayside.jobs.replica import Replica
from quayside.operators.evolution import resolve_layouts
from quayside.operators.file_checks import get_files_with_schemas, extract_file_headers
from quayside.schemas import CATALOG, REGISTRY
from quayside.sources.feeds import Feed
from quayside.sources.state import StateStore
from quayside.storage import join
from quayside.workspace import checkpoint

COMMANDS = CommandRegistry()


@COMMANDS.add(
    "add-table", "state", "now", "table", "prefix", "marker", "columns", "csv-options"
)
def _add_table(ctx: CommandContext) -> None:
    """Register a source table and declare its full-load and CDC schemas."""
    columns_and_options = dict(ctx.args.columns), dict(ctx.args.csv_options)
    feed = Feed(ctx.args.table, ctx.args.prefix.strip("/"), *columns_and_options)
    table_id = ctx.state.transact(registry.add_table, feed, ctx.args.marker, ctx.now)
    print(json.dumps({"id": table_id}))


@COMMANDS.add("retire-table", "state", "now", "table")
def _retire_table(ctx: CommandContext) -> None:
    """Stop routing files to a source table. Its loads and published rows are retained."""
    ctx.state.transact(registry.retire_table, ctx.args.table, ctx.now)


@COMMANDS.add("evolve", "state", "root", "folder", "database", "output")
def _evolve(ctx: CommandContext) -> None:
    """Evolve catalog schemas for files with changed headers and publish them by column name."""
    state_dfs = map(ctx.state.read, (REGISTRY, CATALOG))
    layouts = resolve_layouts(
        get_files_with_schemas(extract_file_headers(ctx.lines()), *state_dfs)
    )
    changed_layouts = checkpoint(layouts.where("field_names IS NOT NULL"))
    ctx.deliver(
        evolve.evolve_and_publish(ctx.state, ctx.root, changed_layouts, ctx.database())
    )


@COMMANDS.add("replicate", *RECORD_OPTIONS, "output")
def _replicate(ctx: CommandContext) -> None:
    """Sync a table's current-state replica with its published files."""
    store = StateStore(ctx.spark, join(ctx.root, "replicas", ctx.args.table))
    replica = Replica(store, ctx.args.table, ctx.layout())
    replica.catch_up(ctx.published().read(), ctx.published(is_cdc=True).read())
    ctx.deliver(replica.current())


@COMMANDS.add("compact", *TABLE_OPTIONS, "database")
def _compact(ctx: CommandContext) -> None:
    """Write a compacted copy of a table's published CDC data and point a view at it."""
    feed = ctx.feed(is_cdc=True)
    database = ctx.database()
    view_name = f"{feed.published_name}__compact"
    table_name = f"{view_name}_{uuid.uuid4().hex}"
    cdc_table = feed.published(ctx.spark, ctx.root)
    compacted_table = maintenance.compact(
        cdc_table, join(ctx.root, "compact", table_name)
    )
    maintenance.swap_view(
        compacted_table.expose(database, table_name), database, view_name
    )
    print(json.dumps({"view": view_name, "path": compacted_table.path}))


@COMMANDS.add("expire", *TABLE_OPTIONS, "database", "keep")
def _expire(ctx: CommandContext) -> None:
    """Expire all but the latest snapshots from a source's published full-load and CDC tables.

    Prints the directories that can now be deleted from storage.
    """
    database = ctx.database()
    tables = [
        feed.published(ctx.spark, ctx.root).expose(database, feed.published_name)
        for feed in (ctx.feed(), ctx.feed(is_cdc=True))
    ]
    expired = maintenance.expire_snapshots(*tables, ctx.args.keep)
    removable_paths = [
        join(table.folders.path, name)
        for table in tables
        for name in maintenance.list_expired_folders(table.folders)
    ]
    print(json.dumps({"expired": expired, "removable": removable_paths}))
