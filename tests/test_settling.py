"""Tests that settled loads are ingested correctly and without unnecessary processing."""

import pytest

from quayside.jobs import settling
from quayside.jobs.publish import Publisher
from quayside.jobs.register import ARRIVALS
from quayside.operators import validation
from quayside.operators.joins import BROADCAST_LIMIT_KEY
from quayside.operators.ordered import running
from quayside.schemas import LEDGER, REGISTRY
from quayside.sources.feeds import Feed
from quayside.sources.landing import inspect_files
from tests.support import (
    NOW,
    at,
    land,
    load,
    session_settings,
    create_state_store,
    table,
    values,
)

FEED = Feed("v__t", "v/T", {"id": "int", "text": "string"})


def spy_on(monkeypatch, target: str, func) -> list:
    """Patch `target` with a spy and return a list that records each call's first argument."""
    captured_dfs = []

    def spy(df, *args, **kwargs):
        captured_dfs.append(df)
        return func(df, *args, **kwargs)

    monkeypatch.setattr(target, spy)
    return captured_dfs


def test_file_lookup_has_no_array_columns_and_missing_files_skip_validation(
    spark, tmp_path, monkeypatch
):
    inspected_dfs = spy_on(
        monkeypatch, "quayside.jobs.publish.inspect_files", inspect_files
    )
    validated_dfs = spy_on(
        monkeypatch, "quayside.operators.validation.with_totals", validation.with_totals
    )
    root = land(
        tmp_path / "bucket", {"v/T/here": "h\n1,a\n", "v/U/undeclared": "h\n2,b\n"}
    )
    loads = [
        load(1, "v/T/here"),
        load(2, "v/T/gone"),
        load(3, "v/U/undeclared", table_id=2),
    ]
    state = create_state_store(
        spark, tmp_path, {REGISTRY: [table(1, "v/T"), table(2, "v/U")], LEDGER: loads}
    )

    settling.ingest_settled(state, Publisher(root, FEED.catalog(spark)), NOW)

    final_statuses = [
        status for _, status in values(state.read(LEDGER), "id", "status")
    ]
    assert final_statuses == ["ingested", "ingesting_error", "ingesting_error"]
    assert values(FEED.published(spark, root).read(), "id") == [1]
    assert not [
        name for name, dtype in inspected_dfs[0].dtypes if dtype.startswith("array")
    ]
    assert values(validated_dfs[0], "identifier") == ["here"]


@pytest.mark.parametrize("broadcast_bytes, sorts", [("1000000", 0), ("0", 1)])
def test_loads_use_snapshot_as_of_poll_and_are_sorted_only_above_broadcast_limit(
    spark, tmp_path, monkeypatch, broadcast_bytes, sorts
):
    timeline_dfs = spy_on(monkeypatch, "quayside.jobs.settling.running", running)
    loads = [
        load(hour, f"v/T/{hour}", at(1), created=at(hour)) for hour in range(10, 15)
    ]
    loads.append(load(15, "v/U/other", table_id=2))
    marker = {"table_id": 1, "is_marker": True}
    snapshot_changes = [
        {
            **marker,
            "load_id": 20 + old_hour,
            "received_at": at(hour),
            "old_snapshot": at(old_hour),
        }
        for hour, old_hour in [(11, 2), (11, 1), (13, 3)]
    ]
    tables = {
        REGISTRY: [table(1, "v/T"), table(2, "v/U")],
        LEDGER: loads,
        ARRIVALS: snapshot_changes,
    }
    state = create_state_store(spark, tmp_path, tables)

    with session_settings(spark, {BROADCAST_LIMIT_KEY: broadcast_bytes}):
        settling.ingest_settled(
            state, Publisher(str(tmp_path), FEED.catalog(spark)), NOW
        )

    assert values(state.read(settling.SETTLED_LOADS), "load_id", "snapshot") == [
        (load_id, f"202402010{hour}0000")
        for load_id, hour in enumerate([1, 3, 3, 9, 9, 9], 10)
    ]
    assert len(timeline_dfs) == sorts
