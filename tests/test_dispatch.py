import json
from datetime import timedelta

import pytest

from quayside.jobs import dispatch, statuses
from quayside.jobs.dispatch import DispatchPolicy
from quayside.operators import manifest
from quayside.schemas import LEDGER, REGISTRY, RUNS
from tests.support import (
    ENV,
    NOW,
    at,
    reference_batches,
    entry,
    frame,
    load,
    get_query_plan,
    run,
    create_state_store,
    table,
    values,
)

TABLES = [table(1, "v/T", snapshot=at(10))]


def test_only_ready_loads_of_registered_tables_past_min_age_are_due(spark, tmp_path):
    boundary_loads = [
        load(age, "v/T/a", NOW - timedelta(seconds=age)) for age in (29, 30, 31)
    ]
    ineligible_loads = [load(1, "v/T/a", table_id=99), load(2, "v/T/a", status="READY")]
    state = create_state_store(
        spark, tmp_path, {REGISTRY: TABLES, LEDGER: boundary_loads + ineligible_loads}
    )
    due_df = manifest.build_due_manifest(state.read(LEDGER), state.read(REGISTRY), NOW)
    assert values(due_df, "load_id") == [31]
    assert "EqualTo(status,ready)" in get_query_plan(due_df)


@pytest.mark.parametrize(("source", "hour"), [("table", "10"), ("load", "09")])
def test_manifest_takes_snapshot_from_table_or_load(spark, source, hour):
    ledger_df = frame(spark, LEDGER, [load(1, "v/T/a")])
    registry_df = frame(spark, REGISTRY, TABLES)
    due_df = manifest.build_due_manifest(
        ledger_df, registry_df, NOW, snapshot_from=source
    )
    assert values(due_df, "snapshot") == [f"20240201{hour}0000"]


def test_poll_dispatches_each_load_once_and_leaves_other_rows_unchanged(
    spark, tmp_path
):
    pending = [
        load(load_id, f'v/T/"ü\\{load_id}', at(10, load_id), 60) for load_id in range(5)
    ]
    ingested = load(9, "v/T/z", status="ingested")
    state = create_state_store(
        spark, tmp_path, {REGISTRY: TABLES, LEDGER: [*pending, ingested]}
    )
    policy = DispatchPolicy(byte_limit=100, max_batches=2)

    dispatch.poll(state, ENV, NOW, policy)
    dispatched = [row | {"status": "ingesting", "modified": NOW} for row in pending[:4]]
    assert values(state.read(LEDGER)) == values(
        frame(spark, LEDGER, [*dispatched, pending[4], ingested])
    )

    dispatch.poll(state, ENV, NOW, policy)
    version_before = state.version
    dispatch.poll(state, ENV, NOW, policy)
    assert state.version == version_before

    envelopes = [
        json.loads(text) for _, text in values(state.read(RUNS), "run_id", "envelope")
    ]
    expected_entries = [
        entry(load_id, f'v/T/"ü\\{load_id}', load_size=60, snapshot="20240201100000")
        for load_id in range(5)
    ]
    batches = [json.loads(envelope["input"])["tables"] for envelope in envelopes]
    assert batches == [
        expected_entries[:2],
        expected_entries[2:4],
        expected_entries[4:],
    ]
    assert json.loads(envelopes[0]["env"]) == {
        "GLUE_DATABASE_NAME": "lake",
        "S3_BUCKET": "landing-test",
    }


@pytest.mark.parametrize(
    "pattern", [[99, 100], [99, 10**17], [150, -400, 70, 90, 180], [0]]
)
def test_queue_head_filter_keeps_all_loads_of_first_batches(spark, pattern):
    sizes = pattern * 40
    loads = [
        load(position, "v/T/a", at(1, position), size)
        for position, size in enumerate(sizes)
    ]
    due_df = manifest.build_due_manifest(
        frame(spark, LEDGER, loads), frame(spark, REGISTRY, TABLES), NOW
    )
    head_ids = values(
        due_df.where(manifest.queue_head_filter(due_df, 3, byte_limit=100)), "load_id"
    )
    required_count = sum(batch_id < 3 for batch_id, *_ in reference_batches(sizes, 100))
    assert head_ids == list(range(len(head_ids))) and len(head_ids) >= required_count
    if min(pattern) > 0:
        assert len(head_ids) <= 2 * required_count


def test_batch_of_empty_files_closes_at_max_loads(spark, tmp_path):
    loads = [load(load_id, "v/T/a", size=0) for load_id in range(10)]
    state = create_state_store(spark, tmp_path, {REGISTRY: TABLES, LEDGER: loads})
    batched_df = dispatch.poll(state, ENV, NOW, DispatchPolicy(max_loads=4))
    assert values(batched_df, "batch_id") == [0] * 4 + [1] * 4 + [2] * 2


def test_drain_backlog_persists_and_returns_same_poll_assignments(spark, tmp_path):
    loads = [load(load_id, "v/T/a", size=100) for load_id in range(5)]
    state = create_state_store(spark, tmp_path, {REGISTRY: TABLES, LEDGER: loads})
    result_df = dispatch.drain_backlog(
        state, ENV, NOW, byte_limit=100, batches_per_poll=2
    )
    for df in (result_df, state.read(dispatch.DISPATCHES)):
        assert values(df, "poll_no", "batch_no") == [divmod(i, 2) for i in range(5)]


def test_existing_open_runs_count_toward_max_open_runs(spark, tmp_path):
    loads = [load(load_id, "v/T/a", size=100) for load_id in range(5)]
    runs = [run(7, "RUNNING"), run(8, "FAILED")]
    state = create_state_store(
        spark, tmp_path, {REGISTRY: TABLES, LEDGER: loads, RUNS: runs}
    )
    dispatch.poll(state, ENV, NOW, DispatchPolicy(byte_limit=100, max_open_runs=3))
    assert values(state.read(RUNS).where("run_state = 'RUNNING'"), "run_id") == [
        7,
        9,
        10,
    ]


def test_writes_one_request_per_prefix_when_keys_span_partitions(
    spark, tmp_path, as_if_large
):
    tables = [*TABLES, table(2, "v/T"), table(3, 'v/"%s"')]
    loads = [load(n, f'v/T/"\n{n % 40:02}', table_id=1 + n % 2) for n in range(90)]
    ledger_df = frame(spark, LEDGER, [*loads, load(99, "only", table_id=3)])
    dispatch.write_requests_by_prefix(
        ledger_df, frame(spark, REGISTRY, tables), str(tmp_path)
    )
    requests = [json.loads(path.read_text()) for path in tmp_path.iterdir()]
    assert {request["prefix"]: request["loadObjectKeys"] for request in requests} == {
        "v/T": sorted(row["s3_key"] for row in loads),
        'v/"%s"': ["incoming/only"],
    }


def test_close_runs_is_idempotent(spark, tmp_path):
    loads = [load(load_id, "v/T/a", status="ingesting") for load_id in (1, 2, 3)]
    runs = [
        run(1, "REJECTED", entry(1, "a"), entry(2, "a")),
        run(2, "SUCCEEDED", entry(2, "a")),
    ]
    state = create_state_store(spark, tmp_path, {LEDGER: loads, RUNS: runs})
    for now in (NOW, at(999)):
        statuses.close_runs(state, now)
        assert values(state.read(LEDGER), "id", "status", "modified") == [
            (1, "ingesting_error", NOW),
            (2, "ingested", NOW),
            (3, "ingesting", at(10)),
        ]


def test_abandoned_load_is_requeued_until_retries_are_exhausted(spark, tmp_path):
    loads = [load(load_id, "v/T/a", status="ingesting") for load_id in (1, 2, 3)]
    runs = [
        *(run(run_id, "FAILED", entry(2, "a")) for run_id in range(3)),
        run(5, "RUNNING", *(entry(load_id, "a") for load_id in (1, 2, 3))),
        run(6, "RUNNING", entry(3, "a"), started_at=NOW),
    ]
    state = create_state_store(spark, tmp_path, {LEDGER: loads, RUNS: runs})
    assert values(statuses.abandon_runs(state, NOW), "id") == [1, 2]
    statuses.requeue(state, NOW + timedelta(hours=2))
    expected = [(1, "ready"), (2, "ingesting_error"), (3, "ingesting")]
    assert values(state.read(LEDGER), "id", "status") == expected
