"""Tests that streaming results are unchanged when micro-batches are replayed after a failure."""

import os
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest
from pyspark.errors import StreamingQueryException

from quayside.jobs.publish import Publisher
from quayside.plans.index import discover_plans
from quayside.plans.sql import load_statements
from quayside.schemas import EVENTS, LEDGER, LISTING, REGISTRY
from quayside.sources.feeds import Feed
from quayside.sources.state import StateStore
from quayside.streaming import announcements, arrivals, service
from quayside.streaming.batches import StreamOptions, for_each_batch
from tests.support import (
    ENV,
    assert_matches,
    at,
    reference_batches,
    event,
    frame,
    land,
    load,
    query,
    create_state_store,
    table,
    values,
    version,
)

STREAMS = {
    name: plan
    for name, plan in discover_plans().items()
    if plan.__module__.endswith("replays")
}


@pytest.fixture(scope="module")
def disturbed(spark, data_dir):
    """Return each stream's result when its second micro-batch fails once after committing."""
    delivery_counts = defaultdict(int)

    def start_with_failure(stream, step, options):
        def process_and_fail_once(batch_df, progress):
            step(batch_df, progress)
            delivery_counts[progress] += 1
            if progress.batch_id == 1 and delivery_counts[progress] == 1:
                raise InterruptedError

        with suppress(StreamingQueryException):
            streaming_query = for_each_batch(stream, process_and_fail_once, options)
            streaming_query.awaitTermination()
            return streaming_query
        return for_each_batch(stream, process_and_fail_once, options)

    def run_plan(plan):
        result_df = plan(spark, str(data_dir / "sf0.001"))
        return result_df.columns, result_df.collect()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        for module in (announcements, arrivals, service):
            patch.setattr(module, "for_each_batch", start_with_failure)
        results = dict(zip(STREAMS, pool.map(run_plan, STREAMS.values())))
    assert sum(count == 2 for count in delivery_counts.values()) == len(STREAMS)
    return results


@pytest.mark.parametrize("name", sorted(STREAMS.keys() & load_statements().keys()))
def test_micro_batch_replay_is_idempotent(disturbed, data_dir, name):
    assert_matches(*disturbed[name], data_dir / "sf0.001", load_statements()[name])


def test_due_loads_are_dispatched_once_and_batched_per_poll(disturbed, data_dir):
    _, rows = disturbed["stream_dispatch_loads"]
    _, due_loads = query(data_dir / "sf0.001", load_statements()["order_loads"])
    positions = {load_id: position for load_id, position, *_ in due_loads}
    assert sorted(row.load_id for row in rows) == sorted(positions)
    polls = [row.poll_no for row in sorted(rows)]
    assert polls == sorted(polls) and len(set(polls)) > 1
    for poll in set(polls):
        poll_rows = sorted(
            (row for row in rows if row.poll_no == poll),
            key=lambda r: positions[r.load_id],
        )
        expected = reference_batches([row.load_size for row in poll_rows], 100_000_000)
        assert [row.batch_no for row in poll_rows] == [batch for batch, *_ in expected]


def test_alert_is_raised_after_both_streams_pass_deadline(spark, tmp_path):
    root = str(tmp_path / "state")
    options = StreamOptions(str(tmp_path / "progress"))

    def run_and_collect_alerts(writes, events):
        streams = []
        for schema, rows in ((LISTING, writes), (EVENTS, events)):
            frame(spark, schema, rows).write.parquet(
                str(tmp_path / schema.name), mode="append"
            )
            streams.append(
                spark.readStream.schema(schema.ddl).parquet(str(tmp_path / schema.name))
            )
        announcements.watch_announcements(*streams, root, options).awaitTermination()
        return values(StateStore(spark, root).read(announcements.ALERTS), "s3_key")

    writes = [
        version("silent", at(10)),
        version("slow", at(10)),
        version("last", at(12)),
    ]
    assert run_and_collect_alerts(writes, []) == []
    assert run_and_collect_alerts([], [event(1, "other", at(10, 15))]) == []
    notifications = [event(2, "slow", at(10, 15)), event(3, "silent", at(10, 15, 1))]
    assert run_and_collect_alerts([], notifications) == ["incoming/silent"]


def test_files_of_any_name_and_age_are_published_once_across_restarts(spark, tmp_path):
    feed = Feed("v__t", "v/T", {"id": "int"})
    options = StreamOptions(str(tmp_path / "progress"))
    publisher = Publisher(str(tmp_path), feed.catalog(spark))
    files_per_run = [
        ["a.csv", "_b.csv"],
        [".c.csv", "_d/e.csv"],
        ["f.deflate", "old.csv"],
        [],
    ]
    for run_no, names in enumerate(files_per_run):
        land(tmp_path, {f"v/T/{name}": "h\n1\n" for name in names})
        if "old.csv" in names:
            os.utime(tmp_path / feed.folder / "old.csv", (1, 1))
        service.publish_continuously(
            publisher, feed, run_no.__str__, options
        ).awaitTermination()
    assert values(feed.published(spark, publisher.root).read()) == [
        (1, str(run_no), name.removeprefix("_d/"))
        for run_no, names in enumerate(files_per_run)
        for name in sorted(names)
    ]


def test_load_is_dispatched_after_min_age_without_new_input(spark, tmp_path):
    state = create_state_store(
        spark, tmp_path, {REGISTRY: [table(1, "v/T")], LEDGER: [load(1, "v/T/a")]}
    )
    state.read(LEDGER).write.parquet(str(tmp_path / "new"))
    loads_df = spark.readStream.schema(LEDGER.ddl).parquet(str(tmp_path / "new"))

    def dispatch_and_get_statuses(now):
        options = StreamOptions(str(tmp_path / "progress"), clock=lambda: now)
        service.dispatch_continuously(
            loads_df, state.root, ENV, options
        ).awaitTermination()
        return values(state.reopen().read(LEDGER), "status")

    assert [dispatch_and_get_statuses(at(10, 0, second)) for second in (30, 31)] == [
        ["ready"],
        ["ingesting"],
    ]
