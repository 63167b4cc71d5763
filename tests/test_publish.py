"""Tests for publishing landed files. All malformed lines and corrupt files are synthetic."""

import gzip
import uuid
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quayside.jobs import dispatch, ingest, registry
from quayside.jobs.publish import QUARANTINED_LINES, Publisher, publish_typed_feed
from quayside.jobs.staging import stage_files
from quayside.schemas import CATALOG, EVENTS, LEDGER, LISTING, REGISTRY, RUNS
from quayside.sources.catalog import build_catalog
from quayside.sources.feeds import Feed
from quayside.sources.published import PublishedTable, create_database
from quayside.sources.state import StateStore
from quayside.sources.typed_csv import MULTILINE_OPTIONS
from tests.support import (
    ENV,
    NOW,
    at,
    entry,
    event,
    frame,
    land,
    load,
    get_query_plan,
    run,
    session_settings,
    create_state_store,
    table,
    values,
    version,
)

FEED = Feed("v__t", "v/T", {"id": "int", "text": "string"})


class BucketHarness:
    """Single-feed test bucket with helpers to land and publish files and inspect the output."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.publisher = Publisher(str(folder), FEED.catalog(spark))
        self.table = FEED.published(spark, str(folder))

    def land(self, files):
        land(self.folder, {f"v/T/{name}": text for name, text in files.items()})

    def publish(self, files, **overrides):
        self.land({name: text for name, text in files.items() if text is not None})
        keys_df = frame(
            self.spark, LISTING, [version(f"v/T/{name}", NOW) for name in files]
        )
        report_df = replace(self.publisher, **overrides).publish(
            FEED.files(keys_df, F.lit("0001"))
        )
        return {
            r.s3_key.removeprefix(FEED.folder): r.outcome for r in report_df.collect()
        }

    def rows(self):
        return values(self.table.read(), "identifier", "id")

    def quarantine(self):
        quarantine_df = self.publisher.records().read(QUARANTINED_LINES)
        return values(quarantine_df, "line_no", "line", "reason", "column_name")


@pytest.fixture
def bucket(spark, tmp_path):
    return BucketHarness(spark, tmp_path / "bucket")


def test_publish_isolates_file_failures_and_is_idempotent(bucket):
    files = {
        "good": "7,a header\n1,a\n\n1,a\n",
        "bad": "h\n2,b\nx,c\n",
        "header_only": "h\n",
        "no_bytes": "",
        "gone": None,
    }
    for _ in range(2):
        assert bucket.publish(files) == {
            "good": "ingested",
            "bad": "bad_file",
            "header_only": "ingested",
            "no_bytes": "missing_file",
            "gone": "missing_file",
        }
        assert bucket.rows() == [("good", 1), ("good", 1)]
        assert bucket.quarantine() == [(3, "x,c", "bad_int", "id")]
    (part_file,) = bucket.folder.glob(
        "output/v/T.parquet/snapshot=0001/identifier=good/*.parquet"
    )
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "GZIP"


def test_corrupt_gzip_does_not_fail_other_files(bucket):
    gzipped = gzip.compress(("h\n" + "".join(f"{n},a\n" for n in range(5000))).encode())
    outcomes = bucket.publish(
        {"whole.gz": gzipped, "torn.gz": gzipped[:-900], "fake.gz": "h\n1,a\n"}
    )
    assert outcomes == {
        "whole.gz": "ingested",
        "torn.gz": "bad_file",
        "fake.gz": "bad_file",
    }
    assert bucket.rows() == [("whole.gz", number) for number in range(5000)]


def test_edge_case_file_names_do_not_fail_scan_or_write(bucket):
    names = ["a", "b.deflate", "c.snappy", "n" * 244]
    too_long = ["n" * 250, "%" * 90]
    outcomes = bucket.publish(dict.fromkeys(names + too_long, "h\n1,a\n"))
    assert outcomes == dict.fromkeys(names, "ingested") | dict.fromkeys(
        too_long, "bad_target"
    )
    assert bucket.rows() == [(name, 1) for name in names]


def test_append_mode_duplicates_rows_on_rerun(bucket):
    for _ in range(2):
        bucket.publish({"a": "h\n1,a\n"}, mode="append")
    assert bucket.rows() == [("a", 1), ("a", 1)]


def test_corrected_file_overwrites_only_its_partition_even_when_empty(bucket):
    bucket.publish({"a": "h\n1,a\n", "b %41": "h\n2,b\n", "c": "h\n3,c\n"})
    unchanged_files = sorted(bucket.folder.glob("output/**/identifier=c/*"))
    bucket.publish({"a": "h\n4,d\n", "b %41": "h\n"})
    assert bucket.rows() == [("a", 4), ("c", 3)]
    assert sorted(bucket.folder.glob("output/**/identifier=c/*")) == unchanged_files


def test_publish_preserves_rows_from_other_files_in_same_partition(bucket):
    bucket.publish({"x/a": "h\n1,a\n"})
    assert bucket.publish({"y/a": "h\n2,b\n"}) == {"y/a": "ingested"}
    assert bucket.rows() == [("a", 1), ("a", 2)]

    bucket.land({"x/a": "h\nspoilt\n"})
    for policy in ("refuse_file", "skip_line"):
        outcomes = bucket.publish({"z/a": "h\n3,c\n"}, on_bad_line=policy)
        assert outcomes == {"z/a": "partition_refused"}
        assert bucket.rows() == [("a", 1), ("a", 2)]


def test_refuse_partition_policy_rejects_whole_partition_on_bad_line(bucket):
    files = {"x/a": "h\n1,a\n", "y/a": "h\n2\n", "b": "h\n3,c\n"}
    outcomes = bucket.publish(files, on_bad_line="refuse_partition")
    assert outcomes == {"x/a": "partition_refused", "y/a": "bad_file", "b": "ingested"}
    assert bucket.rows() == [("b", 3)]


def test_input_splits_and_batches_preserve_lines_and_line_numbers(
    spark, bucket, as_if_large
):
    lines = [
        '"torn' if number % 700 == 0 else f"{number},text" for number in range(1, 3000)
    ]
    files = {
        "long": "\n".join(lines),
        **{f"f{number}": "0,h\n1,a" for number in range(5)},
    }
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        bucket.publish(files, on_bad_line="skip_line", files_per_wave=2)
    assert bucket.rows() == [
        *((f"f{number}", 1) for number in range(5)),
        *(("long", number) for number in range(2, 3000) if number % 700),
    ]
    assert bucket.quarantine() == [
        (n, '"torn', "quoting", None) for n in range(700, 3000, 700)
    ]


@pytest.mark.parametrize("files, is_joined", [(1, False), (40, True)])
def test_published_rows_are_not_shuffled(bucket, monkeypatch, files, is_joined):
    plans = []
    monkeypatch.setattr(
        PublishedTable, "write", lambda _, df, mode: plans.append(get_query_plan(df))
    )
    bucket.publish({f"a{number}": "h\n1,a\n" for number in range(files)})
    assert len(plans) == 1 and "partitioning(" not in plans[0]
    assert ("BroadcastExchange" in plans[0]) == is_joined and "from_json" not in plans[
        0
    ]


@pytest.mark.parametrize("files", [3, 40])
def test_publishes_special_character_file_names_in_small_and_large_batches(
    bucket, files
):
    ids_by_name = {f"'\"\\${{é😀}} {number:02}": number for number in range(files)}
    bucket.publish({name: f"h\n{number},a\n" for name, number in ids_by_name.items()})
    assert bucket.rows() == list(ids_by_name.items())


def test_write_parallelism_scales_with_snapshot_fan_out(spark, bucket, monkeypatch):
    bucket.land({"hot": "h\n" + "1,a\n" * 20_000, "cold": "h\n2,b\n"})
    rows_per_task = []

    def count_rows_per_task(_, df, mode):
        rows_per_task.append(
            values(df.groupBy(F.spark_partition_id()).count(), "count")
        )

    monkeypatch.setattr(PublishedTable, "write", count_rows_per_task)
    for num_snapshots in (40, 200):
        name = F.when(F.col("id") > 0, "hot").otherwise("cold")
        keys_df = spark.range(num_snapshots + 1).withColumn(
            "s3_key", F.concat(F.lit(FEED.folder), name)
        )
        bucket.publisher.publish(FEED.files(keys_df, F.col("id").cast("string")))
    assert [sum(counts) for counts in rows_per_task] == [800_001, 4_000_001]
    assert (
        len(rows_per_task[1]) > 3 * len(rows_per_task[0])
        and max(rows_per_task[1]) < 400_000
    )


def test_feeds_with_custom_options_and_types_report_outcome_per_file(spark, tmp_path):
    columns = {"price": "decimal(5,2)", "text": "string"}
    feeds = [
        Feed("notes", "n", columns, {"sep": ";", **MULTILINE_OPTIONS}),
        Feed("bare", "b", columns, {"sep": "|", "header": "false"}),
        FEED,
    ]
    files = {
        "n/good": 'p;"t\n"\n1.50;"a;\r\n""b"""\n;\n',
        "n/_wrong_type": "p;t\n1;a\nx; b\n",
        "b/good": "2.25|c,d\r\n3|e\r\n",
        "b/short": "4\n",
        "v/T/good": "h\n5,f\n",
    }
    root = land(tmp_path / "bucket", files)
    state = StateStore(spark, str(tmp_path / "state"))
    for feed in feeds:
        registry.add_table(state, feed, "L1", at(9))
    events_df = frame(spark, EVENTS, [event(seq, key) for seq, key in enumerate(files)])
    listing_df = frame(spark, LISTING, [version(key, at(10)) for key in files])
    publisher = Publisher(root, state.read(CATALOG))

    for _ in range(2):
        ingest.run_service(state, publisher, events_df, listing_df, ENV, NOW)
        assert dict(values(state.read(LEDGER), "s3_key", "status")) == {
            f"incoming/{key}": "ingested" if "good" in key else "ingesting_error"
            for key in files
        }
        assert [
            values(feed.published(spark, root).read(), *feed.columns) for feed in feeds
        ] == [
            [(None, None), (Decimal("1.50"), 'a;\r\n"b"')],
            [(Decimal("2.25"), "c,d"), (3, "e")],
            [(5, "f")],
        ]
    quarantine_df = publisher.records().read(QUARANTINED_LINES)
    assert values(quarantine_df, "line_no", "line", "reason", "column_name") == [
        (1, "4", "malformed", None),
        (3, "x; b", "bad_value", "price"),
    ]


def test_run_succeeds_only_if_all_loads_are_ingested(spark, bucket):
    bucket.land({"a": "h\n1,a\n", "b": "h\n2,b\n", "bad": "h\nx\n"})
    statuses = {"a": "ingesting", "b": "ready", "bad": "ingesting", "done": "ingested"}
    loads = [
        load(n, f"v/T/{name}", status=statuses[name]) for n, name in enumerate(statuses)
    ]
    a, b, bad, done = (entry(n, f"v/T/{name}") for n, name in enumerate(statuses))
    entries_per_run = [[a, done], [a, b], [bad], [bad], [a, entry(99, "v/T/b")]]
    runs = [
        run(run_id, "RUNNING", *entries)
        for run_id, entries in enumerate(entries_per_run)
    ]
    tables = {LEDGER: loads, RUNS: [*runs, run(5, "RUNNING", envelope="{torn")]}
    state = create_state_store(spark, bucket.folder, tables)
    ingest.finish_open_runs(state, bucket.publisher, NOW)
    final_states = [
        run_state for _, run_state in values(state.read(RUNS), "run_id", "run_state")
    ]
    assert final_states == ["SUCCEEDED", *["FAILED"] * 5]
    assert bucket.rows() == [("a", 1)]


def test_batch_supports_multiple_feeds_and_rejects_targets_outside_bucket(
    spark, tmp_path
):
    conflicting_feed = replace(FEED, columns={"id": "int", "Snapshot": "string"})
    cdc_feed = conflicting_feed.changes()
    catalog = build_catalog(
        spark,
        {feed.source_table: feed.columns for feed in (conflicting_feed, cdc_feed)},
    )
    root = land(
        tmp_path / "bucket", {"v/T/a": "h\n1,own\n", "v/T__cdc/b": "h\n007,D,,2,own\n"}
    )
    database = f"lake_{uuid.uuid4().hex}"
    create_database(spark, database, str(tmp_path / "database"))
    entries = [
        entry(1, "v/T/a"),
        entry(2, "v/T__cdc/b"),
        entry(3, "v/T/a", name="undeclared"),
        entry(4, "v/T/a", s3_prefix="../../escaped"),
    ]

    runs_df = frame(spark, RUNS, [run(1, "RUNNING", *entries)])
    report_df = ingest.ingest_runs(Publisher(root, catalog, database=database), runs_df)

    assert values(report_df, "outcome") == [
        "bad_target",
        "ingested",
        "ingested",
        "no_schema",
    ]
    assert values(spark.table(f"{database}.published__v__t")) == [
        (1, "20240201090000", "a")
    ]
    assert values(spark.table(f"{database}.published__v__t__cdc")) == [
        ("007", "D", None, 2, "20240201090000", "b")
    ]
    assert not list(tmp_path.glob("escaped*"))


def test_file_shared_by_multiple_schemas_is_staged_once(spark, bucket, monkeypatch):
    bucket.land({"a": "h\n1,a\nx,2\n3\n"})
    types_by_feed = {
        "ints": ["int", "int"],
        "one": ["int"],
        "texts": ["string", "string"],
    }
    feeds = [
        Feed(name, name, dict(zip("pq", types)))
        for name, types in types_by_feed.items()
    ]
    catalog = build_catalog(spark, {feed.source_table: feed.columns for feed in feeds})
    entries = [entry(1, "v/T/a", name=name, s3_prefix=name) for name in types_by_feed]
    staged_line_counts = []

    def stage_files_spy(*args):
        stage = stage_files(*args)
        staged_line_counts.append(stage.lines.count())
        return stage

    monkeypatch.setattr("quayside.jobs.publish.stage_files", stage_files_spy)
    publisher = Publisher(str(bucket.folder), catalog, on_bad_line="skip_line")
    ingest.ingest_runs(publisher, frame(spark, RUNS, [run(1, "RUNNING", *entries)]))

    assert staged_line_counts == [4]
    actual = [
        values(feed.published(spark, publisher.root).read(), "p") for feed in feeds
    ]
    assert actual == [[], [3], ["1", "x"]]
    assert bucket.quarantine() == [
        (2, "1,a", "bad_int", "q"),
        (3, "x,2", "bad_int", "p"),
        (4, "3", "too_few_fields", None),
    ]


def test_service_resumes_with_originally_dispatched_snapshot(
    spark, bucket, monkeypatch
):
    bucket.land({"L1.csv": "h\n1,a\n", "bad": "h\nx\n"})
    state = create_state_store(spark, bucket.folder, {REGISTRY: [table(1, "v/T")]})
    events_df = frame(spark, EVENTS, [event(1, "v/T/L1.csv"), event(2, "v/T/bad")])
    listing_df = frame(
        spark, LISTING, [version("v/T/L1.csv", at(10)), version("v/T/bad", at(10))]
    )
    original_commit = StateStore.commit

    def fail_before_closing_runs(self, **changes):
        if RUNS in changes.get("upsert", {}):
            raise InterruptedError
        original_commit(self, **changes)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StateStore, "commit", fail_before_closing_runs)
        ingest.run_service(state, bucket.publisher, events_df, listing_df, ENV, NOW)
    state = state.reopen()
    assert values(state.read(LEDGER), "status") == ["ingesting", "ingesting"]
    state.commit(
        replace={REGISTRY: frame(spark, REGISTRY, [table(1, "v/T", snapshot=at(20))])}
    )

    for now in (NOW, at(999)):
        ingest.run_service(state, bucket.publisher, events_df, listing_df, ENV, now)
        assert values(bucket.table.read()) == [(1, "a", "20240201100000", "L1.csv")]
        final_statuses = values(state.read(LEDGER), "status", "modified")
        assert final_statuses == [("ingested", NOW), ("ingesting_error", NOW)]
        assert values(state.read(RUNS), "run_state", "stopped_at") == [("FAILED", NOW)]


def test_poll_during_ingest_leaves_new_run_open_and_publishes_no_duplicates(
    spark, bucket
):
    bucket.land({"a": "h\n1,a\n", "b": "h\n2,b\n"})
    loads = [load(1, "v/T/a"), load(2, "v/T/b")]
    state = create_state_store(
        spark, bucket.folder, {REGISTRY: [table(1, "v/T")], LEDGER: loads}
    )
    single_load_policy = dispatch.DispatchPolicy(byte_limit=1, max_batches=1)

    class ConcurrentPollPublisher(Publisher):
        def publish(self, files):
            dispatch.poll(state.reopen(), ENV, NOW, single_load_policy)
            return super().publish(files)

    dispatch.poll(state, ENV, NOW, single_load_policy)
    publisher = ConcurrentPollPublisher(
        str(bucket.folder), FEED.catalog(spark), mode="append"
    )
    ingest.finish_open_runs(state, publisher, NOW)

    assert bucket.rows() == [("a", 1)]
    assert values(state.read(LEDGER), "id", "status") == [
        (1, "ingested"),
        (2, "ingesting"),
    ]
    assert values(state.read(RUNS), "run_id", "run_state") == [
        (1, "SUCCEEDED"),
        (2, "RUNNING"),
    ]


def test_typed_values_and_line_breaks_round_trip(spark, tmp_path):
    columns = {
        "x": "double",
        "price": "decimal(5,2)",
        "time": "timestamp_ntz",
        "text": "string",
    }
    feed = Feed("typed", "v/T", columns, MULTILINE_OPTIONS)
    texts = ['a\r\nb\rc\n"d",\\', " padded ", "\\", '"', "#\n", "🧪\r"]
    quoted = ['"' + text.replace('"', '""') + '"' for text in texts]
    lines = [f"4.9E-324,1.50,2024-03-10 02:30:00.000001,{text}\n" for text in quoted]
    root = land(
        tmp_path, {"v/T/_d/_a+b %20[1].csv": "h\n" + "".join(lines) + ',,,""\n'}
    )
    published_table = publish_typed_feed(spark, root, feed, "01")
    typed_values = (5e-324, Decimal("1.50"), datetime(2024, 3, 10, 2, 30, 0, 1))
    expected = [(None,) * 4, *((*typed_values, text) for text in sorted(texts))]
    assert values(published_table.read()) == [
        (*row, "01", "_a+b %20[1].csv") for row in expected
    ]


def test_malformed_typed_file_leaves_table_unchanged(spark, bucket):
    bucket.land({"a": "h\n1,a\n"})
    publish_typed_feed(spark, str(bucket.folder), FEED, "01", ["incoming/v/T/a"] * 2)
    bucket.land({"a": "h\n2,a\n2147483648,a\n"})
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        publish_typed_feed(spark, str(bucket.folder), FEED, "01")
    assert bucket.rows() == [("a", 1)]
