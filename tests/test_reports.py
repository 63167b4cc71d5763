"""Tests for audit checks and summary reports, using small inputs with hand-computed results."""

from datetime import date

from quayside.operators import (
    bucket_reports,
    change_checks,
    ledger_checks,
    ledger_reports,
)
from quayside.operators.changes import RecordSchema
from quayside.schemas import LEDGER, LISTING, REGISTRY, RUNS
from quayside.session import create_local_dataframe
from tests.support import at, entry, frame, load, run, table, values, version

TABLES = [table(1, "v/T"), table(2, "v/OLD", deleted=at(1)), table(3, "v/IDLE")]
LAYOUT = RecordSchema({"id": "int", "text": "string"}, "id", ("text",))
CHANGE_SCHEMA = "seq string, identifier string, oper string, id int, timestamp string"


def make_changes_df(spark, *rows):
    padded_rows = [(*row, *[None] * (5 - len(row))) for row in rows]
    return create_local_dataframe(spark, padded_rows, CHANGE_SCHEMA).selectExpr(
        "*", "'01' AS snapshot", "'' AS text"
    )


def test_sequence_gaps(spark):
    changes = [
        ("1", "a"),
        ("002", "a"),
        ("5", "c"),
        ("5", "b"),
        ("x", "d"),
        ("200", "e"),
    ]
    gaps_df = change_checks.sequence_gaps(make_changes_df(spark, *changes))
    assert values(gaps_df) == [(3, 4, 2, "a", "b"), (6, 199, 194, "b", "e")]


def test_file_order_counts_late_and_resent_rows(spark):
    changes_df = make_changes_df(
        spark, ("1", "a"), ("4", "a"), ("2", "b"), ("4", "b"), ("5", "b")
    )
    assert values(change_checks.file_order(changes_df)) == [
        ("01", "a", 2, 1, 4, None, 0, 0),
        ("01", "b", 3, 2, 5, 4, 2, 1),
    ]


def test_order_violations(spark):
    full_load_df = create_local_dataframe(spark, [(1, "01")], "id int, snapshot string")
    ops = [("I", 1), ("D", 1), ("U", 1), ("D", 2), ("I", 2)]
    changes_df = make_changes_df(
        spark, *((str(seq), "a", *op) for seq, op in enumerate(ops, 1))
    )
    assert values(change_checks.order_violations(full_load_df, changes_df, LAYOUT)) == [
        (1, 1, "01", "a", "insert_of_present", None),
        (1, 3, "01", "a", "update_of_absent", 2),
        (2, 4, "01", "a", "delete_of_absent", None),
    ]


def test_daily_activity(spark):
    ops = [
        (1, "I", 1, 1),
        (2, "I", 2, 1),
        (3, "U", 2, 1),
        (3, "U", 2, 1),
        (4, "D", 1, 3),
    ]
    changes = [
        (str(seq), "a", *op, f"2024-02-0{day} 10:00:00") for seq, *op, day in ops
    ]
    changes_df = make_changes_df(
        spark, *changes, ("5", "a", "I", 3, "2024-02-30 10:00:00")
    )
    assert values(change_checks.daily_activity(changes_df, LAYOUT)) == [
        (date(2024, 2, 1), 2, 1, 0, 2, 2, 2),
        (date(2024, 2, 3), 0, 0, 1, 1, 1, 1),
    ]


def test_ledger_audit_findings(spark):
    loads = [
        load(1, "v/T/a"),
        load(2, "v/T/a", at(11), status="ingested"),
        load(3, "v/T/a", at(11), status="READY"),
        load(4, "v/T/b", table_id=9),
        load(5, "v/OLD/c", table_id=2),
        load(6, "v/T/d", table_id=3),
    ]
    ledger_df = frame(spark, LEDGER, loads)
    registry_df = frame(spark, REGISTRY, TABLES)
    assert values(
        ledger_checks.audit_ledger(ledger_df, registry_df), "id", "finding"
    ) == [
        (1, "overtaken"),
        (3, "repeated_version"),
        (3, "unknown_status"),
        (4, "orphan"),
        (5, "deleted_table"),
        (6, "wrong_table"),
    ]


def test_identifier_collisions(spark):
    loads = [
        load(1, "x/a"),
        load(2, "x/a"),
        load(3, "y/a", status="ingested"),
        load(4, "x__cdc/a"),
    ]
    assert values(ledger_checks.identifier_collisions(frame(spark, LEDGER, loads))) == [
        (1, False, "a", 2, 3, 2, "incoming/x/a", "incoming/y/a")
    ]


def test_reconcile_ledger_with_listing(spark):
    ledger_df = frame(
        spark, LEDGER, [load(1, "same"), load(2, "grown"), load(3, "lost")]
    )
    sizes = {"same": 1, "grown": 7, "new": None}
    versions = [version(key, at(10), size) for key, size in sizes.items()]
    mismatches_df = ledger_checks.reconcile_with_listing(
        ledger_df, frame(spark, LISTING, versions)
    )
    assert values(mismatches_df.drop("s3_modified")) == [
        ("incoming/grown", "size_differs", 7, 1, 1),
        ("incoming/lost", "not_in_bucket", None, 1, 1),
        ("incoming/new", "not_registered", 0, None, 0),
    ]


def test_snapshot_drift(spark):
    drifted = [
        load(1, "a", size=3, snapshot=at(8)),
        load(2, "t__cdc/b", size=4, snapshot=at(8)),
    ]
    others = [
        load(3, "c", snapshot=at(9, 0, 0.5)),
        load(4, "d", snapshot=at(8), status="ingested"),
    ]
    ledger_df = frame(spark, LEDGER, drifted + others)
    registry_df = frame(spark, REGISTRY, TABLES)
    assert values(ledger_checks.snapshot_drift(ledger_df, registry_df)) == [
        (1, "20240201080000", "20240201090000", 1, 1, 7)
    ]


def test_size_outliers(spark):
    loads = [
        load(n, "a", size=size)
        for n, size in enumerate([9, 10, 1000, 1001, *[100] * 6])
    ]
    outliers_df = ledger_checks.size_outliers(frame(spark, LEDGER, loads))
    assert values(outliers_df, "s3_size", "median_size", "direction") == [
        (9, 100, "small"),
        (1001, 100, "large"),
    ]


def test_backlog_by_table(spark):
    loads = [
        load(1, "a", at(3), 5),
        load(2, "a", at(4), 6),
        load(3, "a", at(5), status="ingested"),
    ]
    ledger_df = frame(spark, LEDGER, [*loads, load(4, "a", table_id=9, status="odd")])
    assert values(
        ledger_reports.backlog_by_table(ledger_df, frame(spark, REGISTRY, TABLES[:2]))
    ) == [
        (1, "v__t", 2, 0, 1, 0, 0, 11, at(3), at(5)),
        (2, "v__old", 0, 0, 0, 0, 0, 0, None, None),
        (9, None, 0, 0, 0, 0, 1, 0, None, None),
    ]


def test_load_latency(spark):
    ledger_df = frame(
        spark, LEDGER, [load(n, "a", created=at(10, 0, n)) for n in (1, 2, 3)]
    )
    runs = [
        run(1, "FAILED", entry(2, "a"), stopped_at=at(10, 0, 7)),
        run(2, "SUCCEEDED", entry(1, "a"), stopped_at=at(10, 0, 8)),
        run(3, "SUCCEEDED", entry(1, "a"), stopped_at=at(10, 0, 9)),
    ]
    assert values(ledger_reports.load_latency(ledger_df, frame(spark, RUNS, runs))) == [
        (1, date(2024, 2, 1), 3, 1, 2_000_000, 3_000_000, 8_000_000, 8_000_000)
    ]


def test_snapshot_generations(spark):
    first_generation = [
        load(1, "a"),
        load(2, "a", status="ingested"),
        load(3, "t__cdc/b"),
    ]
    ledger_df = frame(spark, LEDGER, [*first_generation, load(4, "a", snapshot=at(12))])
    assert values(ledger_reports.snapshot_generations(ledger_df)) == [
        (1, at(9), 1, at(12), 2, 1, 3, True),
        (1, at(12), 2, None, 1, 0, 1, False),
    ]


def test_unrouted_folders(spark):
    uploads = [
        ("v/T/a", 1),
        ("v/OLD/a", 2),
        ("v/OLD/a", 2),
        ("v/OLD/a", 3),
        ("v/T2/a", 4),
    ]
    listing_df = frame(
        spark, LISTING, [version(key, at(hour), 5) for key, hour in uploads]
    )
    assert values(
        bucket_reports.unrouted_folders(listing_df, frame(spark, REGISTRY, TABLES))
    ) == [
        ("incoming/v/OLD/", 1, 2, 10, at(2), at(3), 2),
        ("incoming/v/T2/", 1, 1, 5, at(4), at(4), None),
    ]


def test_feed_delivery_gaps(spark):
    listing_df = frame(
        spark, LISTING, [version("v/T/a", at(hour)) for hour in (1, 25, 50)]
    )
    gaps_df = bucket_reports.feed_silences(
        listing_df, frame(spark, REGISTRY, TABLES), at(60)
    )
    assert values(gaps_df) == [
        (1, at(25), at(50), 25 * 3600, False),
        (3, at(0), at(60), 60 * 3600, True),
    ]


def test_folder_sizes(spark):
    versions = [
        version("x/a", at(1), 50),
        version("x/a", at(2), 5),
        version("b", at(1), 20),
    ]
    assert values(
        bucket_reports.folder_sizes(frame(spark, LISTING, versions), small_below=10)
    ) == [
        ("", 0, 2, 25, 1, 50),
        ("incoming/", 1, 2, 25, 1, 50),
        ("incoming/x/", 2, 1, 5, 1, 50),
    ]
