"""Tests for routing and registration. All malformed event bodies are synthetic."""

import random

import pytest

from quayside.jobs import register
from quayside.jobs.register import ARRIVALS
from quayside.operators import routing
from quayside.operators.ledger import set_audit_timestamps
from quayside.operators.registration import RegistrationRules, filter_put_events
from quayside.schemas import EVENTS, LEDGER, LISTING, REGISTRY
from quayside.session import create_local_dataframe
from tests.support import (
    NOW,
    at,
    event,
    frame,
    load,
    notice_body,
    get_query_plan,
    create_state_store,
    table,
    values,
    version,
)

TABLES = [table(1, "v/T"), table(2, "v/T2"), table(3, "v/OLD", deleted=at(1))]


def get_routes(spark, rules, *keys):
    objects_df = frame(spark, LISTING, [version(key, at(10)) for key in keys])
    routed_rows = rules.route(objects_df, frame(spark, REGISTRY, TABLES)).collect()
    routes_by_key = {
        row.s3_key: (row.table_id, row.is_cdc, row.is_marker) for row in routed_rows
    }
    return [routes_by_key[f"incoming/{key}"] for key in keys]


def test_directory_routing_requires_exact_case_sensitive_match(spark):
    keys = [
        "v/T/L1.csv",
        "v/T2__cdc/x/a.csv",
        "v/t/a.csv",
        "v/T",
        "v/T3/a.csv",
        "v/OLD/a.csv",
    ]
    unmatched = (None, False, False)
    assert get_routes(spark, RegistrationRules(), *keys) == [
        (1, False, True),
        (2, True, False),
        *[unmatched] * 4,
    ]


def test_prefix_routing_matches_sibling_directories_with_same_prefix(spark):
    rules = RegistrationRules(match="prefix", include_deleted=True)
    routes = get_routes(
        spark, rules, "v/T2__cdc/a.csv", "v/T2/L1.csv", "v/T__cdc/a.csv", "v/OLD/a.csv"
    )
    assert routes == [
        (1, False, False),
        (1, False, False),
        (1, True, False),
        (3, False, False),
    ]


@pytest.mark.parametrize("route", [routing.route_by_directory, routing.route_by_prefix])
def test_empty_root_routes_keys_without_incoming_prefix(spark, route, as_if_large):
    keys_df = create_local_dataframe(
        spark, [["top/a"], ["v/T/a"], ["x"], [None]], "s3_key string"
    )
    routed_df = route(
        keys_df, frame(spark, REGISTRY, [*TABLES, table(4, "top")]), root=""
    )
    assert values(routed_df, "table_id") == [None, None, 1, 4]


def test_routing_does_not_shuffle(spark):
    keys_df = spark.range(9).selectExpr("string(id) AS s3_key")
    plan = get_query_plan(
        routing.route_to_owner(keys_df, frame(spark, REGISTRY, TABLES))
    )
    assert "hashpartitioning" not in plan and "NestedLoop" not in plan


def test_non_put_events_are_included_only_when_specified(spark):
    copy_event = event(2, "", body=notice_body("incoming/b", name="CopyObject"))
    events_df = frame(spark, EVENTS, [event(1, "a"), copy_event])
    assert values(filter_put_events(events_df), "arrival_seq") == [1]
    assert values(
        filter_put_events(events_df, ("PutObject", "CopyObject")), "arrival_seq"
    ) == [1, 2]


def test_audit_timestamps_preserve_created_and_update_modified(spark):
    ledger_df = frame(spark, LEDGER, [{"id": 1, "created": at(1)}, {"id": 2}])
    inserted_df = set_audit_timestamps(ledger_df, at(2), is_update=False)
    assert values(inserted_df, "created", "modified") == [
        (at(1), at(2)),
        (at(2), at(2)),
    ]
    updated_df = set_audit_timestamps(inserted_df, at(3), is_update=True)
    assert values(updated_df, "created", "modified") == [(at(1), at(3)), (at(2), at(3))]


def reference_registration(events, versions, registered):
    """Register events sequentially; return per-event outcome and snapshot, plus final snapshots."""
    snapshots = {"v/T": at(9), "v/T2": at(9)}
    registered = set(registered)
    results = []
    for seq, (key, received_at) in enumerate(events):
        modified_at = max(
            (t for k, t in versions if k == key and t <= received_at), default=None
        )
        prefix = key.rpartition("/")[0].removesuffix("__cdc")
        if modified_at is None:
            results.append((seq, "missing_object", None))
        elif prefix not in snapshots:
            results.append((seq, "unknown_table", None))
        elif (key, modified_at) in registered:
            results.append((seq, "duplicate", None))
        else:
            registered.add((key, modified_at))
            if key == f"{prefix}/L1.csv":
                snapshots[prefix] = modified_at
            results.append((seq, "registered", snapshots[prefix]))
    return results, snapshots


def test_registration_matches_sequential_reference(spark, tmp_path, as_if_large):
    rng = random.Random(5)
    folders = ["v/T", "v/T__cdc", "v/T2", "v/OLD"]
    keys = [f"{folder}/{name}.csv" for folder in folders for name in ("L1", "a", "b")]
    versions, events = (
        [
            (rng.choice([*keys, *keys[:1] * 6]), at(10, rng.randrange(200)))
            for _ in range(count)
        ]
        for count in (150, 400)
    )
    loads = [load(40 + index, *fields) for index, fields in enumerate(versions[:30])]
    state = create_state_store(spark, tmp_path, {REGISTRY: TABLES, LEDGER: loads})
    events_df = frame(
        spark, EVENTS, [event(seq, *fields) for seq, fields in enumerate(events)]
    )
    listing_df = frame(spark, LISTING, [version(*fields) for fields in versions])

    outcomes_df = register.register_arrivals(state, events_df, listing_df, NOW)

    expected, snapshots = reference_registration(events, versions, versions[:30])
    assert values(outcomes_df, "arrival_seq", "outcome", "snapshot") == expected
    assert snapshots.items() <= set(
        values(state.read(REGISTRY), "s3_prefix", "snapshot")
    )
    num_registered = sum(outcome == "registered" for _, outcome, _ in expected)
    assert values(state.read(LEDGER), "id") == list(range(40, 70 + num_registered))


def test_registration_records_errors_and_is_idempotent(spark, tmp_path, caplog):
    state = create_state_store(spark, tmp_path, {REGISTRY: TABLES})
    versions = [
        version("v/T/L1.csv", at(10)),
        version("v/T/L1.csv", at(11)),
        version("x/a", at(1)),
    ]
    late_marker = event(2, "v/T/L1.csv", at(10, 30))
    error_events = [event(3, "x/gone"), event(4, "x/a"), event(5, "", body="oops")]
    events_df = frame(
        spark, EVENTS, [event(1, "v/T/L1.csv"), late_marker, *error_events]
    )

    register.register_arrivals(state, events_df, frame(spark, LISTING, versions), NOW)

    assert values(state.read(ARRIVALS).where("is_error"), "outcome", "unread_body") == [
        ("invalid_event", "oops"),
        ("missing_object", None),
        ("unknown_table", None),
    ]
    assert "could not be registered" in caplog.text
    assert values(
        state.read(LEDGER), "id", "status", "snapshot", "created", "modified"
    ) == [
        (1, "ready", at(11), NOW, NOW),
        (2, "ready", at(10), NOW, NOW),
    ]
    assert values(state.read(REGISTRY), "id", "snapshot", "modified")[0] == (
        1,
        at(10),
        NOW,
    )

    before = [values(state.read(state_table)) for state_table in (LEDGER, REGISTRY)]
    register.register_arrivals(
        state, events_df, frame(spark, LISTING, versions), at(999)
    )
    assert [
        values(state.read(state_table)) for state_table in (LEDGER, REGISTRY)
    ] == before


def test_backfill_orders_by_modification_time_and_deduplicates_versions(
    spark, tmp_path
):
    existing_load = load(8, "v/T/L1.csv", at(10), status="ingested")
    state = create_state_store(
        spark, tmp_path, {REGISTRY: TABLES, LEDGER: [existing_load]}
    )
    versions = [
        existing_load,
        version("v/T/A.csv", at(10)),
        version("v/T/b.csv", at(9, 59)),
    ]
    listing_df = frame(
        spark, LISTING, [*versions, *versions, version("v/T2/c.csv", at(11))]
    )

    new_loads_df = register.backfill(state, listing_df, NOW)

    assert values(new_loads_df, "id", "snapshot") == [
        (9, at(9)),
        (10, at(10)),
        (11, at(9)),
    ]
    assert values(register.backfill(state, listing_df, NOW)) == []
    assert values(state.read(LEDGER), "id", "status")[0] == (8, "ingested")


def test_backfilled_marker_advances_snapshot_only_when_newer_and_enabled(
    spark, tmp_path
):
    state = create_state_store(spark, tmp_path, {REGISTRY: TABLES[:2]})
    markers = [("v/T", 11), ("v/T", 10), ("v/T2", 8)]
    versions = [version(f"{prefix}/L1.csv", at(hour)) for prefix, hour in markers]
    register.backfill(
        state, frame(spark, LISTING, versions), NOW, advance_snapshots=True
    )
    register.backfill(
        state, frame(spark, LISTING, [version("v/T/L1.csv", at(12))]), NOW
    )
    snapshots = values(state.read(REGISTRY), "id", "snapshot", "modified")
    assert snapshots == [(1, at(11), NOW), (2, at(9), at(0))]
