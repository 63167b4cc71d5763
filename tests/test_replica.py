import pytest

from quayside.jobs.replica import Replica
from quayside.operators.changes import RecordSchema
from quayside.session import create_local_dataframe
from quayside.sources.state import StateStore
from tests.support import values

LAYOUT = RecordSchema(
    {"code": "string", "amount": "int"}, key="code", precedence=("amount",)
)
ROW_SCHEMA = "code string, amount int, snapshot string, identifier string"
CHANGES = [
    ("1", "U", None, "a", 1, "01", "f"),
    ("1", "U", None, "a", 2, "02", "f"),
    ("02", "U", None, "b", None, "02", "f"),
    ("3", "D", None, "c", 3, "02", "g"),
    ("9", "D", None, "d", 4, "02", "g"),
    ("10", "I", None, "d", 5, "03", "h"),
    ("x", "I", None, "e", 6, "02", "h"),
    ("11", "u", None, "e", 7, "02", "h"),
    ("12", "I", None, None, 8, "02", "h"),
]


@pytest.fixture
def replica(spark, tmp_path):
    return Replica(StateStore(spark, str(tmp_path)), "amounts", LAYOUT)


def make_changes_df(spark, rows):
    return create_local_dataframe(
        spark, rows, f"seq string, oper string, timestamp string, {ROW_SCHEMA}"
    )


def test_merge_applies_changes_after_latest_full_load_idempotently(spark, replica):
    full_loads = [
        ("old", 0, "01", "L"),
        *((code, n, "02", "L") for code in "abc" for n in (70, 80)),
    ]
    replica.start_from(create_local_dataframe(spark, full_loads, ROW_SCHEMA))
    for _ in range(2):
        replica.merge(make_changes_df(spark, CHANGES))
        assert values(replica.current()) == [
            ("a", 80, None),
            ("b", None, 2),
            ("d", 5, 10),
        ]
        quarantine_reasons = values(replica.state.read(replica.quarantine), "fault")
        assert quarantine_reasons == ["bad_oper", "bad_seq", "no_id"]


def test_out_of_order_changes_do_not_overwrite_newer_or_restore_deleted_rows(
    spark, replica
):
    late_changes = [("2", "I", None, "c", 9, "02", "f")]
    for batch in (CHANGES[5:], CHANGES[1:5], CHANGES[:1] + late_changes):
        replica.merge(make_changes_df(spark, batch))
    assert values(replica.records()) == [
        ("a", 1, False, 1),
        ("b", 2, False, None),
        ("c", 3, True, None),
        ("d", 10, False, 5),
    ]
