"""Tests for column expressions. The malformed lines and messages are synthetic."""

from datetime import datetime, timedelta, timezone
from itertools import product

import pytest
from pyspark.sql import functions as F

from quayside.functions import csv_lines, keys, messages, times
from quayside.functions.columns import quote_identifier, sql_text
from quayside.session import create_local_dataframe
from tests.support import notice_body


@pytest.fixture
def check(spark):
    """Assert that an expression maps each key of ``expected`` to its value."""

    def assert_mapping(transform, expected, data_type="string"):
        input_df = create_local_dataframe(
            spark, ([value] for value in expected), f"value {data_type}"
        )
        assert (
            dict(input_df.select("value", transform(F.col("value"))).collect())
            == expected
        )

    return assert_mapping


def reference_split(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char * (char != '"')
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + char, "plain"
    return None if state == "quoted" else fields


def test_split_fields_matches_reference_parser_on_all_short_lines(check):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in product('",a ', repeat=length)
    ]
    check(csv_lines.split_fields, {line: reference_split(line) for line in lines})


def test_split_fields_handles_long_fields_and_wide_rows(check):
    check(
        csv_lines.split_fields,
        {
            '"' + '""' * 200_000 + '"': ['"' * 200_000],
            ",".join(['"a"'] * 50_000): ["a"] * 50_000,
        },
    )


def test_int_parsing_accepts_optional_sign_and_ascii_digits_within_32_bits(check):
    valid = {"007": 7, "+1": 1, "-2147483648": -(2**31), "0" * 30 + "5": 5}
    invalid = dict.fromkeys(
        ["2147483648", " 1", "1 ", "1\n", "1.0", "1e3", "٣", "-", "0x1"]
    )
    check(csv_lines.field_int, valid | invalid)
    check(
        csv_lines.is_int_or_empty,
        dict.fromkeys([*valid, ""], True) | dict.fromkeys(invalid, False),
    )


def test_is_blank_matches_only_empty_or_all_space_lines(check):
    check(csv_lines.is_blank, {"": True, "  ": True, "\t": False, " a": False})


def test_extracts_key_basename_folder_and_ancestors(check):
    check(keys.key_basename, {"a/b/c.csv": "c.csv", "a/": "", "c": "c"})
    check(keys.key_folder, {"a/b/c.csv": "a/b/", "a/": "a/", "c": ""})
    check(keys.key_ancestors, {"a//c": ["", "a/", "a//"], "/": ["", "/"], "c": [""]})


def test_prefix_match_treats_wildcards_as_literals(check):
    check(
        lambda key: keys.key_has_prefix(key, "a_%/"),
        {"a_%/x": True, "ab%/x": False, "A_%/": False},
    )


def test_is_plain_path_rejects_path_traversal(check):
    valid = dict.fromkeys(["a/b", "a/..b", "a.parquet/", ".a"], True)
    check(
        keys.is_plain_path,
        valid | dict.fromkeys(["/a", "a//b", "../a", "a/..", "a/./b"], False),
    )


def test_snapshot_format_truncates_fractional_seconds_and_ignores_dst(check):
    new_york_dst_gap = datetime(2024, 3, 10, 2, 30, 5, 999_999)
    check(times.format_snapshot, {new_york_dst_gap: "20240310023005"}, "timestamp_ntz")
    check(
        times.epoch_micros, {new_york_dst_gap: 1_710_037_805_999_999}, "timestamp_ntz"
    )


def test_strict_time_returns_null_for_invalid_timestamps(check):
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01T00:00:00",
        "2024-01-01",
    ]
    valid = {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)}
    check(times.strict_time, valid | dict.fromkeys([*invalid, "0000-01-01 00:00:00"]))


def test_timestamp_literal_converts_aware_datetime_to_utc(spark):
    noon_in_berlin = datetime(2024, 1, 1, 12, tzinfo=timezone(timedelta(hours=1)))
    assert (
        spark.range(1).select(times.timestamp_literal(noon_in_berlin)).first()[0].hour
        == 11
    )


def test_event_key_requires_single_well_formed_json_object(check):
    valid = notice_body("a/ü")
    invalid = [
        valid[:-1],
        valid + "x",
        f"[{valid}]",
        f"{valid},{valid}",
        "{}",
        "",
        None,
    ]
    check(
        lambda body: messages.event_key(messages.parse_notification(body)),
        {valid: "a/ü", notice_body(""): "", notice_body(7): None}
        | dict.fromkeys(invalid),
    )


def test_sql_quoting_preserves_special_characters(spark):
    text = "it's \\ ${spark.master} %_"
    name = "a.`b` ${spark.master}"
    df = spark.sql(f"SELECT {sql_text(text)}").toDF(name)
    assert df.select(quote_identifier(name)).first()[0] == text
