"""Tests for splitting large multiline CSV files. All data, valid or malformed, is synthetic."""

import gzip
import random

import pytest
from pyspark.sql import functions as F

from quayside.jobs.publish import QUARANTINED_LINES, Publisher, publish_typed_feed
from quayside.schemas import LISTING
from quayside.sources.feeds import Feed
from quayside.sources.typed_csv import MULTILINE_OPTIONS, read_records
from tests.support import NOW, frame, land, session_settings, values, version

FEED = Feed("notes", "n", {"id": "int", "text": "string"}, MULTILINE_OPTIONS)
TEXTS = [
    "plain",
    '1,"a"\n2,"b"\n',
    "\n\n",
    '"',
    "a\r\nb\r",
    "\ufeff🧪\\",
    "long\n" * 300,
]
ROWS = [(i, TEXTS[i % len(TEXTS)]) for i in range(140)]


def quote_field(text: str, escape: str = '"') -> str:
    return (
        '"'
        + "".join(escape + char if char in ('"', escape) else char for char in text)
        + '"'
    )


def to_csv_text(rows) -> str:
    return "id,text\n" + "".join(
        f"{row_id},{quote_field(text)}\n" for row_id, text in rows
    )


def limit_partition_bytes(spark, size: str = "1k"):
    return session_settings(spark, {"spark.sql.files.maxPartitionBytes": size})


def test_large_file_is_published_by_multiple_tasks(spark, tmp_path):
    files = {"n/_long": to_csv_text(ROWS), "n/short": to_csv_text(ROWS[:2])}
    files["n/packed.gz"] = gzip.compress(to_csv_text(ROWS).encode(), compresslevel=0)
    with limit_partition_bytes(spark):
        published_df = publish_typed_feed(
            spark, land(tmp_path, files), FEED, "01"
        ).read()
    expected = {"_long": ROWS, "packed.gz": ROWS, "short": ROWS[:2]}
    assert values(published_df, "identifier", "id", "text") == [
        (name, *row) for name, rows in expected.items() for row in rows
    ]
    task_counts_df = (
        published_df.where("identifier = '_long'").groupBy(F.input_file_name()).count()
    )
    assert max(values(task_counts_df, "count")) <= 2 * len(TEXTS)


def test_malformed_record_in_later_split_keeps_its_record_number(spark, tmp_path):
    root = land(tmp_path, {"n/long": to_csv_text([*ROWS[:98], ("x", "y"), *ROWS[98:]])})
    publisher = Publisher(root, FEED.catalog(spark), on_bad_line="skip_line")
    with limit_partition_bytes(spark):
        publisher.publish(
            FEED.files(frame(spark, LISTING, [version("n/long", NOW)]), F.lit("01"))
        )
        with pytest.raises(Exception, match="MALFORMED_RECORD"):
            publish_typed_feed(spark, root, FEED, "01")
    assert values(FEED.published(spark, root).read(), "id", "text") == ROWS
    assert values(publisher.records().read(QUARANTINED_LINES), "line_no", "line") == [
        (100, "x,y")
    ]


@pytest.mark.parametrize(
    "options",
    [
        MULTILINE_OPTIONS,
        {"multiLine": "true", "sep": ";"},
        {"multiline": "TRUE", "escape": "\\", "sep": "|"},
        {"multiLine": "true", "sep": "\t", "ignoreLeadingWhiteSpace": "true"},
    ],
)
def test_split_read_matches_whole_file_read(spark, tmp_path, options):
    rng = random.Random(1)
    separator = options.get("sep", ",")
    tokens = ["a", "é", " ", "\n", "\r\n", "\r", '"', "\\", "\ufeff", separator]

    def generate_field(malformed_rate: float) -> str:
        text = "".join(rng.choices(tokens, k=rng.randrange(8)))
        if rng.random() < malformed_rate:
            return text
        quoted = quote_field(text, options.get("escape", '"'))
        return rng.choice([quoted] * 4 + ['5" nail', "\ufeff", ""])

    def generate_csv(prefix: str, line_end: str, malformed_rate: float) -> str:
        records = (
            separator.join(generate_field(malformed_rate) for _ in range(2))
            for _ in range(40)
        )
        return prefix + line_end.join(records)

    files = {
        f"n/{len(prefix)}-{len(line_end)}-{rate}": generate_csv(prefix, line_end, rate)
        for prefix in ("", f'\ufeff"\n"{separator}', "h" * 200 + separator)
        for line_end in ("\n", "\r\n")
        for rate in (0, 0.2)
    }
    root = land(tmp_path, files)
    keys = [f"incoming/{key}" for key in files]

    def collect_records() -> list:
        records_df = read_records(
            spark, root, keys, str(tmp_path / "scratch"), 2, options
        )
        return values(
            records_df, "s3_key", "split_start", "line_id", "fields", "is_malformed"
        )

    unsplit_rows = collect_records()
    with limit_partition_bytes(spark, "120"):
        split_rows = collect_records()
    assert [(row[0], *row[3:]) for row in split_rows] == [
        (row[0], *row[3:]) for row in unsplit_rows
    ]
    assert len({row[:2] for row in split_rows}) > 2 * len(files)
