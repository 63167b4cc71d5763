"""A small export in which nearly every row is an edge case.

All data is synthetic, including the deliberately corrupted messages and lines.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from quayside.plans.export import SAMPLE_CHANGES, SAMPLE_ROWS
from quayside.schemas import (
    CATALOG,
    EVENTS,
    LEDGER,
    LINES,
    LISTING,
    REGISTRY,
    RUNS,
    Table,
)
from tests.support import NOW, at, entry, event, frame, load, notice_body, run, table

EXPORTED_TABLES = (
    REGISTRY,
    CATALOG,
    LISTING,
    EVENTS,
    LEDGER,
    RUNS,
    LINES,
    SAMPLE_ROWS,
    SAMPLE_CHANGES,
)

# Falls in the hour skipped when daylight saving time starts in New York.
DST_GAP_TIMESTAMP = datetime(2023, 3, 12, 2, 30, 0, 999_999)

TABLES = [
    table(1, "vendor/SAMPLE", snapshot=DST_GAP_TIMESTAMP),
    table(2, "v/T/SUB"),
    table(3, "v/T"),
    table(4, "v/T", name="twin"),
    table(5, "v/T2", name="v__t"),
    table(6, "v/OLD", deleted=at(1)),
    table(7, "v/[a]%_ o'k${x}", name="text"),
    table(8, "_top"),
    table(9, "v/T__cdc", name="shadowed"),
    table(10, "v/IDLE", created=DST_GAP_TIMESTAMP),
]
CDC_COLUMNS = ["seq", "oper", "timestamp"]
SAMPLE_COLUMNS = ["sample_id:int", "sample_name", "inserted_dtm", "updated_dtm"]
SCHEMAS = {
    "vendor__sample": SAMPLE_COLUMNS,
    "vendor__sample__cdc": CDC_COLUMNS + SAMPLE_COLUMNS,
    "v__t": ["id:int", "a.b `c`", "Snapshot"],
    "v__t__cdc": [*CDC_COLUMNS, "id:int", "n:int"],
    "twin": ["id", "other", "ID"],
    "text": ["Größe", " note "],
    "_top": ["identifier"],
}
FOLDERS = {
    "vendor/SAMPLE": "vendor__sample",
    "vendor/SAMPLE__cdc": "vendor__sample__cdc",
    "v/T": "v__t",
    "v/T__cdc": "v__t__cdc",
    "v/T2": "v__t",
    "v/[a]%_ o'k${x}": "text",
    "_top": "_top",
    "v/T/SUB": "v__t",
    "v/OLD": "text",
    "v/t": "v__t",
}
FILE_NAMES = [
    "L1.csv",
    "x/a.csv",
    "y/a.csv",
    "k=v/0001",
    "a b+c%20%.csv",
    'q"{1,2}*?#\\.csv',
    " ü=🧪 ",
]
HIDDEN_FILE_NAMES = ["_u.csv", ".dot", "12:30.csv", "_d/a.csv", "b.deflate"]
INTS = ["1", "007", "+7", "-2147483648", '"5"', "", '""', "00000000000000000009"]
BAD_INTS = ["2147483648", " 1", "1.0", "1e3", "٣", "-", "1\r2", "1\r", "x"]
TEXTS = [
    "a",
    "",
    " b ",
    '"c,d"',
    '"e""f"',
    'g"h',
    ' "i',
    "\\",
    "NULL",
    "\t",
    "é\u2028\0",
    '""""',
]
MALFORMED_FIELDS = ['"open', '"a"b', '"a""', '"']
TIMES = [
    "2024-01-20 10:00:00",
    "2024-02-01 12:00:00",
    "2024-02-01 12:00:01",
    "2023-03-12 02:30:00",
    "2023-02-29 00:00:00",
    "2024-01-20 24:00:00",
    "2024-1-20 10:00:00",
    "2024-01-20 10:00:00\n",
    "",
    None,
]
SIZES = [0, 1, 999_999, 30_000_000, 50_000_000, 70_000_000, 100_000_000, 10**17]
SNAPSHOTS = ["0001", "20240115000000", "20240201120000", "20240210000000"]
IDENTIFIERS = ["L1.csv", "a.csv", "0001", "", "a b+c%20%.csv", "k=v:'${x}'"]
BAD_BODIES = [
    None,
    "",
    "{}",
    "oops",
    notice_body(None),
    notice_body(7),
    notice_body(""),
    notice_body({"a": 1}),
    notice_body("incoming/v/T/L1.csv")[:-1],
    notice_body("incoming/v/T/L1.csv") + " junk",
    notice_body("incoming/v/T/L1.csv") + ',"x":1',
    notice_body("incoming/v/T/L1.csv") + "}] junk",
    notice_body("incoming/v/T/L1.csv") + ',{"_seal":1}] junk',
    notice_body("incoming/v/T/L1.csv") + ",{}",
    f"[{notice_body('incoming/v/T/L1.csv')}]",
    notice_body("incoming/v/T/L1.csv").replace('"', "'"),
    notice_body("incoming/v/T/L1.csv", name="CopyObject"),
    notice_body("incoming/v/T/L1.csv", source="elsewhere"),
    notice_body("exports/v/T/L1.csv"),
]


def write_export(
    spark: SparkSession, folder: Path, tables: dict[Table, list[dict]]
) -> Path:
    for schema in EXPORTED_TABLES:
        df = frame(spark, schema, tables.get(schema, []))
        df.coalesce(2).write.parquet(str(folder / f"{schema.name}.parquet"))
    return folder


def generate_edge_case_tables(seed: int = 0) -> dict[Table, list[dict]]:
    rng = random.Random(seed)
    files = _files(rng)
    missing_keys = [
        "v/T/",
        "v/T",
        "v/T//gone.csv",
        "v/T/../T2/L1.csv",
        f"v/T/{'n' * 300}",
        "v/T9/z.csv",
    ]
    keys = [*files, *missing_keys, *["v/T/L1.csv", "vendor/SAMPLE/L1.csv"] * 15]
    writes = [(rng.choice(keys), _generate_timestamp(rng)) for _ in range(260)]
    loads = _generate_loads(rng, writes)
    return {
        REGISTRY: TABLES,
        CATALOG: _build_catalog(),
        LINES: [
            {"s3_key": f"incoming/{key}", "line_no": 3 * index - 4, "line": line}
            for key, lines in files.items()
            for index, line in enumerate(lines)
        ],
        LISTING: [
            {
                "s3_key": prefix + key,
                "s3_modified": modified_at,
                "s3_size": rng.choice([None, *SIZES[:5]]),
            }
            for key, modified_at in writes + rng.sample(writes, 30)
            for prefix in rng.choices(["incoming/", "", "/"], [20, 1, 1])
        ],
        EVENTS: _generate_events(rng, writes),
        LEDGER: loads,
        RUNS: _generate_runs(rng, loads),
        SAMPLE_ROWS: [_generate_sample_row(rng, SNAPSHOTS) for _ in range(150)],
        SAMPLE_CHANGES: _generate_changes(rng),
    }


def _build_catalog() -> list[dict]:
    return [
        {
            "table_name": f"incoming__{name}",
            "ordinal": 2 * index,
            "column_name": column.removesuffix(":int"),
            "column_type": "int" if column.endswith(":int") else "bigint",
        }
        for name, columns in SCHEMAS.items()
        for index, column in enumerate(columns)
    ]


def _generate_csv_line(
    rng: random.Random, columns: list[str], corrupt: bool = False
) -> str:
    fields = [
        rng.choice(INTS if column.endswith(":int") else TEXTS) for column in columns
    ]
    if corrupt:
        index = rng.randrange(len(fields))
        fields[index : index + 1] = rng.choice(
            [[], ["", ""], *([f] for f in MALFORMED_FIELDS + BAD_INTS)]
        )
    return ",".join(fields)


def _files(rng: random.Random) -> dict[str, list[str]]:
    files = {}
    for folder, schema in FOLDERS.items():
        columns = SCHEMAS[schema]
        names = [column.removesuffix(":int") for column in columns]
        headers = [
            names,
            names[::-1],
            names[:-1],
            [*names, "Extra"],
            [*names[:-1], "new"],
            ['"x'],
        ]
        headers = [*map(",".join, headers), "\ufeff" + ",".join(names).upper(), ""]
        for file_name in FILE_NAMES + HIDDEN_FILE_NAMES:
            corruption_rate = rng.choice([0, 0, 0, 0.4])
            num_lines = rng.choice([0, 1, 3, 6, 9])
            lines = [
                _generate_csv_line(rng, columns, rng.random() < corruption_rate)
                for _ in range(num_lines)
            ]
            header = rng.choice(
                [*headers, _generate_csv_line(rng, columns), *headers[:1] * 4]
            )
            files[f"{folder}/{file_name}"] = [
                header,
                *rng.sample(["", "  "], 1),
                *lines,
                *lines[:1],
            ]
    files["v/T/first.csv"] = ["h", "1,a,b", "2,a,b"]
    files["v/T2/again.csv"] = ["other header", "1,a,b", "", "2,a,b"]
    files["v/T/swapped.csv"] = ["h", "2,a,b", "1,a,b"]
    files["v/T/long.csv"] = ["h", '1,"' + 'a,""' * 20_000 + '",z']
    return files


def _generate_timestamp(rng: random.Random) -> datetime:
    recent_times = [
        NOW + timedelta(seconds=seconds) for seconds in (-31, -30, -29, 0, -86_400)
    ]
    return rng.choice(
        [*recent_times, *(at(24 * day, 5 * n) for day in (0, 1, 3) for n in range(12))]
    )


def _generate_events(
    rng: random.Random, writes: list[tuple[str, datetime]]
) -> list[dict]:
    delays = [-1, 0, 0.5, 5, 600, 600.000001, 900, 900.000001, 200_000]
    events = [
        event(0, key, modified_at + timedelta(seconds=rng.choice(delays)))
        for key, modified_at in rng.choices(writes, k=380)
    ] + [event(0, "", body=body) for body in BAD_BODIES]
    rng.shuffle(events)
    receipt_handles = [None, "", *"r" * 10]
    return [
        row
        | {
            "arrival_seq": (index - 50) * 10**15,
            "receipt_handle": rng.choice(receipt_handles),
        }
        for index, row in enumerate(events)
    ]


def _generate_loads(
    rng: random.Random, writes: list[tuple[str, datetime]]
) -> list[dict]:
    statuses = [*["ready", "ingesting"] * 4, "ingested", "ingesting_error", "READY"]
    loads = []
    for index, (key, modified_at) in enumerate(rng.choices(writes, k=170)):
        matching_table_ids = [
            row["id"] for row in TABLES if key.startswith(row["s3_prefix"])
        ]
        overrides = {
            "table_id": rng.choice([*matching_table_ids * 6, 99, 6]),
            "status": rng.choice(statuses),
            "snapshot": rng.choice([at(9), at(9, 0, 0.5), at(8), DST_GAP_TIMESTAMP]),
            "created": modified_at
            + timedelta(microseconds=rng.choice([-5, 0, 0, 7, 10**11])),
            "deleted": rng.choice([None, at(12)]),
        }
        size = rng.choice([*SIZES[:-1] * 4, SIZES[-1], -40_000_000])
        loads.append(load(7 * index - 20, key, modified_at, size, **overrides))
    return loads


def _generate_entry(rng: random.Random, load_row: dict) -> dict | None:
    table_row = next((t for t in TABLES if t["id"] == load_row["table_id"]), TABLES[2])
    fields = entry(
        load_row["id"],
        load_row["s3_key"].removeprefix("incoming/"),
        name=table_row["name"],
        s3_prefix=table_row["s3_prefix"],
        snapshot=rng.choice(SNAPSHOTS[:2]),
        load_size=rng.choice([None, *SIZES[:5]]),
    )
    sampled_fields = {
        name: value for name, value in fields.items() if rng.random() > 0.03
    }
    return sampled_fields if rng.random() > 0.02 else None


def _generate_runs(rng: random.Random, loads: list[dict]) -> list[dict]:
    states = [
        "RUNNING",
        "RUNNING",
        "SUCCEEDED",
        "FAILED",
        "FAILED",
        "REJECTED",
        "ABORTED",
    ]
    runs = []
    for index in range(70):
        started_at = at(rng.choice([-400, 0, 690]), rng.randrange(3))
        stopped_at = rng.choice(
            [None, *(started_at + timedelta(minutes=n) for n in (-1, 0, 1, 90))]
        )
        entries = [
            _generate_entry(rng, row)
            for row in rng.choices(loads, k=rng.choice([0, 1, 3, 12]))
        ]
        row = run(
            3 * index,
            rng.choice(states),
            *entries,
            started_at=started_at,
            stopped_at=stopped_at,
        )
        envelope = row["envelope"]
        corrupt_envelopes = [
            None,
            envelope[:-1],
            envelope.replace('"env"', '"x"'),
            envelope.replace("tables", "x"),
        ]
        runs.append(
            row | {"envelope": rng.choice([*corrupt_envelopes, *[envelope] * 30])}
        )
    # Regardless of the seed, include one late run with a duration to predict.
    return [*runs, run(1, "SUCCEEDED", entry(1, "v/T/first.csv"), stopped_at=at(12))]


def _generate_sample_row(rng: random.Random, snapshots: list[str]) -> dict:
    return {
        "sample_id": rng.choice([None, -(2**63), 2**63 - 1, *range(25), *[17] * 12]),
        "sample_name": rng.choice([None, "", "a", "a", "a", "A", "\uff5e", "🧪"]),
        "inserted_dtm": rng.choice([*TIMES, *TIMES[:1] * 30]),
        "updated_dtm": rng.choice([*TIMES, *TIMES[:1] * 20]),
        "snapshot": rng.choice(snapshots),
        "identifier": rng.choice(IDENTIFIERS),
    }


def _generate_changes(rng: random.Random) -> list[dict]:
    edge_case_seqs = [
        None,
        "",
        "n/a",
        "-1",
        "1\n",
        "9" * 18,
        "1" * 19,
        "0" * 17 + "5",
        "٣",
    ]
    seq_numbers = [*range(64, 192), 255, 256, 319, *rng.choices(range(450), k=250)]
    operations = [*"IUUUD" * 3, "u", None]
    rows = [
        _generate_sample_row(rng, [*SNAPSHOTS, "20240220000000"])
        | {"seq": seq, "oper": rng.choice(operations), "timestamp": rng.choice(TIMES)}
        for seq in [
            *edge_case_seqs * 2,
            *(str(number).zfill(rng.choice([1, 8])) for number in seq_numbers),
        ]
    ]
    return rows + rng.sample(rows, 40)
