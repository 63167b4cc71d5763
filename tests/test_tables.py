"""Tests for catalog tables, table maintenance and schema evolution."""

import string
import uuid
from dataclasses import replace

import pytest

from quayside.jobs import dispatch, evolve, ingest, maintenance
from quayside.jobs.publish import QUARANTINED_LINES, Publisher
from quayside.operators.evolution import resolve_layouts
from quayside.operators.file_checks import get_files_with_schemas, extract_file_headers
from quayside.operators.validation import number_lines
from quayside.schemas import CATALOG, LEDGER, LINES, REGISTRY
from quayside.session import create_local_dataframe
from quayside.sources.feeds import Feed
from quayside.sources.published import PublishedTable, create_database
from quayside.sources.scans import scan_folder
from quayside.sources.text_files import write_text_files
from quayside.storage import UniqueFolder
from tests.support import (
    ENV,
    NOW,
    frame,
    land,
    load,
    started_jobs,
    create_state_store,
    table,
    values,
)


@pytest.fixture
def database(spark, tmp_path):
    name = f"lake_{uuid.uuid4().hex}"
    create_database(spark, name, str(tmp_path / "database"))
    return name


def published(spark, path, rows) -> PublishedTable:
    published_table = PublishedTable(spark, str(path), {"id": "int"})
    published_table.write_scattered(
        create_local_dataframe(
            spark, rows, "id int, snapshot string, identifier string"
        )
    )
    return published_table


def test_filtered_read_prunes_partitions(spark, tmp_path, database):
    rows = [(1, "01", "a"), (2, "02", "0001"), (3, "02", ""), (4, "02", "a")]
    catalog_table = published(spark, tmp_path / "t %41", rows).expose(database, "t")
    # Corrupt the older snapshot's files so that any attempt to read them fails.
    for path in tmp_path.glob("t %41/snapshot=01/*/*.parquet"):
        path.write_bytes(b"not parquet")
    assert values(catalog_table.read(catalog_table.latest_snapshot())) == rows[1:]
    assert values(catalog_table.read("02", "0001")) == [rows[1]]
    assert values(catalog_table.read("02", "")) == [rows[2]]


def test_clear_handles_arbitrary_partition_values(spark, tmp_path):
    names = ["", "ü\t\x7f", string.punctuation, "${x}"]
    rows = [
        (1, snapshot, name) for snapshot in ("01", "02") for name in [*names, "kept"]
    ]
    published_table = published(spark, tmp_path / "t[1]", rows)
    partitions_to_clear = [("02", name) for name in [*names, "absent"]]
    published_table.clear(
        create_local_dataframe(
            spark, partitions_to_clear, "snapshot string, identifier string"
        )
    )
    assert values(published_table.read()) == sorted(
        row for row in rows if row[1:] not in partitions_to_clear
    )


def test_existing_table_registers_only_written_partitions(spark, tmp_path, database):
    published(spark, tmp_path / "t", [(1, "02", "a")]).expose(
        database, "t"
    ).expire_before("02")
    rows = [
        (2, "02", "a"),
        (3, "03", ""),
        (4, "03", string.punctuation),
        (5, "01", "expired"),
    ]
    published_table = published(spark, tmp_path / "t", [*rows, (6, "03", "unnamed")])
    written_df = create_local_dataframe(
        spark, rows, "id int, snapshot string, identifier string"
    )
    assert values(published_table.expose(database, "t", written_df).read()) == rows[:3]


def test_snapshot_expiration_persists_and_leaves_data_files_unchanged(
    spark, tmp_path, database
):
    full_table = published(
        spark, tmp_path / "full", [(n, f"0{n}", "a") for n in (1, 3, 5)]
    )
    cdc_table = published(
        spark, tmp_path / "cdc", [(n, f"0{n}", "'b") for n in (1, 2, 3, 6)]
    )
    original_files = sorted(tmp_path.rglob("*.parquet"))
    for expected_removed in (3, 0):
        catalog_tables = full_table.expose(database, "full"), cdc_table.expose(
            database, "changes"
        )
        assert maintenance.expire_snapshots(*catalog_tables) == expected_removed
        for readers in (catalog_tables, (full_table, cdc_table)):
            assert [values(reader.read(), "id") for reader in readers] == [
                [3, 5],
                [3, 6],
            ]
    assert maintenance.expire_snapshots(*catalog_tables, keep=3) == 0
    assert sorted(tmp_path.rglob("*.parquet")) == original_files


def test_expired_files_are_deleted_from_copy_created_by_run(spark, tmp_path):
    copy_dir = UniqueFolder(spark, str(tmp_path))
    table_copy = published(
        spark, copy_dir.path, [(1, "", "a"), (2, "0/1", "a"), (3, "0=2", "a")]
    )
    table_copy.expire_before("0=2")
    original_files = table_copy.read().inputFiles()
    for _ in range(2):
        maintenance.delete_expired_folders(spark, copy_dir)
        assert values(spark.read.parquet(copy_dir.path), "id") == [3]
    assert set(table_copy.read().inputFiles()) < set(
        original_files
    ) and not maintenance.list_expired_folders(table_copy)


def test_clear_job_count_is_independent_of_partition_count(spark, tmp_path):
    published_table = published(
        spark, tmp_path / "t", [(n, "01", f"f{n}") for n in range(120)]
    )
    job_counts = []
    for ids_to_clear in (range(1), range(1, 119)):
        partitions = [("01", f"f{n}") for n in ids_to_clear]
        with started_jobs(spark) as jobs:
            published_table.clear(
                create_local_dataframe(
                    spark, partitions, "snapshot string, identifier string"
                )
            )
        job_counts.append(len(jobs))
    assert job_counts[0] == job_counts[1] and values(published_table.read(), "id") == [
        119
    ]
    assert len(list(tmp_path.rglob("part-*"))) == 1


def test_compaction_writes_one_file_per_small_snapshot(spark, tmp_path):
    rows = [(n, f"0{n % 2}", f"f{n}") for n in range(30)]
    source_table = published(spark, tmp_path / "source", rows + rows[:1])
    compacted_table = maintenance.compact(source_table, str(tmp_path / "compact"))
    assert len(compacted_table.read().inputFiles()) == 2
    assert values(compacted_table.read(), "id", "copies")[:2] == [(0, 2), (1, 1)]


def test_compaction_raises_on_row_count_mismatch(spark, tmp_path):
    maintenance.compact(
        published(spark, tmp_path / "a", [(1, "01", "a")]), str(tmp_path / "used")
    )
    with pytest.raises(maintenance.RowCountMismatchError):
        other_table = published(spark, tmp_path / "b", [(2, "02", "a")])
        maintenance.compact(other_table, str(tmp_path / "used"))


def test_column_rename_is_inferred_only_for_single_mismatch(spark):
    feed = Feed("v__t", "v/T", dict.fromkeys("abc", "string"))
    expected = {
        "a,x,c": "abc",
        "a,x": "ab",
        "x,y,c": "xyc",
        "x,c,b": "xcb",
        "a,b,c,x": "abcx",
    }
    rows = [
        {"s3_key": feed.folder + header, "line_no": 1, "line": header}
        for header in expected
    ]
    headers_df = extract_file_headers(frame(spark, LINES, rows))
    tables = [table(1, "v/T")]
    files_df = get_files_with_schemas(
        headers_df, frame(spark, REGISTRY, tables), feed.catalog(spark)
    )
    layouts = values(resolve_layouts(files_df), "header", "field_names")
    assert {header: "".join(names) for header, names in layouts} == expected


def test_evolved_columns_are_resolved_by_name_alongside_older_partitions(
    spark, tmp_path, database
):
    feed = Feed("v__t", "v/T", {"id": "int", "Name": "string", "size": "int"})
    root = str(tmp_path / "bucket")
    state = create_state_store(spark, tmp_path, {REGISTRY: [table(1, "v/T")]})
    state.commit(replace={CATALOG: feed.catalog(spark)})

    def write_and_publish(**files):
        rows = [
            {"s3_key": feed.folder + name, "line_no": line_no, "line": line}
            for name, text in files.items()
            for line_no, line in enumerate(text.split("|"))
        ]
        lines_df = frame(spark, LINES, rows)
        write_text_files(lines_df, root)
        files_df = get_files_with_schemas(
            extract_file_headers(lines_df), state.read(REGISTRY), state.read(CATALOG)
        )
        return evolve.evolve_and_publish(
            state, root, resolve_layouts(files_df), database
        )

    write_and_publish(old="id,name,size|1,a,10", headerless="9,z,9|2,b,20")
    schema_changes_df = write_and_publish(
        moved="SIZE,id,name|30,3,c|x,3,c",
        added="id,name,size,tag|4,d,40,new|4,d,40",
        dropped="id,name|5,e",
        renamed="id,title,size|6,f,60",
    )
    write_and_publish(
        later="tag,id,name,size|newer,7,g,70", as_before="id,name,size|8,h,80"
    )

    assert values(schema_changes_df.drop("table_name")) == [
        ("Name", 0, 0, 1, 1),
        ("id", 0, 0, 0, 1),
        ("size", 0, 1, 0, 1),
        ("tag", 1, 0, 0, 0),
    ]
    assert values(state.read(CATALOG), "ordinal", "column_name")[3:] == [(4, "tag")]
    published_df = spark.table(f"{database}.{feed.published_name}")
    assert values(published_df, "id", "name", "size", "tag") == [
        (1, "a", 10, None),
        (2, "b", 20, None),
        (3, "c", 30, None),
        (4, "d", 40, "new"),
        (5, "e", None, None),
        (6, "f", 60, None),
        (7, "g", 70, "newer"),
        (8, "h", 80, None),
    ]
    quarantine_df = (
        Publisher(root, state.read(CATALOG)).records().read(QUARANTINED_LINES)
    )
    assert values(quarantine_df, "reason", "column_name") == [
        ("bad_int", "size"),
        ("too_few_fields", None),
    ]


def test_schema_evolution_preserves_existing_rows_and_accepts_older_layouts(
    spark, tmp_path
):
    feed = Feed("v__t", "v/T", {"id": "int", "v": "string"})
    root = str(tmp_path / "bucket")
    state = create_state_store(spark, tmp_path, {REGISTRY: [table(1, "v/T")]})
    state.commit(replace={CATALOG: feed.catalog(spark)})

    def ingest_files(first_id, files):
        land(tmp_path / "bucket", files)
        loads = [load(load_id, key) for load_id, key in enumerate(files, first_id)]
        state.commit(insert={LEDGER: frame(spark, LEDGER, loads)})
        dispatch.poll(state, ENV, NOW)
        finished_df = ingest.finish_open_runs(
            state, Publisher(root, state.read(CATALOG)), NOW
        )
        return set(values(finished_df, "status"))

    assert ingest_files(1, {"v/T/d1/x.csv": "id,v\n1,a\n2,b\n3,c\n"}) == {"ingested"}
    land(tmp_path / "bucket", {"v/T/d2/x.csv": "id,v,w\n4,d,new\n"})
    headers_df = extract_file_headers(
        number_lines(scan_folder(spark, root, "incoming/v/T/d2/"))
    )
    evolved_table = replace(feed, columns=feed.columns | {"w": "string"}).published(
        spark, root
    )
    for _ in range(2):
        files_df = get_files_with_schemas(
            headers_df, state.read(REGISTRY), state.read(CATALOG)
        )
        evolve.evolve_and_publish(state, root, resolve_layouts(files_df))
        assert values(evolved_table.read(), "id", "w") == [
            (1, None),
            (2, None),
            (3, None),
            (4, "new"),
        ]

    later_files = {
        "v/T/old": "id,v\n5,e\n",
        "v/T/odd": "?,!\n6,f\n",
        "v/T/some": "w,id\nnewer,7\n",
    }
    assert ingest_files(2, later_files) == {"ingested"}
    assert values(evolved_table.read(), "id", "v", "w")[4:] == [
        (5, "e", None),
        (6, "f", None),
        (7, None, "newer"),
    ]
