from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from quayside.schemas import Table
from quayside.session import create_local_dataframe
from quayside.sources import state as state_module
from quayside.sources.state import ConcurrentCommitError, StreamProgress, StateStore
from tests.support import get_query_plan, values

LEFT = Table("left", {"id": "bigint", "text": "string"}, key=("id",))
RIGHT = Table("right", LEFT.columns, key=("id",))


@pytest.fixture
def state(spark, tmp_path):
    return StateStore(spark, str(tmp_path / "odd [name] 100%"))


@pytest.fixture
def rows(spark):
    return lambda *records: create_local_dataframe(spark, records, LEFT.ddl)


def test_read_returns_latest_upsert_per_key(state, rows):
    assert values(state.read(LEFT)) == []
    state.commit(insert={LEFT: rows((1, "a"), (2, "b"), (None, "n"))})
    state.commit(upsert={LEFT: rows((2, "c"), (3, "d"), (None, "m"))})
    state.commit(insert={LEFT: rows((4, "e"))}, upsert={LEFT: rows((3, "f"))})
    stored_df = state.reopen().read(LEFT)
    assert values(stored_df) == [(None, "m"), (1, "a"), (2, "c"), (3, "f"), (4, "e")]


def test_failed_commit_leaves_all_tables_unchanged(state, rows):
    state.commit(insert={LEFT: rows((1, "a"))})
    failing_df = rows((1, "x")).repartition(1).withColumn("text", F.raise_error("lost"))
    with pytest.raises(Exception, match="lost"):
        state.commit(
            upsert={LEFT: rows((1, "b")), RIGHT: failing_df},
            progress=StreamProgress("s", 0),
        )
    for reader in (state, state.reopen()):
        assert values(reader.read(LEFT)) == [(1, "a")]
        assert not reader.has(RIGHT) and not reader.has_applied(StreamProgress("s", 0))


def test_commit_from_stale_writer_is_rejected(state, rows):
    stale_writer = state.reopen()
    state.commit(insert={LEFT: rows((1, "first"))})
    with pytest.raises(ConcurrentCommitError):
        stale_writer.commit(insert={LEFT: rows((1, "second"))})
    assert values(state.reopen().read(LEFT)) == [(1, "first")]


def test_transaction_retries_on_latest_state_after_conflict(state, rows):
    def insert_next_id(store, conflicting_values):
        next_id = store.highest_stored(LEFT, "id") + 1
        if conflicting_values:
            store.reopen().commit(
                insert={LEFT: rows((next_id, conflicting_values.pop()))}
            )
        store.commit(insert={LEFT: rows((next_id, "own"))})
        return next_id

    assert state.transact(insert_next_id, ["rival"] * 2) == 3
    assert values(state.read(LEFT)) == [(1, "rival"), (2, "rival"), (3, "own")]
    assert values(state.last_inserted(LEFT)) == [(3, "own")]


def test_concurrent_writers_do_not_lose_commits(state):
    def commit_batches(stream):
        for batch_id in range(3):
            progress = StreamProgress(stream, batch_id)
            state.reopen().transact(lambda store, p: store.commit(progress=p), progress)

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(commit_batches, "abcdef"))
    state.refresh()
    assert state.version == 18 and all(
        state.has_applied(StreamProgress(name, 2)) for name in "abcdef"
    )


def test_transaction_fails_after_max_retries(state):
    def commit_with_conflict(store):
        store.reopen().commit()
        store.commit()

    with pytest.raises(ConcurrentCommitError, match="too many times"):
        state.transact(commit_with_conflict)


def test_progress_is_tracked_per_stream_across_commits(state):
    for batch_id in range(18):
        state.commit(progress=StreamProgress("a", batch_id))
        assert state.reopen().version == batch_id + 1
    cases = [StreamProgress("a", 17), StreamProgress("a", 18), StreamProgress("b", 0)]
    assert [state.reopen().has_applied(progress) for progress in cases] == [
        True,
        False,
        False,
    ]


def test_key_predicate_is_pushed_down_to_every_merge_scan(state, rows):
    state.commit(insert={LEFT: rows((1, "a"), (7, "b"), (8, "c"))})
    state.commit(upsert={LEFT: rows((1, "d"), (7, "e"))})
    state.commit(upsert={LEFT: rows((7, "f"), (9, "g"))})
    filtered_df = state.read(LEFT, F.col("id") >= 7)
    scans = [
        line
        for line in get_query_plan(filtered_df).splitlines()
        if line.startswith("PushedFilters")
    ]
    assert len(scans) == 5 and all("GreaterThanOrEqual(id,7)" in scan for scan in scans)
    assert values(filtered_df) == [(7, "f"), (8, "c"), (9, "g")]


def test_ever_stored_returns_all_row_versions_without_merging(state, rows, as_if_large):
    assert values(state.ever_stored(LEFT, "id")) == []
    state.commit(
        insert={LEFT: rows((1, "a"), (2, "b"))}, upsert={LEFT: rows((2, "c"), (3, "d"))}
    )
    assert "Exchange" not in get_query_plan(state.ever_stored(LEFT, "id"))
    assert values(state.ever_stored(LEFT, "id"), "id") == [1, 2, 2, 3]


def test_adopted_files_are_not_modified(state, rows, tmp_path):
    source_dir = tmp_path / "given"
    rows((1, "a")).write.parquet(str(source_dir))
    original_files = sorted(source_dir.iterdir())
    state.adopt({LEFT: str(source_dir)}).commit(upsert={LEFT: rows((1, "b"))})
    state.compact(LEFT)
    assert values(state.read(LEFT)) == [(1, "b")]
    assert sorted(source_dir.iterdir()) == original_files
    with pytest.raises(ValueError, match="already stored"):
        state.adopt({LEFT: str(source_dir)})


def test_commits_are_compacted_when_folder_limit_is_exceeded(state, rows, monkeypatch):
    monkeypatch.setattr(state_module, "MAX_FOLDERS", 2)
    for i in range(6):
        state.commit(upsert={LEFT: rows((0, str(i)), (i + 1, "new"))})
    stored_df = state.read(LEFT)
    assert values(stored_df) == [(0, "5"), *((i, "new") for i in range(1, 7))]
    assert len({path.rpartition("/")[0] for path in stored_df.inputFiles()}) <= 2


def test_small_commits_do_not_rewrite_base_or_scan_it_for_max_id(
    spark, state, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(state_module, "MAX_FOLDERS", 5)
    rows((7, "base")).coalesce(1).write.parquet(str(tmp_path / "base"))
    assert state.adopt({LEFT: str(tmp_path / "base")}).highest_stored(LEFT, "id") == 7
    state.commit()
    (base_file,) = (tmp_path / "base").glob("*.parquet")
    original_bytes = base_file.read_bytes()
    # Temporarily corrupt the base file so that any attempt to read it fails.
    base_file.write_bytes(bytes(len(original_bytes)))
    for _ in range(12):
        state.refresh()
        next_id = state.highest_stored(LEFT, "id") + 1
        state.commit(
            insert={LEFT: rows((next_id, "new"))},
            upsert={LEFT: rows((0, str(next_id)))},
        )
    base_file.write_bytes(original_bytes)
    assert values(state.read(LEFT)) == [
        (0, "19"),
        (7, "base"),
        *((n, "new") for n in range(8, 20)),
    ]
