import pytest

from quayside.jobs.erasure import ErasureJob
from quayside.operators.changes import RecordSchema
from quayside.session import create_local_dataframe
from quayside.sources.catalog import CHANGE_COLUMNS
from quayside.sources.published import PublishedTable
from quayside.sources.state import StateStore
from tests.support import values

LAYOUT = RecordSchema({"id": "int", "text": "string"}, "id", ("text",))


@pytest.mark.parametrize("stop_in", ["full", "changes"])
def test_erasure_resumes_after_interrupted_partition_overwrite(
    spark, tmp_path, monkeypatch, stop_in
):
    def create_table(name, columns, rows):
        table = PublishedTable(spark, str(tmp_path / name), columns)
        table.write(
            create_local_dataframe(
                spark, rows, ", ".join(map(" ".join, table.schema.items()))
            )
        )
        return table

    full_load_rows = [
        (1, "secret", "01", "a"),
        (2, "b", "01", "a"),
        (None, "c", "01", "a"),
    ]
    full_table = create_table(
        "full", LAYOUT.columns, [*full_load_rows, (3, "back", "02", "untouched")]
    )
    deletes = [
        ("1", "D", "", 1, "secret", "01", "alone"),
        ("2", "D", "", 3, "d", "01", "mixed"),
    ]
    cdc_rows = [*deletes, ("x", "?", "", 1, "secret", "01", "mixed")]
    cdc_table = create_table("changes", CHANGE_COLUMNS | LAYOUT.columns, cdc_rows)
    untouched_files = list(tmp_path.glob("full/*/identifier=untouched/*"))
    original_write = PublishedTable.write

    def clear_partitions_and_fail(table, df):
        if table.path != str(tmp_path / stop_in):
            return original_write(table, df)
        table.clear(df.select(*table.partition).distinct())
        raise InterruptedError

    def create_job():
        return ErasureJob(
            StateStore(spark, str(tmp_path / "state")), LAYOUT, full_table, cdc_table
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PublishedTable, "write", clear_partitions_and_fail)
        create_job().run()
    for _ in range(2):
        create_job().run()
        assert values(full_table.read(), "text") == ["b", "back", "c"]
        assert values(cdc_table.read(), "text") == ["d"]
    assert values(create_job().state.read(create_job().erased_keys)) == [(1, True)]
    assert list(tmp_path.glob("full/*/identifier=untouched/*")) == untouched_files
    assert not list(tmp_path.glob("state/drafts/**/*.parquet"))
