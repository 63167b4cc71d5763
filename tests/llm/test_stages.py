import pytest
from pyspark.sql import functions as F

from quayside.llm.stages import read_manifest, run_stages
from tests.support import values


def evens(spark, docs, tables):
    return docs.where("id % 2 = 0")


def halves(spark, docs, tables):
    return docs.selectExpr("id div 2 AS half")


def fails_while_writing(spark, docs, tables):
    return docs.select(
        F.when(F.col("id") < 8, -1).otherwise(F.raise_error("stop")).alias("half")
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    docs = spark.range(0, 10, 1, 5)
    output_dir = str(tmp_path / "run [1]")
    with pytest.raises(Exception, match="stop"):
        run_stages(
            [("first", evens), ("second", fails_while_writing)],
            docs,
            "tables",
            output_dir,
        )

    resumed_stages = [
        ("first", lambda *_: pytest.fail("ran again")),
        ("second", halves),
    ]
    assert values(run_stages(resumed_stages, docs, "tables", output_dir), "half") == [
        0,
        1,
        2,
        3,
        4,
    ]
    first_manifest, second_manifest = (
        read_manifest(spark, output_dir, name) for name, _ in resumed_stages
    )
    assert (first_manifest.rows, second_manifest.rows, second_manifest.source) == (
        5,
        5,
        first_manifest.path,
    )


@pytest.mark.parametrize(
    "tables, inserted", [("other", []), ("tables", [("new", evens)])]
)
def test_rejects_checkpoint_from_different_input(spark, tmp_path, tables, inserted):
    docs, stages = spark.range(0), [("first", evens)]
    assert not run_stages(stages, docs, "tables", str(tmp_path)).collect()
    with pytest.raises(ValueError, match="was made from"):
        run_stages([*inserted, *stages], docs, tables, str(tmp_path))
