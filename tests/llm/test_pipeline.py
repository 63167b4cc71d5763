import random

import pytest

import corpus_pipeline
from quayside.llm.stages import read_manifest
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import values


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_rows = [(100 + i, generate_text(rng, 60), "ka") for i in range(20)]
    long_text = generate_text(rng, 5000)
    unique_line = generate_text(rng, 40)
    dirty_rows = [
        (200, "1234 !!!", "ka"),
        (201, f"{clean_rows[0][1]}!\n{unique_line}", "ka"),
        (202, long_text, "ka"),
        (203, f"{long_text} kalo mine", "ka"),
        # Synthetic email address.
        (204, "kalo mine tura kalo@mail.example sovi", "ka"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*clean_rows, *dirty_rows, *edge_case_rows()])
    )
    columns, stage_outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs[name] = dict(docs.select("doc_id", "text").collect())
        assert docs.columns == columns
        assert all(
            stage_outputs[name][doc_id] == text for doc_id, text, _ in clean_rows
        )

    assert 200 not in stage_outputs["language_id"]
    assert (
        stage_outputs["line_dedup"][201] == unique_line
        and 203 in stage_outputs["line_dedup"]
    )
    assert (
        202 in stage_outputs["simhash_near_dedup"]
        and 203 not in stage_outputs["simhash_near_dedup"]
    )
    assert stage_outputs["pii"][204] == "kalo mine tura <EMAIL> sovi"
    chunks_df = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    assert values(chunks_df.where("piece = 0"), "doc_id") == values(docs, "doc_id")


@pytest.mark.parametrize(
    "rows, kept", [([], []), ([(2, "same text"), (1, "same text")], [1])]
)
def test_pipeline_handles_empty_or_unlabelled_input(spark, tmp_path, rows, kept):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    chunks_df = corpus_pipeline.run(spark, str(tmp_path))
    assert values(chunks_df.where("length > 1"), "doc_id") == kept


def test_cli_checkpoints_all_stages_and_skips_them_on_rerun(spark, tmp_path):
    rows = [(1, "same text"), (2, "same text"), (3, "same text"), (4, "123")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    output_dir, runs = str(tmp_path / "output"), []
    for _ in range(2):
        corpus_pipeline.main(["--tables", str(tmp_path), "--output", output_dir])
        runs.append(
            [
                read_manifest(spark, output_dir, name)
                for name, _ in corpus_pipeline.STAGES
            ]
        )
    assert [manifest.rows for manifest in runs[0]] == [3, 3, 2, 2, 2] and runs[
        1
    ] == runs[0]
