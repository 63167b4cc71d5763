"""Five-stage pipeline that cleans raw documents and packs them into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. The last
stage returns the sequence layout; the others return documents with their input columns. See the
underlying operators for how nulls, empty text, ties and duplicate rows are handled. Empty input
produces empty output at every stage.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.llm import queries
from quayside.llm.documents import ensure_min_partitions
from quayside.llm.language.identify import filter_by_language_score
from quayside.llm.line_dedup import dedup_lines
from quayside.llm.pii.tagging import default_tagger, mask_personal_data
from quayside.llm.simhash import drop_near_duplicates
from quayside.llm.stages import run_stages
from quayside.session import start_session
from quayside.workspace import scratch_path


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled documents, then drop documents that score low in every language."""
    return filter_by_language_score(
        ensure_min_partitions(docs), queries.train_language_model(docs)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within one edit of an earlier line. Fully duplicated documents become empty."""
    return dedup_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Empty documents form one cluster."""
    return drop_near_duplicates(
        ensure_min_partitions(docs), shingle_words=3, max_bits=2
    )


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII and secrets with placeholders. No documents are dropped."""
    return mask_personal_data(ensure_min_partitions(docs), default_tagger())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 1,024 tokens."""
    return queries.build_sequence_layout(docs)


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", remove_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, each reading the previous stage's Parquet output.

    Outputs go to the shared checkpoint directory, so losing an executor reruns only its own tasks.
    """
    return run_with_checkpoints(spark, sf_dir, scratch_path(spark, "corpus"))


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Like ``run``, but write to ``checkpoint_dir`` and skip stages already completed there."""
    return run_stages(
        STAGES, queries.read_documents(spark, sf_dir), sf_dir, checkpoint_dir
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Clean a table of documents and pack it into sequences."
    )
    parser.add_argument(
        "--tables", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder for all stages; reuse it to resume"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    run_with_checkpoints(
        SparkSession.getActiveSession() or start_session(), args.tables, args.output
    )


if __name__ == "__main__":
    main()
