"""Test that multi-stage jobs return the same results after task failures and shuffle output loss."""

import pytest

import corpus_pipeline
from quayside.llm import queries
from tests.outages import outages
from tests.support import values


@pytest.mark.parametrize(
    "job, columns",
    [
        (
            corpus_pipeline.run,
            ["doc_id", "piece", "start", "length", "ids_crc32", "offset"],
        ),
        (queries.nearest_neighbours, ["query_id", "rank", "vec_id", "score"]),
    ],
)
def test_job_result_is_unchanged_under_fault_injection(spark, tables, job, columns):
    with outages(spark) as fault_counts:
        result_with_faults = values(job(spark, tables), *columns)
    assert fault_counts["killed_tasks"] and fault_counts["lost_shuffles"]
    assert result_with_faults == values(job(spark, tables), *columns)
