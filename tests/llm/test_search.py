"""Test exact and approximate vector search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import queries
from quayside.llm.search.approximate import TuningConfig, approximate_neighbours
from quayside.llm.search.exact import exact_top_k, segment_statistics
from quayside.llm.search.hashing import TuningSet, fit_hash_tables
from quayside.session import create_local_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches, values

EDGE_CASE_VECTORS = [
    (0, [1.0, 2.0]),
    (1, [1.0, 2.0]),
    (1, [1.0, 2.0]),
    (2, [0.0, 0.0]),
    (3, [-0.001, 0.5]),
    (4, None),
    (5, [1.0]),
    (6, [1.0, None]),
    (7, [1.0, 2.0]),
    (8, [math.nan, 1.0]),
    (10, [-math.inf, 1.0]),
    (-2, [3.0, -1.0]),
    (None, [9.0, 9.0]),
]
VALID_VECTORS = {
    0: [1, 2],
    1: [1, 2],
    3: [-0.001, 0.5],
    5: [1, 0],
    7: [1, 2],
    -2: [3, -1],
}


def table(spark, rows):
    return create_local_dataframe(spark, rows, "vec_id long, embedding array<float>")


def brute_force_top_k(
    vectors: dict, query_stride: int, k: int, quantize: bool = False
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), "f4").astype(float)
    matrix = np.floor(256 * matrix) if quantize else matrix
    results = []
    for query_id, query in zip(
        ids[ids % query_stride == 0], matrix[ids % query_stride == 0]
    ):
        scores = (matrix * query).sum(axis=1)
        top_indices = [
            i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id
        ][:k]
        results += [
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_indices, 1)
        ]
    return sorted(results)


def generate_clustered_vectors(
    num_rows: int, dimensions: int, cluster_std: float = 0.3
) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(num_rows // 50, dimensions))
    return rng.choice(centroids, num_rows) + cluster_std * rng.normal(
        size=(num_rows, dimensions)
    )


def recall(actual, expected) -> float:
    return len({(r[0], r[2]) for r in actual} & {(r[0], r[2]) for r in expected}) / len(
        expected
    )


@pytest.mark.parametrize("dimensions", [1, 7, 64, 200])
def test_finer_segment_statistics_tighten_distance_lower_bounds(dimensions):
    left, right = np.random.default_rng(0).normal(size=(2, 50, dimensions))
    levels = zip(segment_statistics(left), segment_statistics(right))
    bounds = [np.linalg.norm(a - b, axis=1) for a, b in [*levels, (left, right)]]
    assert (np.diff(bounds, axis=0) >= -1e-9).all()


def test_exact_search_handles_multiple_blocks_and_duplicate_vectors(spark, as_if_large):
    matrix = generate_clustered_vectors(3000, 37) * np.random.default_rng(1).lognormal(
        0, 0.3, (3000, 1)
    )
    matrix[::3] = 2 * matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    result_df = exact_top_k(
        table(spark, vectors.items()), F.col("vec_id") % 10 == 0, 5, 256, 700
    )
    assert values(result_df) == brute_force_top_k(vectors, 10, 5, quantize=True)


def test_exact_search_handles_edge_case_rows(spark):
    vectors_df = with_conflicting_columns(table(spark, [*EDGE_CASE_VECTORS, (12, [])]))
    result_df = exact_top_k(vectors_df, F.col("vec_id") % 2 == 0, 9)
    assert values(result_df) == brute_force_top_k(
        VALID_VECTORS | {2: [0, 0], 12: [0, 0]}, 2, 9, quantize=True
    )


def test_large_scores_are_exact_or_clamped_to_long_range(spark):
    rows = [
        (0, [2.0**22, 1 / 256]),
        (1, [2.0**22, 1 / 256]),
        (2, [1e30, 0.0]),
        (3, [-1e30, 0.0]),
    ]
    result_df = exact_top_k(table(spark, rows), F.col("vec_id") == 0, 5)
    assert values(result_df) == [
        (0, 1, 2, 2**63 - 1),
        (0, 2, 1, 2**60 + 1),
        (0, 3, 3, -(2**63)),
    ]


def test_approximate_search_returns_all_valid_candidates_when_fewer_than_k(spark):
    vectors_df = with_conflicting_columns(table(spark, EDGE_CASE_VECTORS))
    result_df = approximate_neighbours(
        vectors_df, F.col("vec_id") % 2 == 0, 20, TuningConfig(recall=0.3)
    )
    assert values(result_df) == brute_force_top_k(VALID_VECTORS, 2, 20)


def test_recall_with_varying_norms_skewed_bucket_and_unseen_queries(spark):
    matrix = generate_clustered_vectors(4000, 24) * np.random.default_rng(1).lognormal(
        0, 0.3, (4000, 1)
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    config = TuningConfig(rows_per_block=2000)
    vectors_df = table(spark, vectors.items())
    actual = approximate_neighbours(vectors_df, F.col("vec_id") % 5 == 0, 10, config)
    actual, expected = values(actual), brute_force_top_k(vectors, 5, 10)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) > 0.9


def test_query_scans_small_fraction_of_clustered_data():
    matrix = generate_clustered_vectors(20_000, 32)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    neighbour_indices = np.argsort(-matrix[:100] @ matrix.T, axis=1)[:, 1:11]
    hash_tables = fit_hash_tables(
        TuningSet(matrix[:100], matrix[neighbour_indices], matrix[-500:]),
        1.0,
        20_000,
        8,
        0.95,
    )
    assert (
        hash_tables.recall >= 0.95
        and hash_tables.probes > 8
        and hash_tables.scanned < 0.03
    )


@pytest.mark.parametrize("search", [exact_top_k, approximate_neighbours])
@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (3, [2.0])]])
def test_search_returns_no_rows_without_queries_or_candidates(spark, search, rows):
    result_df = search(table(spark, rows), F.col("vec_id") % 2 == 0, 3)
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and not result_df.collect()
    )


def test_exact_query_matches_reference_sql(spark, data_dir):
    result_df = queries.top_inner_products(spark, str(data_dir / "sf0.1"))
    assert_matches(
        result_df.columns,
        result_df.collect(),
        data_dir / "sf0.1",
        queries.TOP_INNER_PRODUCTS_SQL,
    )


def test_approximate_query_has_exact_scores_and_high_recall(spark, data_dir):
    tables_dir = str(data_dir / "sf0.1")
    vectors = dict(
        queries.read_embeddings(spark, tables_dir)
        .select("vec_id", "embedding")
        .collect()
    )
    actual = values(queries.nearest_neighbours(spark, tables_dir))
    assert recall(actual, brute_force_top_k(vectors, 20, 20)) > 0.9
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[vec_id]), abs=1e-14
        )
