"""Exact top-k search over quantized vectors, pruned with per-segment statistics.

Within a segment of n components, the squared distance between two vectors is at least n times the
sum of the squared differences of their means and standard deviations (Hwang et al., "A Fast Nearest
Neighbor Search Algorithm by Nonlinear Embedding", CVPR 2012). The statistics preserve the vector
norm, so by |q - x|^2 = |q|^2 + |x|^2 - 2 dot(q, x), their inner product is an upper bound on the
score. Pairs are filtered with long segments first, then with shorter ones, and only those that can
still beat a query's k-th best score are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.search import blocks
from quayside.llm.steps import checkpoint_step

_QUERIES_AT_ONCE, _ROWS_AT_ONCE = 64, 1024
# Below this fraction of remaining pairs, per-pair checks are faster than a matrix product.
_SPARSE_THRESHOLD = 1 / 32
_INT64_INFO = np.iinfo(np.int64)


def exact_top_k(
    embeddings: DataFrame,
    is_query: Column,
    k: int,
    scale: int = 256,
    rows_per_block: int = blocks.ROWS_PER_BLOCK,
) -> DataFrame:
    """Return the top ``k`` other rows for each row whose ``vec_id`` satisfies ``is_query``.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``, the inner product after
    quantizing each component x to floor(scale * x). Ties are broken by the smaller id, and a query
    with fewer than ``k`` candidates returns all of them. Scores are clamped to the int64 range.
    See ``materialize_vectors`` for the handling of nulls and duplicate ids.
    """
    vectors, metrics = blocks.materialize_vectors(embeddings, is_query)
    vectors = vectors.withColumn("cell", F.lit(0))
    dimensions = metrics["dimensions"] or 1

    def search_block(queries: pa.Table, rows: pa.Table) -> tuple[np.ndarray, ...]:
        query_vectors, row_vectors = (
            _Vectors.quantized(table, dimensions, scale) for table in (queries, rows)
        )
        starts = range(0, len(queries), _QUERIES_AT_ONCE)
        results = [
            _scan_top_k(query_vectors[start : start + _QUERIES_AT_ONCE], row_vectors, k)
            for start in starts
        ]
        return tuple(map(np.concatenate, zip(*results)))

    queries_per_core = (
        metrics["queries"] // embeddings.sparkSession.sparkContext.defaultParallelism
        + 1
    )
    queries_per_block = min(
        max(queries_per_core, _QUERIES_AT_ONCE), blocks.QUERIES_PER_BLOCK
    )
    queries = checkpoint_step(vectors.where(is_query))
    candidates = blocks.search_cells(
        queries, vectors, search_block, "long", rows_per_block, queries_per_block
    )
    return blocks.rank_top_k(candidates, k)


def segment_statistics(matrix: np.ndarray) -> Iterator[np.ndarray]:
    """Yield segment means and standard deviations, scaled to preserve row norms, coarse to fine."""
    lengths = [2]
    while 4 * lengths[-1] < matrix.shape[1]:
        lengths.append(4 * lengths[-1])
    for length in reversed(lengths):
        padded = np.pad(matrix, ((0, 0), (0, -matrix.shape[1] % length)))
        segments = padded.reshape(len(matrix), -1, length)
        yield np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * length**0.5


@dataclass(frozen=True)
class _Vectors:
    """Quantized vectors and their segment statistics. ``values`` are integers stored as doubles."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def quantized(cls, rows: pa.Table, dimensions: int, scale: int) -> _Vectors:
        values = np.floor(scale * blocks.to_embedding_matrix(rows, dimensions))
        norms = np.linalg.norm(values, axis=1)
        return cls(
            rows["vec_id"].to_numpy(), values, norms, list(segment_statistics(values))
        )

    def __getitem__(self, part: slice) -> _Vectors:
        levels = [level[part] for level in self.levels]
        return _Vectors(self.ids[part], self.values[part], self.norms[part], levels)


def _scan_top_k(queries: _Vectors, rows: _Vectors, k: int) -> tuple[np.ndarray, ...]:
    """Scan ``rows`` in batches and return the top ``k`` matches for each query.

    Rows are sorted by id, so a later row must strictly exceed the k-th best score. Duplicates of
    the k-th best row are therefore pruned too.
    """
    query_indices, row_ids, scores = np.empty((3, 0), np.int64)
    kth_scores = np.full(len(queries.ids), -np.inf)
    start = 0
    while start < len(rows.ids):
        # Start with small batches, since nothing can be pruned until a query has k scores.
        batch = rows[start : start + min(max(start, k + 1), _ROWS_AT_ONCE)]
        start += len(batch.ids)
        thresholds = kth_scores + 0.5 - 1e-9 * queries.norms * batch.norms.max()
        candidate_queries, candidate_rows = _find_candidate_pairs(
            queries, batch, thresholds
        )
        candidate_scores = _exact_scores(
            queries, candidate_queries, batch, candidate_rows
        )
        above_threshold = candidate_scores > thresholds[candidate_queries]
        query_indices = np.append(query_indices, candidate_queries[above_threshold])
        row_ids = np.append(row_ids, batch.ids[candidate_rows[above_threshold]])
        scores = np.append(scores, candidate_scores[above_threshold])

        order = np.lexsort((row_ids, ~scores, query_indices))
        rank = np.arange(len(order)) - query_indices[order].searchsorted(
            query_indices[order]
        )
        kth, top_k = order[rank == k - 1], order[rank < k]
        kth_scores[query_indices[kth]] = scores[kth]
        query_indices = query_indices[top_k]
        row_ids = row_ids[top_k]
        scores = scores[top_k]
    return queries.ids[query_indices], row_ids, scores


def _find_candidate_pairs(
    queries: _Vectors, rows: _Vectors, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs whose upper bound exceeds the query's threshold at every level."""
    candidate_mask = queries.ids[:, None] != rows.ids
    levels = zip(queries.levels, rows.levels)
    for query_stats, row_stats in levels:
        candidate_mask &= query_stats @ row_stats.T > thresholds[:, None]
        if np.count_nonzero(candidate_mask) < _SPARSE_THRESHOLD * candidate_mask.size:
            break
    query_indices, row_indices = np.divmod(
        np.flatnonzero(candidate_mask), len(rows.ids)
    )
    for query_stats, row_stats in levels:
        passes = (
            np.einsum("ij,ij->i", query_stats[query_indices], row_stats[row_indices])
            > thresholds[query_indices]
        )
        query_indices = query_indices[passes]
        row_indices = row_indices[passes]
    return query_indices, row_indices


def _exact_scores(
    queries: _Vectors,
    query_indices: np.ndarray,
    rows: _Vectors,
    row_indices: np.ndarray,
) -> np.ndarray:
    left = queries.values.take(query_indices, axis=0)
    right = rows.values.take(row_indices, axis=0)
    # No partial sum exceeds the product of the norms, and doubles hold exact integers up to 2**53.
    if queries.norms.max() * rows.norms.max() < 2**52:
        return np.einsum("ij,ij->i", left, right).astype(np.int64)
    to_python_int = np.frompyfunc(int, 1, 1)
    scores = (to_python_int(left) * to_python_int(right)).sum(axis=1)
    return np.clip(scores, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
