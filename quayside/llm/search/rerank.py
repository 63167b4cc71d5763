"""Rerank the candidates in a block of rows for a block of queries.

Each bucket's rows are scored against all queries that probe it in one matrix product. Rounding in
that product depends on row position, so each query's top candidates are then rescored with a fixed
summation order. This guarantees that identical vectors get identical scores.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from quayside.llm.arrays import flatten_list_array, lengths_to_offsets, run_start_mask
from quayside.llm.search.blocks import top_k_indices, to_embedding_matrix

_PAIRS_PER_BATCH = 2**22


def rerank(
    queries: pa.Table, rows: pa.Table, dimensions: int, k: int
) -> tuple[np.ndarray, ...]:
    """Return each query's top ``k`` matches among the rows that share one of its ``buckets``."""
    row_ids = rows["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    row_matrix = to_embedding_matrix(rows, dimensions)
    query_matrix = to_embedding_matrix(queries, dimensions)
    keys, offsets = flatten_list_array(rows["buckets"].combine_chunks())
    order = keys.argsort()
    keys = keys[order]
    row_indices = np.arange(len(rows)).repeat(np.diff(offsets))[order]
    # Over-fetch, since a row can match once per table and the query's own row is excluded.
    shortlist_size = (k + 1) * np.diff(offsets).max()
    tolerances = (
        1e-12
        * np.linalg.norm(query_matrix, axis=1)
        * np.linalg.norm(row_matrix, axis=1).max()
    )

    probes, probe_offsets = flatten_list_array(queries["buckets"].combine_chunks())
    query_indices = np.arange(len(queries)).repeat(np.diff(probe_offsets))
    bucket_starts = keys.searchsorted(probes)
    pair_offsets = lengths_to_offsets(
        keys.searchsorted(probes, "right") - bucket_starts
    )
    batch_starts = run_start_mask(
        pair_offsets[probe_offsets[:-1]] // _PAIRS_PER_BATCH
    ).nonzero()[0]

    results = []
    for query_start, query_end in pairwise([*batch_starts, len(queries)]):
        begin = probe_offsets[query_start]
        end = probe_offsets[query_end]
        score_offsets = pair_offsets[begin : end + 1] - pair_offsets[begin]
        scores = _score_by_bucket(
            query_matrix,
            query_indices[begin:end],
            row_matrix,
            row_indices,
            bucket_starts[begin:end],
            score_offsets,
        )
        for query in range(query_start, query_end):
            low, high = score_offsets[probe_offsets[query : query + 2] - begin]
            pairs = low + _top_indices_with_tolerance(
                scores[low:high], shortlist_size, tolerances[query]
            )
            probe = score_offsets.searchsorted(pairs, "right") - 1
            candidates = np.sort(
                row_indices[bucket_starts[begin + probe] + pairs - score_offsets[probe]]
            )
            candidates = candidates[
                run_start_mask(candidates) & (row_ids[candidates] != query_ids[query])
            ]
            exact_scores = np.einsum(
                "rd,d->r", row_matrix[candidates], query_matrix[query]
            )
            top_k = top_k_indices(exact_scores, k)
            results.append(
                (
                    np.full(len(top_k), query_ids[query]),
                    row_ids[candidates[top_k]],
                    exact_scores[top_k],
                )
            )
    return tuple(map(np.concatenate, zip(*results)))


def _score_by_bucket(
    query_matrix: np.ndarray,
    query_indices: np.ndarray,
    row_matrix: np.ndarray,
    row_indices: np.ndarray,
    bucket_starts: np.ndarray,
    score_offsets: np.ndarray,
) -> np.ndarray:
    """Score each probe's query against the rows in the probed bucket.

    For each probe, ``bucket_starts`` locates its bucket in ``row_indices`` and ``score_offsets``
    locates its scores in the returned flat array.
    """
    scores = np.empty(score_offsets[-1])
    sizes = np.diff(score_offsets)
    hits = sizes.nonzero()[0]
    hits = hits[bucket_starts[hits].argsort(kind="stable")]
    for low, high in pairwise(
        [*run_start_mask(bucket_starts[hits]).nonzero()[0].tolist(), len(hits)]
    ):
        probes = hits[low:high]
        start = bucket_starts[probes[0]]
        size = sizes[probes[0]]
        bucket = row_matrix.take(row_indices[start : start + size], axis=0)
        products = query_matrix.take(query_indices[probes], axis=0) @ bucket.T
        scores[score_offsets[probes, None] + np.arange(size)] = products
    return scores


def _top_indices_with_tolerance(
    scores: np.ndarray, count: int, tolerance: float
) -> np.ndarray:
    threshold = np.partition(scores, -count)[-count] if len(scores) > count else -np.inf
    return (scores >= threshold - tolerance).nonzero()[0]
