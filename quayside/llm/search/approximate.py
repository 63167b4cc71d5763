"""Approximate nearest neighbour search by inner product, using multiprobe LSH.

Hash buckets are partitioned into cells of roughly one block of rows. Each row is shuffled to the
cell of its bucket in every table, and each query to the cells of the buckets it probes. Candidates
are scored exactly within each cell, and the per-cell top results are merged into one ranking.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import build_list_array, run_start_mask
from quayside.llm.search import blocks
from quayside.llm.search.hashing import HashTables, TuningSet, fit_hash_tables
from quayside.llm.search.rerank import rerank
from quayside.llm.steps import checkpoint_step, checkpoint_step_with_metrics

log = logging.getLogger(__name__)

_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class TuningConfig:
    """Settings for tuning the hash tables to reach ``recall`` on up to ``trial_queries`` queries.

    Ground-truth neighbours for those queries are computed over all rows. Up to ``sampled_rows``
    additional rows are sampled to estimate bucket sizes.
    """

    recall: float = 0.96
    tables: int = 8
    trial_queries: int = 192
    sampled_rows: int = 512
    rows_per_block: int = blocks.ROWS_PER_BLOCK


def approximate_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int,
    config: TuningConfig = TuningConfig(),
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for each ``vec_id`` that matches ``is_query``.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, the exact double-precision inner
    product. Self-matches are excluded, and ties go to the smaller id. A query with too few
    candidates falls back to exhaustive search, so it gets ``k`` neighbours or as many as exist.
    Zero vectors are excluded; see ``blocks.materialize_vectors`` for nulls and duplicate ids.
    """
    norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    vectors, metrics = blocks.materialize_vectors(
        embeddings, is_query, zeros=False, radius=F.max(norm)
    )
    queries, dimensions, k = (
        vectors.where(is_query),
        metrics["dimensions"],
        min(k, metrics["rows"] - 1),
    )
    if k < 1 or not metrics["queries"]:
        return blocks.rank_top_k(
            embeddings.sparkSession.createDataFrame([], _RESULT_SCHEMA), 1
        )

    tuning_set = _build_tuning_set(queries, vectors, dimensions, k, config)
    tables = fit_hash_tables(
        tuning_set, metrics["radius"], metrics["rows"], config.tables, config.recall
    )
    tuning_stats = (tables.functions, tables.probes, tables.recall, tables.scanned)
    log.info(
        "%d functions and %d probes give recall %.3f from %.3f of the rows",
        *tuning_stats,
    )

    def search(query_df: DataFrame, hash_tables: HashTables) -> DataFrame:
        num_entries = metrics["rows"] * hash_tables.mixers.shape[1]
        parallelism = embeddings.sparkSession.sparkContext.defaultParallelism
        # Target 80% of a block per cell, so only skewed cells need to be split.
        num_cells = max(
            parallelism, math.ceil(1.25 * num_entries / config.rows_per_block)
        )
        candidates = blocks.search_cells(
            _route_to_cells(
                query_df.repartition(num_cells),
                hash_tables.probed_buckets,
                dimensions,
                num_cells,
            ),
            _route_to_cells(vectors, hash_tables.buckets, dimensions, num_cells),
            partial(rerank, dimensions=dimensions, k=k),
            "double",
            config.rows_per_block,
        )
        deduped = candidates.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        return blocks.rank_top_k(deduped, k)

    neighbours, search_metrics = checkpoint_step_with_metrics(search(queries, tables))
    if search_metrics["rows"] == k * metrics["queries"]:
        return neighbours
    complete_ids = neighbours.where(F.col("rank") == k).select("query_id")
    fallback_queries = queries.join(
        complete_ids, F.col("vec_id") == F.col("query_id"), "left_anti"
    )
    return neighbours.join(complete_ids, "query_id", "left_semi").union(
        search(fallback_queries, tables.exhaustive())
    )


def _build_tuning_set(
    queries: DataFrame,
    vectors: DataFrame,
    dimensions: int,
    k: int,
    config: TuningConfig,
) -> TuningSet:
    """Sample tuning queries and compute their exact neighbours in one pass over all rows."""

    def collect_sample(df: DataFrame, size: int) -> pa.Table:
        return df.orderBy(F.xxhash64("vec_id")).limit(size).toArrow().sort_by("vec_id")

    sample = collect_sample(queries, config.trial_queries)
    query_ids = sample["vec_id"].to_numpy()
    matrix = blocks.to_embedding_matrix(sample, dimensions)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("vec_id")
            scores = np.einsum(
                "qd,rd->qr", matrix, blocks.to_embedding_matrix(batch, dimensions)
            )
            top_indices = np.array([blocks.top_k_indices(row, k + 1) for row in scores])
            columns = {
                "query_id": query_ids.repeat(top_indices.shape[1]),
                "vec_id": batch["vec_id"].take(top_indices.ravel()),
                "score": np.take_along_axis(scores, top_indices, axis=1).ravel(),
            }
            yield pa.record_batch(columns)

    candidates = vectors.mapInArrow(score_batches, _RESULT_SCHEMA).where(
        F.col("query_id") != F.col("vec_id")
    )
    neighbours = vectors.join(
        F.broadcast(blocks.rank_top_k(candidates, k)), "vec_id"
    ).toArrow()
    neighbours = neighbours.sort_by([("query_id", "ascending"), ("rank", "ascending")])
    return TuningSet(
        matrix,
        blocks.to_embedding_matrix(neighbours, dimensions).reshape(
            len(matrix), k, dimensions
        ),
        blocks.to_embedding_matrix(
            collect_sample(vectors, config.sampled_rows), dimensions
        ),
    )


def _route_to_cells(
    vectors: DataFrame,
    hash_fn: Callable[[np.ndarray], np.ndarray],
    dimensions: int,
    num_cells: int,
) -> DataFrame:
    """Return one row per vector and ``cell``, with its bucket keys in that cell as ``buckets``."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                chunk = batch.slice(start, _ROWS_PER_BATCH)
                keys = hash_fn(blocks.to_embedding_matrix(chunk, dimensions))
                row_cell_ids = (
                    np.arange(len(chunk))[:, None] * num_cells
                    + (keys >> 24) % num_cells
                ).ravel()
                order = row_cell_ids.argsort(kind="stable")
                group_starts = run_start_mask(row_cell_ids[order]).nonzero()[0]
                row_indices, cell_ids = np.divmod(
                    row_cell_ids[order[group_starts]], num_cells
                )
                buckets = build_list_array(
                    keys.ravel()[order], np.append(group_starts, len(order))
                )
                routed = chunk.take(row_indices).append_column(
                    "cell", pa.array(cell_ids)
                )
                yield routed.append_column("buckets", buckets)

    schema = f"{vectors.schema.toNullable().toDDL()}, cell long, buckets array<long>"
    return checkpoint_step(vectors.mapInArrow(route_batches, schema))
