"""Helpers shared by exact and approximate search: vector validation, blocking and top-k ranking."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.arrays import flatten_list_array
from quayside.llm.steps import checkpoint_step_with_metrics
from quayside.operators.joins import lookup_join

ROWS_PER_BLOCK = 65_536
QUERIES_PER_BLOCK = 8_192

# Returns the top rows for each query in a block, as arrays of query ids, row ids and scores.
BlockSearch = Callable[[pa.Table, pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]]


def materialize_vectors(
    embeddings: DataFrame, is_query: Column, zeros: bool = True, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Filter, deduplicate and checkpoint the embeddings, and return them with their metrics.

    The metrics are ``rows``, ``queries``, ``dimensions`` and any extra ``aggregates``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped, as are
    all-zero vectors unless ``zeros`` is set. For a duplicate ``vec_id``, the lexicographically
    smallest vector is kept.
    """
    is_valid = F.col("vec_id").isNotNull() & F.forall(
        "embedding", lambda x: F.abs(x) < np.inf
    )
    if not zeros:
        is_valid &= F.exists("embedding", lambda x: x != 0)
    grouped = embeddings.where(is_valid).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    vectors, metrics = checkpoint_step_with_metrics(
        grouped.agg(F.min("embedding").alias("embedding")),
        queries=F.count_if(is_query),
        dimensions=F.max(F.size("embedding")),
        **aggregates,
    )
    parallelism = embeddings.sparkSession.sparkContext.defaultParallelism
    return (
        vectors.coalesce(max(parallelism, metrics["rows"] // ROWS_PER_BLOCK)),
        metrics,
    )


def to_embedding_matrix(rows: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    """Return the embeddings as a float64 matrix, zero-padding shorter vectors."""
    values, offsets = flatten_list_array(pa.table(rows)["embedding"].combine_chunks())
    matrix = np.zeros((len(rows), dimensions))
    matrix[np.arange(dimensions) < np.diff(offsets)[:, None]] = values
    return matrix


def search_cells(
    queries: DataFrame,
    rows: DataFrame,
    search_fn: BlockSearch,
    score_type: str,
    rows_per_block: int,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Cogroup queries with the rows in their ``cell`` and return the results of ``search_fn``.

    A cell with many rows or queries is split into a grid of blocks, which bounds task memory
    regardless of skew. ``search_fn`` receives each block's rows sorted by id.
    """

    def count_blocks(df: DataFrame, block_size: int, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / block_size).alias(output_col)
        )

    def hash_to_block(count_col: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), count_col)

    def explode_blocks(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    def search_block(block_queries: pa.Table, block_rows: pa.Table) -> pa.Table:
        results = (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, score_type),
        )
        if len(block_queries) and len(block_rows):
            results = search_fn(block_queries, block_rows.sort_by("vec_id"))
        return pa.table(list(results), ["query_id", "vec_id", "score"])

    # Re-alias the columns to avoid self-join ambiguity when the queries are derived from the rows.
    queries = queries.toDF(*queries.columns)
    grid = count_blocks(queries, queries_per_block, "down")
    grid = grid.join(count_blocks(rows, rows_per_block, "across"), "cell")
    queries = lookup_join(queries, grid, ["cell"]).withColumn(
        "down", hash_to_block("down")
    )
    rows = lookup_join(rows, grid, ["cell"]).withColumn(
        "across", hash_to_block("across")
    )
    block_keys = ("cell", "down", "across")
    return (
        queries.withColumn("across", explode_blocks("across"))
        .groupBy(*block_keys)
        .cogroup(rows.withColumn("down", explode_blocks("down")).groupBy(*block_keys))
        .applyInArrow(search_block, f"query_id long, vec_id long, score {score_type}")
    )


def rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows per query, breaking ties by the smaller id.

    Spark applies the rank limit within each partition before the shuffle.
    """
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = scores.select(
        "query_id", F.row_number().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked.where(F.col("rank") <= k)


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by the lower index."""
    threshold = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    candidates = (scores >= threshold).nonzero()[0]
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
