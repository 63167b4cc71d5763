"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, chunks (``pieces``), and attention cost, which is the sum
of its squared chunk lengths. Chunks are placed longest first. Each is assigned to the sequence that
satisfies all three limits and minimizes the weighted norm of residual capacity (Panigrahy et al.,
"Heuristics for Vector Bin Packing", 2011).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    build_binary_array,
    apply_in_slices,
    flatten_list_array,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from quayside.llm.documents import sanitized_text
from quayside.llm.tokens.encoding import PACKED_ID_DTYPE
from quayside.llm.tokens.vocabulary import Vocabulary
from quayside.workspace import checkpoint_preserving_partitions


@dataclass(frozen=True)
class SequenceLimits:
    """Per-sequence capacity limits. ``pieces`` and ``attention`` derive from ``tokens`` by default.

    ``weights`` sets the importance of each residual capacity when choosing a sequence.
    """

    tokens: int = 1024
    pieces: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def __post_init__(self) -> None:
        if self.capacity.min() < 1 or min(self.weights) < 0:
            raise ValueError("capacities must be positive, and weights not negative")

    @property
    def capacity(self) -> np.ndarray:
        max_chunks = self.tokens if self.pieces is None else self.pieces
        max_attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, max_chunks, max_attention])

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.capacity[2]))


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it if it exceeds ``max_length`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and the packed ``ids``. Only a document's
    first chunk can be shorter than ``max_length``. A null or empty text yields one single-token
    chunk. Rows with duplicate or null ids are chunked like any other row.
    """

    def encode_and_chunk(texts: pa.Array) -> pa.ListArray:
        ids, offsets = flatten_list_array(vocabulary.encode(texts))
        ids = np.insert(ids.astype(PACKED_ID_DTYPE), offsets[1:], eos_id)
        lengths = np.diff(offsets) + 1
        chunk_counts = -(-lengths // max_length)
        remaining_chunks = -concat_ranges(1 - chunk_counts, chunk_counts)
        ends = np.repeat(lengths.cumsum(), chunk_counts) - max_length * remaining_chunks
        starts = np.maximum(
            0, np.repeat(lengths, chunk_counts) - max_length * (remaining_chunks + 1)
        )
        columns = [starts, build_binary_array(ids, np.append(0, ends))]
        return build_list_array(
            pa.StructArray.from_arrays(columns, ["start", "ids"]),
            lengths_to_offsets(chunk_counts),
        )

    chunks = apply_in_slices(
        encode_and_chunk, sanitized_text(), "array<struct<start: long, ids: binary>>"
    )
    return docs.select(
        "doc_id", F.posexplode_outer(chunks).alias("piece", "cut")
    ).select(
        "doc_id",
        "piece",
        "cut.start",
        (F.length("cut.ids") / PACKED_ID_DTYPE.itemsize).cast("long").alias("length"),
        "cut.ids",
    )


def pack_chunks(
    chunks_df: DataFrame, limits: SequenceLimits, pieces_per_task: int = 32_768
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, leaving no gaps.

    ``chunks_df`` must have ``doc_id`` and ``length`` columns; ties in length are broken by id.
    Chunks that fill a sequence skip the shuffle. The rest are hash-partitioned into groups of about
    ``pieces_per_task``, each packed independently. Drop ``ids`` first if only the layout is needed.
    """
    indexed_df = chunks_df.withColumns(
        {
            "sequence_id": 2 * F.monotonically_increasing_id(),
            "offset": F.lit(0).cast("long"),
        }
    )
    is_short = F.col("length") != limits.tokens
    # Checkpoint so the generated ids are stable across task retries and distinguish identical rows.
    indexed_df, metrics = checkpoint_preserving_partitions(
        indexed_df, short=F.count_if(is_short)
    )
    num_groups = max(1, math.ceil(metrics["short"] / pieces_per_task))

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("doc_id", "ascending")])
        sequence_ids, offsets = pack_best_fit(group["length"].to_numpy(), limits)
        assignments = {
            "sequence_id": 2 * (sequence_ids * num_groups + key[0].as_py()) + 1,
            "offset": offsets,
        }
        for name, values in assignments.items():
            index = group.schema.get_field_index(name)
            group = group.set_column(index, group.field(index), pa.array(values))
        return group

    short_df = indexed_df.where(is_short)
    short_df = short_df.withColumn(
        "sequence_id", F.pmod(F.xxhash64("sequence_id"), F.lit(num_groups))
    )
    packed_df = short_df.groupBy("sequence_id").applyInArrow(
        pack_group, short_df.schema
    )
    return indexed_df.where(~is_short).unionByName(packed_df)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with packed ``ids`` and per-chunk ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def pack_best_fit(
    lengths: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's sequence id and offset. ``lengths`` must be in descending order.

    Placing a chunk lowers its sequence's norm, so that sequence remains the best fit for chunks of
    the same length until it is full. Sequences are therefore ranked only once per distinct length.
    """
    if not ((lengths >= 1) & (lengths <= limits.longest_piece)).all():
        raise ValueError(f"pieces must have 1 to {limits.longest_piece} tokens")
    capacity = limits.capacity[:, None]
    residual = np.tile(capacity, len(lengths))
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    num_sequences = num_placed = 0
    unique_lengths, counts = np.unique(lengths, return_counts=True)
    for length, count in zip(unique_lengths[::-1].tolist(), counts[::-1].tolist()):
        demand = np.array([[length], [1], [length**2]])
        feasible = (residual[:, :num_sequences] >= demand).all(axis=0).nonzero()[0]
        norms = np.dot(
            limits.weights, ((residual[:, feasible] - demand) / capacity) ** 2
        )
        ranked = np.append(
            feasible[norms.argsort(kind="stable")], num_sequences + np.arange(count)
        )[:count]
        free_slots = (residual[:, ranked] // demand).min(axis=0)
        assigned_counts = np.diff(np.minimum(lengths_to_offsets(free_slots), count))

        batch_slice = slice(num_placed, num_placed + count)
        sequence_ids[batch_slice] = np.repeat(ranked, assigned_counts)
        used_tokens = limits.tokens - residual[0, sequence_ids[batch_slice]]
        offsets[batch_slice] = used_tokens + length * concat_ranges(
            np.zeros_like(assigned_counts), assigned_counts
        )
        residual[:, ranked] -= demand * assigned_counts
        num_sequences = max(num_sequences, sequence_ids[batch_slice].max() + 1)
        num_placed = num_placed + count
    return sequence_ids, offsets
