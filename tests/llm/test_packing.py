import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm import packing, queries
from quayside.llm.packing import SequenceLimits
from quayside.llm.tokens.files import get_vocabulary_path
from quayside.session import create_local_dataframe
from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="module")
def library_pieces():
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path("byte_bpe_50k.json")))

    def chunk_text(text, max_length):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        bounds = [
            0,
            *range(len(ids) % max_length or max_length, len(ids) + 1, max_length),
        ]
        return [
            (i, start, end - start, ids[start:end].tobytes())
            for i, (start, end) in enumerate(zip(bounds, bounds[1:]))
        ]

    return chunk_text


def validate_sequences(rows, limits):
    """Return chunks grouped by sequence, asserting each sequence is contiguous and within limits."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(chunk.length for chunk in sequences[row.sequence_id])
        sequences[row.sequence_id].append(row)
    for chunks in sequences.values():
        usage = np.sum([(chunk.length, 1, chunk.length**2) for chunk in chunks], axis=0)
        assert (usage <= limits.capacity).all()
    return sequences


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 11), max_size=60),
    st.sampled_from([2, 4, 16]),
    st.booleans(),
)
def test_best_fit_matches_sequential_reference(lengths, max_chunks, limit_attention):
    limits = SequenceLimits(
        16, max_chunks, 128 if limit_attention else 256, (1, 0.5, 0.25)
    )
    lengths = sorted(lengths, reverse=True)
    residuals = []
    expected = []
    for length in lengths:
        demand = np.array([length, 1, length**2])
        candidates = [
            (
                np.dot(limits.weights, ((residual - demand) / limits.capacity) ** 2),
                sequence_id,
            )
            for sequence_id, residual in enumerate(residuals)
            if (residual >= demand).all()
        ]
        sequence_id = min(candidates)[1] if candidates else len(residuals)
        if not candidates:
            residuals.append(limits.capacity)
        expected.append((sequence_id, 16 - residuals[sequence_id][0]))
        residuals[sequence_id] -= demand
    assert list(zip(*packing.pack_best_fit(np.array(lengths, int), limits))) == expected


def test_chunks_packs_and_assembles_edge_case_rows(
    spark, byte_vocabulary, library_pieces
):
    limits = SequenceLimits(tokens=512, pieces=3, attention=400**2)
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    packed_df = packing.pack_chunks(
        packing.chunk_documents(docs, byte_vocabulary, 2, 400), limits
    )
    rows = packed_df.collect()
    assert Counter(row[:5] for row in rows) == Counter(
        (doc_id, *chunk)
        for doc_id, text in edge_case_rows()
        for chunk in library_pieces(text, 400)
    )
    sequences = validate_sequences(rows, limits)
    assert {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    } == {
        sequence_id: b"".join(chunk.ids for chunk in chunks)
        for sequence_id, chunks in sequences.items()
    }


def test_duplicate_rows_are_packed_across_multiple_tasks(spark):
    chunks_df = create_local_dataframe(
        spark, [(1, 10)] * 3000 + [(2, 100)] * 5, "doc_id long, length long"
    )
    rows = packing.pack_chunks(
        chunks_df, SequenceLimits(100), pieces_per_task=500
    ).collect()
    sequences = validate_sequences(rows, SequenceLimits(100))
    assert len(rows) == 3005 and 305 < len(sequences) <= 305 + 6


def test_rejects_oversized_chunk():
    with pytest.raises(ValueError, match="1 to 4 tokens"):
        packing.pack_best_fit(np.array([5]), SequenceLimits(8, attention=16))


def test_empty_input_returns_no_chunks(spark):
    assert not queries.build_sequence_layout(documents(spark, [])).collect()


def test_query_preserves_all_tokens_with_near_optimal_packing(
    spark, tables, library_pieces
):
    rows = queries.packed_sequences(spark, tables).collect()
    assert Counter(row[:5] for row in rows) == Counter(
        (doc.doc_id, *chunk_metadata, zlib.crc32(ids))
        for doc in queries.read_documents(spark, tables).collect()
        for *chunk_metadata, ids in library_pieces(doc.text, 1024)
    )
    min_sequences = sum(row.length for row in rows) / 1024
    assert len(validate_sequences(rows, queries.SEQUENCE_LIMITS)) < 1.03 * min_sequences
