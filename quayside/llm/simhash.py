"""Group near-duplicate documents by their SimHash fingerprints (Charikar, STOC 2002).

Fingerprints are computed map-side and deduplicated before edges are built, so a group of exact
duplicates costs no more to link than a single document, regardless of its size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, islice, repeat, tee

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quayside.functions.columns import quote_identifier
from quayside.llm.arrays import apply_in_slices
from quayside.llm.documents import unique_column_name, sanitized_text
from quayside.llm.hamming import BITS, find_hamming_edges
from quayside.llm.steps import checkpoint_step
from quayside.operators.components import connected_components

_SEED = 42
_HASHES_PER_BATCH = 2**16
# Matches about 1 MB of whole words, so that a very long text is never split all at once.
_BLOCK_PATTERN = re.compile(rb".{1,1000000}\S*", re.DOTALL)


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and repeated shingles count
    each time. A text with too few words is one shingle, and a text with no words has fingerprint 0.
    """
    text = text.lower()
    hashes = map(xxh64_intdigest, _iter_shingles(text, shingle_words), repeat(_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _HASHES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(batch)
    if num_shingles:
        return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), "little")
    words = text.split()
    return xxh64_intdigest(b" ".join(words), _SEED) if words else 0


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a long) and its group's ``component_id``.

    Groups are the connected components of fingerprints linked by a Hamming distance of at most
    ``max_bits``. A group's id is its minimum ``doc_id``, and is null only if all its ids are null.
    Null and blank texts have fingerprint 0, so they share a group. Rows with the same id are
    grouped independently by their text.
    """
    fingerprints = checkpoint_step(
        docs.select("doc_id", _fingerprint_column(shingle_words))
    )
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first")
    )
    members = _with_groups(distinct_fingerprints, max_bits)
    groups = checkpoint_step(
        members.groupBy("group").agg(F.min("first").alias("component_id"))
    )
    component_ids = checkpoint_step(
        members.join(groups, "group").select("fingerprint", "component_id")
    )
    return fingerprints.join(component_ids, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each of the ``near_duplicate_groups``.

    Null ids sort last, and ties are broken by a hash of the full row. Identical rows are kept once.
    """
    key_column = unique_column_name(docs, "first")
    row_hash = F.xxhash64(
        *(F.col(quote_identifier(column)).cast("string") for column in docs.columns)
    )
    row_key = F.struct(
        F.isnull("doc_id").alias("lacks_id"), "doc_id", row_hash.alias("hash")
    )
    fingerprints = docs.select(
        row_key.alias("identity"), _fingerprint_column(shingle_words)
    )
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min("identity").alias("first")
    )
    canonical_keys = (
        _with_groups(distinct_fingerprints, max_bits)
        .groupBy("group")
        .agg(F.min("first").alias(key_column))
    )
    docs = docs.withColumn(key_column, row_key).dropDuplicates([key_column])
    return docs.join(
        checkpoint_step(canonical_keys.select(key_column)), key_column, "left_semi"
    ).drop(key_column)


def _with_groups(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Label each distinct ``fingerprint`` with ``group``, its connected component's minimum."""
    fingerprints = checkpoint_step(fingerprints)
    roots = connected_components(find_hamming_edges(fingerprints, max_bits))
    members = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return checkpoint_step(
        members.withColumn("group", F.coalesce("root", "fingerprint")).drop("root")
    )


def _fingerprint_column(shingle_words: int) -> Column:
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [
            fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(fingerprints, pa.uint64()).view(pa.int64())

    return apply_in_slices(compute_fingerprints, sanitized_text(), "long").alias(
        "fingerprint"
    )


def _iter_shingles(text: bytes, size: int) -> Iterator[bytes]:
    words = chain.from_iterable(
        block[0].split() for block in _BLOCK_PATTERN.finditer(text)
    )
    shifted = (
        islice(word_iter, offset, None)
        for offset, word_iter in enumerate(tee(words, size))
    )
    return map(b" ".join, zip(*shifted))
