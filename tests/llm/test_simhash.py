import itertools
import random
import re
from collections import Counter

import pytest
import xxhash

from quayside.llm import queries, simhash
from quayside.llm.hamming import find_hamming_edges, signature_masks
from quayside.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import values


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0d]+", lowercased)
    shingles = Counter(
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    )
    hashes = [
        (xxhash.xxh64_intdigest(s.encode(), 42), count) for s, count in shingles.items()
    ]
    bit_counts = [
        sum(count for value, count in hashes if value >> bit & 1) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > shingles.total())


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_bits):
    pairs = itertools.combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_bits]


def brute_force_clusters(rows) -> Counter:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )
    docs_with_id = [
        (doc_id, fp) for doc_id, fp in doc_fingerprints if doc_id is not None
    ]
    return Counter(
        (
            doc_id,
            fp,
            min(
                (i for i, other_fp in docs_with_id if other_fp in components[fp]),
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    )


def test_fingerprint_matches_reference():
    for text in [
        *EDGE_CASE_TEXTS,
        "Two Words",
        "a b c d",
        generate_text(random.Random(0), 400_000, "ka lo"),
    ]:
        assert simhash.fingerprint((text or "").encode()) == reference_fingerprint(text)


@pytest.mark.parametrize("max_bits", range(7))
def test_fingerprints_within_hamming_threshold_share_a_signature(max_bits):
    rng = random.Random(0)
    masks = signature_masks(max_bits)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), max_bits))
        assert any(not mask & flipped_bits for mask in masks)


@pytest.mark.parametrize(
    "max_bits, crowded", [(0, 16), (1, 1), (2, 1), (2, 3), (2, 999), (3, 3)]
)
def test_hamming_edges_yield_same_components_as_brute_force(spark, max_bits, crowded):
    rng = random.Random(max_bits)
    bits = [0, 1, 2, 30, 31, 32, 33, 40, 41, 50, 61, 62, 63]
    fingerprints = {
        (centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 7)))) - 2**63
        for centre in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4)))
        for _ in range(40)
    }
    fingerprints_df = create_local_dataframe(
        spark, zip(fingerprints), "fingerprint long"
    )
    edges = find_hamming_edges(fingerprints_df, max_bits, crowded).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, max_bits)
    )


def test_near_duplicate_groups_handles_edge_case_rows(spark, as_if_large):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    rows = simhash.near_duplicate_groups(docs).collect()
    assert Counter(
        (doc_id, fp % 2**64, group_id) for doc_id, fp, group_id in rows
    ) == brute_force_clusters(edge_case_rows())


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text, other_text = (generate_text(random.Random(seed), 5000) for seed in (1, 2))
    rows = [
        (5, text),
        (3, f"{text.upper()} end"),
        (None, text),
        (7, other_text),
        (7, other_text),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (9, ""), (8, None), (None, "alone")])
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert values(deduped_df, "doc_id") == [None, 3, 7, 8]


def test_empty_input_returns_no_rows(spark):
    assert not simhash.near_duplicate_groups(documents(spark, [])).collect()


def test_query_matches_brute_force(spark, data_dir):
    tables_dir = str(data_dir / "sf0.01")
    docs = queries.read_documents(spark, tables_dir)
    expected = brute_force_clusters(docs.select("doc_id", "text").collect())
    assert Counter(queries.simhash_groups(spark, tables_dir).collect()) == Counter(
        (doc_id, f"{fp:016x}", group_id) for doc_id, fp, group_id in expected
    )
