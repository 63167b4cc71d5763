"""Test token encoding, decoding and counting against the reference tokenizer libraries."""

import base64
import hashlib
import json
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm import queries
from quayside.llm.arrays import apply_in_slices
from quayside.llm.documents import sanitized_text
from quayside.llm.tokens import files
from quayside.llm.tokens.counting import count_tokens
from quayside.llm.tokens.encoding import decode_documents, encode_documents
from quayside.llm.tokens.merging import MergeRules, RankQueue
from quayside.llm.tokens.vocabulary import find_single_tokens
from quayside.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import get_query_plan

RANKS = files.get_vocabulary_path("byte_bpe_multi_50k.tiktoken")
WORDS = files.get_vocabulary_path("word_bpe_49k.json")
BYTES = list(range(256))

FRAGMENTS = [
    *"aB1.'|> \t\né日😀İΣ́  \x1c\x85",
    *("  ", "'s", "'LL", " the", "<|endoftext|>", "<|startoftext|>"),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=30
)


@pytest.fixture(scope="module")
def ranks():
    return files.read_tiktoken_ranks(RANKS)


@pytest.fixture(scope="module")
def words():
    return files.read_tokenizer(WORDS)


@pytest.fixture(scope="module")
def library_ids():
    lines = map(bytes.split, RANKS.read_bytes().splitlines())
    token_ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test",
        pat_str=files.BYTE_LEVEL_PATTERN,
        mergeable_ranks=token_ranks,
        special_tokens={},
    ).encode_ordinary


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(str(WORDS))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@given(st.lists(st.integers(0, 299_999), min_size=1))
def test_rank_queue_pops_buckets_in_rank_order(input_ranks):
    queue = RankQueue(300_000)
    queue.push_each(np.array(input_ranks), np.arange(len(input_ranks)))
    for expected in sorted(set(input_ranks)):
        rank, positions = queue.pop()
        assert rank == expected
        assert sorted(positions) == [
            pos for pos, input_rank in enumerate(input_ranks) if input_rank == rank
        ]
    assert not queue


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True, max_size=20),
    st.lists(st.text("ab", min_size=1, max_size=25), max_size=8),
)
def test_bpe_merges_lowest_rank_leftmost_pair_first(tokens, pretokens):
    ids = {"a": 97, "b": 98} | {token: 256 + rank for rank, token in enumerate(tokens)}
    merges = [
        (ids[a], ids[b], ids[a + b], ids[a + b])
        for a in ids
        for b in ids
        if a + b in ids
    ]

    def merge_sequentially(parts):
        while mergeable := ids.keys() & (
            pairs := [a + b for a, b in zip(parts, parts[1:])]
        ):
            pos = pairs.index(min(mergeable, key=ids.get))
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return [ids[part] for part in parts]

    actual = MergeRules(merges, BYTES, BYTES).apply(pa.array(pretokens, pa.string()))
    assert actual.to_pylist() == [
        merge_sequentially(list(pretoken)) for pretoken in pretokens
    ]


def test_find_single_tokens_excludes_token_blocked_by_earlier_merge():
    a, b, c = b"abc"
    rules = MergeRules([(b, c, 0, 256), (a, b, 1, 257), (257, c, 2, 258)], BYTES, BYTES)
    assert find_single_tokens([b"ab", b"bc", b"abc"], rules) == {b"ab": 257, b"bc": 256}


@settings(deadline=None, max_examples=60)
@given(TEXTS)
def test_edge_case_fragments_match_reference_tokenizers(
    ranks, words, library_ids, library_count, texts
):
    batch = pa.array(texts, pa.string())
    assert ranks.encode(batch).to_pylist() == [library_ids(text) for text in texts]
    assert words.count(batch).to_pylist() == [library_count(text) for text in texts]


def test_unicode_character_classes_match_tiktoken(ranks, library_ids):
    # A contraction is split off after a letter or a digit, but not after a symbol.
    code_points = [cp for cp in range(0, 0x40000, 7) if not 0xD800 <= cp < 0xE000]
    texts = [f"{chr(cp)}'s {chr(cp)}1" for cp in code_points]
    encoded = ranks.encode(pa.array(texts)).to_pylist()
    assert not [text for text, ids in zip(texts, encoded) if ids != library_ids(text)]


def test_megabyte_pretoken_round_trips(ranks):
    letters = np.random.default_rng(0).integers(97, 123, 2**20, np.uint8).tobytes()
    texts = pa.array([letters, b"a" * 2**20])
    assert ranks.decode(ranks.encode(texts)) == texts


@pytest.mark.parametrize("packed", [False, True])
def test_encodes_and_decodes_edge_case_rows(spark, ranks, library_ids, packed):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    result_df = decode_documents(encode_documents(docs, ranks, packed), ranks)
    rows = result_df.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(edge_case_rows())
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist() if packed else row.ids
        assert ids == library_ids(row.text or "")
        assert (row.decoded, row.result) == ((row.text or "").encode(), "extra")
    assert "Exchange" not in get_query_plan(result_df)


def test_decodes_null_and_unknown_ids(spark, ranks, library_ids):
    id_lists = [None, [], [*library_ids("a"), None, -1, 10**6]]
    ids_df = create_local_dataframe(spark, zip(id_lists), "ids array<int>")
    decoded = [
        row.decoded.decode() for row in decode_documents(ids_df, ranks).collect()
    ]
    assert decoded == ["", "", "a" + "�" * 3]


def test_invalid_utf8_is_read_with_replacement_characters(spark, ranks, library_ids):
    docs = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert encode_documents(docs, ranks).select("ids").first().ids == library_ids("a�b")


def test_apply_in_slices_preserves_row_alignment(spark, words, library_count):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS)).coalesce(1)
    counts_df = docs.select(
        "text", apply_in_slices(words.count, sanitized_text(), "long", slice_bytes=40)
    )
    assert all(count == library_count(text) for text, count in counts_df.collect())


def test_count_tokens_handles_edge_case_rows(spark, words, library_count):
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, edge_case_rows())), words, limit=2
    )
    rows = counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit").collect()
    assert Counter(map(tuple, rows)) == Counter(
        (
            doc_id,
            len((text or "").encode()),
            library_count(text),
            library_count(text) > 2,
        )
        for doc_id, text in edge_case_rows()
    )


def test_empty_input_returns_no_rows(spark, ranks, words):
    assert not count_tokens(documents(spark, []), words).collect()
    assert not decode_documents(
        encode_documents(documents(spark, []), ranks), ranks
    ).collect()


def test_rejects_unsupported_pre_tokenizer(tmp_path):
    config = json.loads(WORDS.read_text()) | {"pre_tokenizer": {"type": "Whitespace"}}
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="supported"):
        files.read_tokenizer(tmp_path / "other.json")


def test_queries_match_reference_tokenizers(spark, tables, library_ids, library_count):
    texts = dict(
        queries.read_documents(spark, tables).select("doc_id", "text").collect()
    )
    encoded = {
        doc_id: np.array(library_ids(text), "<u4") for doc_id, text in texts.items()
    }
    assert set(queries.bpe_round_trip(spark, tables).collect()) == {
        (
            i,
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in (ids, texts[i].encode())),
        )
        for i, ids in encoded.items()
    }
    counts_df = queries.token_counts(spark, tables).select("doc_id", "n_tokens")
    assert dict(counts_df.collect()) == {
        i: library_count(text) for i, text in texts.items()
    }
