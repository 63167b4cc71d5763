"""All names, addresses, numbers and credentials in this file are synthetic test data."""

import hashlib
import itertools
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import queries
from quayside.llm.pii import tagging
from quayside.llm.pii.examples import generate_synthetic_examples
from quayside.llm.pii.field import Graph, RandomField
from quayside.llm.pii.patterns import PATTERN_KINDS
from quayside.llm.pii.skip_chain import LEARNED_KINDS
from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns

FILLER = "The weather was fine. " * 50
FRAGMENTS = [
    *"a0159@.-+( é😀_",
    *(
        "a@b.c",
        "1.2.3",
        "256",
        "007",
        "4111 1111 1111 1111",
        "+44 20 7946",
        "Dr. Ito",
        "key=",
    ),
]


@pytest.fixture(scope="module")
def tagger():
    return tagging.default_tagger()


def reference_matches(text: str) -> list[tuple]:
    """Return the expected regex matches as (kind, start, end) tuples, sorted by start offset."""

    def reversed_digits(match):
        return [int(digit) for digit in reversed(match) if digit.isdigit()]

    def is_valid_card(match):
        luhn_sum = sum(
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(reversed_digits(match))
        )
        return 12 <= len(reversed_digits(match)) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(reversed_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def masked(tagger, text: str) -> str:
    return tagger.masked(pa.array([text]))[0].as_py() or text


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=10
    )
)
def test_spans_preserve_pattern_matches_and_ignore_batch_order(tagger, texts):
    batch_spans = tagger.spans(pa.array(texts, pa.string())).to_pylist()
    assert (
        batch_spans
        == tagger.spans(pa.array(texts[::-1], pa.string())).to_pylist()[::-1]
    )
    for text, spans in zip(texts, batch_spans):
        matches = [
            tuple(span.values()) for span in spans if span["kind"] in PATTERN_KINDS
        ]
        assert matches == reference_matches(text)


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "1.", "a@", "+1(", "Dr Ito "])
def test_long_repetitive_input_avoids_quadratic_time(tagger, unit):
    assert len(tagger.spans(pa.array([unit * (200_000 // len(unit))]))) == 1


def test_loopy_belief_propagation_approximates_exact_marginals():
    rng = np.random.default_rng(0)
    crf = RandomField(rng.normal(size=(3, 4)), 0.5 * rng.normal(size=(3, 3, 2)))
    endpoints = np.array([[0, 1, 2, 0], [1, 2, 3, 3]])
    edge_types = np.array([0, 0, 0, 1])
    graph = Graph(
        np.arange(4)[None],
        np.ones((3, 4), bool),
        endpoints,
        edge_types,
        np.ones((2, 4)),
    )
    exact_marginals = np.zeros((3, 4))
    for labels in map(np.array, itertools.product(range(3), repeat=4)):
        score = (
            crf.node_weights[labels, range(4)]
            + crf.edge_weights[*labels[endpoints], edge_types]
        )
        exact_marginals[labels, range(4)] += np.exp(score.sum())
    exact_marginals /= exact_marginals.sum(axis=0)
    assert np.allclose(crf.marginals(graph), exact_marginals, atol=0.01)
    chain = replace(
        graph, ends=endpoints[:, :3], edge_types=edge_types[:3], trust=np.ones((2, 3))
    )
    assert not np.allclose(crf.marginals(chain), exact_marginals, atol=0.01)


@pytest.mark.parametrize(
    "introduction, mention, expected",
    [
        (
            "I met Dr. Okafor today.",
            "Later we asked Okafor again.",
            "Later we asked <NAME> again.",
        ),
        ("username: jdoe", "Then jdoe logged in.", "Then <HANDLE> logged in."),
        (
            'token = "9f86d081884c7d65"',
            "Send 9f86d081884c7d65 along.",
            "Send <SECRET> along.",
        ),
        (
            "Call +1 (984) 555-0127 now.",
            "Or dial 555-0127 here.",
            "Or dial <NUMBER> here.",
        ),
        (
            "Write to zelda.quist@mail.example now.",
            "Ask Zelda Quist first.",
            "Ask <NAME> first.",
        ),
    ],
)
def test_long_range_context_labels_ambiguous_mention(
    tagger, introduction, mention, expected
):
    assert masked(tagger, FILLER + mention) == FILLER + mention
    assert masked(tagger, f"{introduction}\n{FILLER}{mention}").endswith(
        FILLER + expected
    )


def test_name_is_masked_consistently_across_many_mentions(tagger):
    text = "So said Okafor then. " * 300 + "We thank Mrs. Okafor for it."
    assert masked(tagger, text) == text.replace("Okafor", "<NAME>")


def test_no_false_positives_on_pii_like_text(tagger):
    text = (
        "Hello World, this is under the GNU General Public License, version 3. The key is simple. "
        "In 2019 commit 9f86d081884c7d659a2feaa0c55ad015 reached New York as 999.1.1.1 did."
    )
    assert masked(tagger, text) == text


def test_high_precision_and_recall_on_held_out_examples(tagger):
    examples = generate_synthetic_examples(300, seed=1)
    predictions = tagger.spans(
        pa.array([example.text for example in examples])
    ).to_pylist()
    expected, predicted = set(), set()
    for example_id, ((text, gold_spans), spans) in enumerate(
        zip(examples, predictions)
    ):
        model_spans = [
            (s["start"], s["end"], s["kind"])
            for s in spans
            if s["kind"] in LEARNED_KINDS
        ]
        for char_labels, source_spans in (
            (expected, gold_spans),
            (predicted, model_spans),
        ):
            char_labels |= {
                (example_id, i, kind)
                for start, end, kind in source_spans
                for i in range(start, end)
                if text[i].isalnum()
            }
    assert len(expected & predicted) > 0.96 * max(len(expected), len(predicted))


def test_preserves_edge_case_rows_and_masks_overlapping_spans_once(spark, tagger):
    rows = [*edge_case_rows(), (90, "é😀 a@1.2.3.4 and +378282246310005, 10.0.0.1")]
    docs = with_conflicting_columns(documents(spark, rows))
    masked_df = tagging.mask_personal_data(docs, tagger)
    assert masked_df.columns == docs.columns
    assert Counter(masked_df.select("doc_id", "text", "n_chars").collect()) == Counter(
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in [*edge_case_rows(), (90, "é😀 <EMAIL> and <PHONE>, <IP>")]
    )
    for row in tagging.find_personal_data(docs, tagger).collect():
        assert list(map(tuple, row.spans)) == reference_matches(row.text or "")
    assert not tagging.find_personal_data(documents(spark, []), tagger).collect()


def test_query_reports_all_matches_and_no_spans_for_clean_documents(spark, data_dir):
    tables_dir = str(data_dir / "sf0.01")
    texts = dict(
        queries.read_documents(spark, tables_dir).select("doc_id", "text").collect()
    )
    rows = queries.personal_data(spark, tables_dir).collect()
    assert len(rows) == len(texts) and any("secret" in row.spans for row in rows)
    for row in rows:
        matches = reference_matches(texts[row.doc_id])
        expected_spans = ["{}:{}:{}".format(*match) for match in matches]
        assert row[1:5] == tuple(
            sum(m[0] == kind for m in matches) for kind in PATTERN_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9]|AKIA", texts[row.doc_id])
