import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayside.llm import queries
from quayside.llm.language import identify
from quayside.llm.language.network import PADDING, ByteNetwork
from quayside.llm.language.sampling import sample_excerpts
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# Synthetic languages. The first two use the same letters and differ only in letter order.
SYLLABLES = {"ka": "ka lo mi", "ak": "ak ol im", "el": "κα λο μι"}
FAST_TRAINING = identify.TrainingConfig(documents=30, excerpt_chars=100, steps=5)


def generate_labelled_documents(count: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [8, 1, 1], k=count)
    return [
        (i, generate_text(rng, 30, SYLLABLES[lang]), lang)
        for i, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return identify.fit_language_model(
        documents(spark, generate_labelled_documents(200, 0)),
        identify.TrainingConfig(steps=80),
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(w.astype(float) for w in ByteNetwork.random(3, 4, rng).weights)
    )
    windows = rng.integers(0, 5, (7, 6), np.uint8)
    labels = rng.integers(3, size=6)
    loss_weights = rng.random(windows.shape)

    def compute_loss():
        return -(
            np.log(network.probabilities(windows)[labels, :, range(6)]).T * loss_weights
        ).sum()

    for weights, gradient in zip(
        network.weights, network.gradients(windows, labels, loss_weights)
    ):
        delta = 1e-7 * rng.normal(size=weights.shape)
        base_loss = compute_loss()
        weights += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
        weights -= delta


def test_network_uses_bidirectional_context_and_ignores_padding():
    network = ByteNetwork.random(3, 4, np.random.default_rng(0))
    windows = np.array(
        [[1, 2, 3, PADDING], [9, 2, 3, PADDING], [1, 2, 9, PADDING]], np.uint8
    ).T
    baseline, left_changed, right_changed = network.probabilities(windows)[:, 1].T
    assert not np.allclose(baseline, left_changed) and not np.allclose(
        baseline, right_changed
    )
    assert np.allclose(baseline, network.probabilities(windows[:3])[:, 1, 0])


def test_identifies_language_of_unseen_documents(spark, model):
    rows = identify.identify_languages(
        documents(spark, generate_labelled_documents(100, 1)), model
    ).collect()
    assert all(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in rows)


def test_prediction_does_not_truncate_long_text(model):
    rng = random.Random(2)
    text = (
        generate_text(rng, 10_000, SYLLABLES["ka"])
        + " "
        + generate_text(rng, 30_000, SYLLABLES["ak"])
    )
    (prediction,) = model.predict(pa.array([text])).to_pylist()
    assert prediction == {"lang_pred": "ak", "score": pytest.approx(0.75, abs=0.05)}


def test_edge_case_rows_are_undetermined_iff_they_have_no_letters(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [*edge_case_rows(), (50, "12 😀 …")])
    )
    rows = identify.identify_languages(docs, model).collect()
    assert len(rows) == len(edge_case_rows()) + 1
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SYLLABLES if has_letter else ["und"])
        assert 0 < row.score <= 1 if has_letter else row.score == 0


@pytest.mark.parametrize("syllables", ["ка ло ми", "か ろ み", "كا لو مي", "का लो मि"])
def test_unseen_script_lowers_score(syllables):
    rng = random.Random(7)
    trained_model = identify.train(
        {lang: generate_text(rng, 500, parts) for lang, parts in SYLLABLES.items()}
    )
    known = generate_text(rng, 100, SYLLABLES["ka"])
    unknown = generate_text(rng, 100, syllables)
    texts = [
        unknown,
        f"{known} {unknown}",
        f"{known} {unknown[:9]}",
        f"{known} — 😀",
        "ℓ",
    ]
    predictions = trained_model.predict(pa.array(texts))
    *scores, symbol_score = predictions.field("score").to_pylist()
    assert scores == pytest.approx([0, 0.45, 1, 1], abs=0.2) and symbol_score > 0
    assert set(predictions.field("lang_pred").to_pylist()) <= SYLLABLES.keys()


def test_splits_mixed_text_at_language_boundaries(model):
    rng = random.Random(6)
    segments = [
        generate_text(rng, 200, SYLLABLES[lang]) + " " for lang in ("el", "ka", "ak")
    ]
    (spans,) = model.spans(
        pa.array(["".join(segments) + "1 " * 400]), reach=2
    ).to_pylist()
    assert [span["lang"] for span in spans] == ["el", "ka", "ak", "und"]
    boundaries = np.cumsum([len(segment) for segment in segments[:2]])
    assert [span["end"] for span in spans[:2]] == pytest.approx(boundaries, abs=64)


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "a" * 63 + "é")], edge_case_rows()]
)
def test_spans_cover_each_text_without_gaps(spark, model, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    for language_model in (model, identify.LanguageModel((), None)):
        results = identify.find_language_spans(docs, language_model, reach=0).collect()
        assert len(results) == len(rows)
        for row in results:
            boundaries = [0, *(span.end for span in row.lang_spans)]
            assert boundaries == [
                *(span.start for span in row.lang_spans),
                len(row.text or ""),
            ]
            assert boundaries == sorted(set(boundaries))


def test_filter_drops_low_score_documents_and_preserves_columns(spark, model):
    mixed_text = " ".join(
        generate_text(random.Random(3), 50, SYLLABLES[lang]) for lang in ("ka", "ak")
    )
    rows = [
        *generate_labelled_documents(9, 4),
        (9, None),
        (10, "1"),
        (11, mixed_text),
        (12, "кало мика ломи"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    filtered_docs = identify.filter_by_language_score(docs, model, min_score=0.7)
    assert Counter(filtered_docs.collect()) == Counter(
        docs.where("doc_id < 9").collect()
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "no label"), (2, "12", "xx"), (3, None, "xx")]]
)
def test_predicts_undetermined_without_labelled_alphabetic_text(spark, rows):
    docs = documents(spark, rows)
    empty_model = identify.fit_language_model(docs)
    labels = [
        row.lang_pred
        for row in identify.identify_languages(docs, empty_model).collect()
    ]
    assert labels == ["und"] * len(rows)
    assert identify.filter_by_language_score(docs, empty_model).count() == len(rows[:1])


def test_model_is_independent_of_ids_and_partitioning(spark):
    docs = documents(spark, generate_labelled_documents(200, 5))
    repartitioned_docs = with_conflicting_columns(
        docs.withColumn("doc_id", -F.col("doc_id")).repartition(5)
    )
    first, second = (
        identify.fit_language_model(df, FAST_TRAINING).network
        for df in (docs, repartitioned_docs)
    )
    assert all(map(np.array_equal, first.weights, second.weights))


@pytest.mark.parametrize("bids_per_lot", [1, 8])
def test_fewer_candidates_give_same_sample_even_with_duplicate_texts(
    spark, bids_per_lot
):
    docs = documents(
        spark,
        [*generate_labelled_documents(600, 8), *[(0, "one text only", "copied")] * 300],
    )
    sample = sample_excerpts(docs, 40, 50, bids_per_lot)
    assert sample == sample_excerpts(docs, 40, 50, bids_per_lot=10**6)
    assert [len(sample[lang]) for lang in ("ka", "ak", "el", "copied")] == [
        10,
        10,
        10,
        1,
    ]


def test_training_excludes_held_out_documents(spark):
    rows = [
        (i, "text", "kept" if zlib.crc32(b"%d" % i) % 5 else "secret")
        for i in range(30)
    ]
    docs = documents(spark, [*rows, (None, "text", "secret")])
    assert queries.train_language_model(docs).languages == ("kept",)


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    predictions = queries.document_languages(spark, folder)
    rows = predictions.join(queries.read_documents(spark, folder), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
