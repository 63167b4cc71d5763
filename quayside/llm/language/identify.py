"""Train a language identification model on labelled documents and apply it without a shuffle.

Each text is split into consecutive byte windows, so long texts need no more memory or sequential
steps than short ones. The network classifies every byte, and a document's probabilities are the
mean over all of its word bytes.

The network can only predict languages it was trained on, and can be overconfident on unseen
scripts. Scores are therefore scaled down by the fraction of the text's letters in unseen scripts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm import adam
from quayside.llm.arrays import (
    flatten_binary_array,
    apply_in_slices,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from quayside.llm.documents import sanitized_text, with_struct_fields
from quayside.llm.language.network import PADDING, ByteNetwork
from quayside.llm.language.sampling import LETTER_PATTERN, sample_excerpts

UNDETERMINED = "und"

_WINDOW_SIZE = 64
_WINDOWS_PER_BATCH = 1024
# Span detection stores a value per window and language, so it uses smaller slices.
_SPAN_SLICE_BYTES = 2**20
# UTF-8 lead bytes of blocks that contain mostly punctuation, symbols and emoji.
_SYMBOL_LEAD_BYTES = (0xC2, 0xE2, 0xEF, 0xF0)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and hyperparameters for training.

    The sample has at most ``documents`` excerpts of up to ``excerpt_chars`` characters each.
    ``units`` is the hidden size per direction. ``units`` and ``steps`` are sized for up to eight
    languages and are scaled proportionally beyond that, by a factor of at most eight.
    """

    documents: int = 2000
    excerpt_chars: int = 2048
    units: int = 8
    steps: int = 200
    windows_per_step: int = 64
    rate: float = 0.08
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model.

    ``scripts`` holds the UTF-8 lead bytes of the non-ASCII letters seen in training. A model fitted
    on empty data has no ``languages`` and no ``network``.
    """

    languages: tuple[str, ...]
    network: ByteNetwork | None
    scripts: tuple[int, ...] = ()

    def predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.network:
            has_letter = _has_letter(texts)
            pooled = self._pooled(texts.filter(has_letter))
            labels[has_letter], scores[has_letter] = pooled.argmax(axis=1), pooled.max(
                axis=1
            )
            scores *= 1 - self._unfamiliar_shares(texts)
        return pa.StructArray.from_arrays(
            [self._names(labels), scores], ["lang_pred", "score"]
        )

    def spans(self, texts: pa.Array, reach: int) -> pa.ListArray:
        """Merge each text's consecutive same-label windows into spans with character offsets."""
        data, offsets = flatten_binary_array(texts)
        window_counts = -(-np.diff(offsets) // _WINDOW_SIZE)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        labels = self._window_labels(texts, window_counts, reach)
        run_starts = (run_start_mask(labels) | run_start_mask(text_indices)).nonzero()[
            0
        ]
        text_indices = text_indices[run_starts]
        labels = labels[run_starts]

        starts = (
            offsets[text_indices]
            + _WINDOW_SIZE
            * concat_ranges(np.zeros_like(window_counts), window_counts)[run_starts]
        )
        byte_offsets = np.stack(
            [starts, np.append(starts, len(data))[1:], offsets[text_indices]]
        )
        start, end, text_start = byte_offsets - ((data & 0xC0) == 0x80).nonzero()[
            0
        ].searchsorted(byte_offsets)
        columns = [self._names(labels), start - text_start, end - text_start]
        spans = pa.StructArray.from_arrays(columns, ["lang", "start", "end"]).filter(
            end > start
        )
        return build_list_array(
            spans, text_indices[end > start].searchsorted(np.arange(len(texts) + 1))
        )

    def _names(self, labels: np.ndarray) -> pa.StringArray:
        return pa.array([*self.languages, UNDETERMINED]).take(labels)

    def _unfamiliar_shares(self, texts: pa.Array) -> np.ndarray:
        """Return the fraction of each text's letters that are outside the model's ``scripts``.

        The denominator is smoothed by one so that only undetermined texts score 0.
        """
        data, offsets = flatten_binary_array(texts)
        lead_indices = _find_non_ascii_letters(data)
        unseen_counts = np.diff(
            lead_indices[~np.isin(data[lead_indices], self.scripts)].searchsorted(
                offsets
            )
        )
        letter_counts = np.diff(lead_indices.searchsorted(offsets))
        for i in unseen_counts.nonzero()[0]:
            letter_counts[i] += _is_ascii_letter(
                data[offsets[i] : offsets[i + 1]]
            ).sum()
        return unseen_counts / (letter_counts + 1)

    def _window_labels(
        self, texts: pa.Array, window_counts: np.ndarray, reach: int
    ) -> np.ndarray:
        """Predict each window's language, smoothed over ``reach`` windows on either side."""
        undetermined = np.full(window_counts.sum(), len(self.languages))
        if not self.network:
            return undetermined
        sums = [
            np.zeros(len(self.languages)),
            *(batch for _, batch in self._by_window(texts)),
        ]
        prefix_sums = np.vstack(sums).cumsum(axis=0)
        offsets = lengths_to_offsets(window_counts)
        low = np.maximum(
            np.arange(offsets[-1]) - reach, offsets[:-1].repeat(window_counts)
        )
        high = np.minimum(
            np.arange(offsets[-1]) + reach + 1, offsets[1:].repeat(window_counts)
        )
        rolling_sums = prefix_sums[high] - prefix_sums[low]
        has_words = rolling_sums.any(axis=1) & _has_letter(texts).repeat(window_counts)
        return np.where(has_words, rolling_sums.argmax(axis=1), undetermined)

    def _pooled(self, texts: pa.Array) -> np.ndarray:
        totals = np.zeros((len(texts), len(self.languages)))
        for text_indices, sums in self._by_window(texts):
            np.add.at(totals, text_indices, sums)
        return totals / totals.sum(axis=1, keepdims=True)

    def _by_window(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of per-window text indices and probabilities summed over word bytes."""
        data, offsets = flatten_binary_array(texts)
        lengths = np.diff(offsets)
        padded = np.insert(
            data, np.repeat(offsets[1:], -lengths % _WINDOW_SIZE), PADDING
        )
        windows = padded.reshape(-1, _WINDOW_SIZE)
        text_indices = np.repeat(np.arange(len(texts)), -(-lengths // _WINDOW_SIZE))
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch_slice = slice(start, start + _WINDOWS_PER_BATCH)
            batch = windows[batch_slice].T.copy()
            probabilities = self.network.probabilities(batch)
            probabilities *= _is_word_byte(batch)
            yield text_indices[batch_slice], probabilities.sum(axis=1).T


def fit_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on a bounded sample of the rows that have a ``lang`` and a letter in their ``text``.

    The sample is stratified, with an equal quota per language. Rows and excerpts are selected by
    text hash, so the model does not depend on ids, row order or partitioning.
    """
    excerpts_by_lang = sample_excerpts(
        labelled_df, config.documents, config.excerpt_chars
    )
    return train(
        {lang: "\n".join(excerpts) for lang, excerpts in excerpts_by_lang.items()},
        config,
    )


def train(
    texts: Mapping[str, str], config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on one text per language, using backpropagation on randomly sampled windows."""
    if not texts:
        return LanguageModel((), None)
    rng = np.random.default_rng(config.seed)
    scale = min(8, -(-len(texts) // 8))
    network = ByteNetwork.random(len(texts), config.units * scale, rng)
    data, offsets = flatten_binary_array(
        pa.array([text + "\n" for text in texts.values()])
    )
    lengths = np.diff(offsets)
    positions = np.arange(_WINDOW_SIZE)[:, None]

    def compute_gradients() -> list[np.ndarray]:
        labels = rng.integers(len(texts), size=config.windows_per_step)
        byte_indices = (rng.integers(lengths[labels]) + positions) % lengths[labels]
        windows = data[offsets[labels] + byte_indices]
        # Truncate a quarter of the windows to simulate short texts and the ends of long ones.
        windows[positions > rng.integers(4 * _WINDOW_SIZE, size=len(labels))] = PADDING
        word_mask = _is_word_byte(windows)
        return network.gradients(windows, labels, word_mask / max(1, word_mask.sum()))

    adam.minimize(network.weights, compute_gradients, config.steps * scale, config.rate)
    scripts = np.unique(data[_find_non_ascii_letters(data)])
    return LanguageModel(tuple(texts), network, tuple(scripts.tolist()))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each document's most likely language as ``lang_pred``, along with its ``score``.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Texts in an unseen script get a known language with a score near 0. Ties
    resolve to the language listed first in the model.
    """
    predictions = apply_in_slices(
        model.predict, sanitized_text(), "lang_pred string, score double"
    )
    return with_struct_fields(docs, predictions)


def find_language_spans(
    docs: DataFrame, model: LanguageModel, reach: int = 2
) -> DataFrame:
    """Add ``lang_spans``, which segments each text by ``lang``, for multilingual documents.

    ``start`` and the exclusive ``end`` are code point offsets. The language can only change between
    64-byte windows. Predictions are smoothed over ``reach`` windows on either side, so a single
    loanword does not start a new span. Regions with no nearby words are ``und``. Null or empty
    texts have no spans.
    """
    return_type = "array<struct<lang: string, start: long, end: long>>"
    spans = apply_in_slices(
        partial(model.spans, reach=reach),
        sanitized_text(),
        return_type,
        _SPAN_SLICE_BYTES,
    )
    return with_struct_fields(docs, F.struct(spans.alias("lang_spans")))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Drop documents that contain no letters or score below ``min_score``.

    A model with no languages cannot score documents, so every text containing a letter is kept.
    """
    if not model.languages:
        return docs.where(sanitized_text().rlike(LETTER_PATTERN))
    scored_df = identify_languages(
        docs.select(F.struct("*").alias("document"), "text"), model
    )
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return scored_df.where(is_confident).select("document.*")


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    )


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    """Flag ASCII letters and non-ASCII bytes. Digits and punctuation carry no language signal."""
    return _is_ascii_letter(data) | ((data >= 128) & (data != PADDING))


def _is_ascii_letter(data: np.ndarray) -> np.ndarray:
    return (data | 32) - np.uint8(ord("a")) < 26


def _find_non_ascii_letters(data: np.ndarray) -> np.ndarray:
    """Return the indices of non-ASCII letters' lead bytes, which roughly identify the script."""
    lead_indices = (data >= 0xC0).nonzero()[0]
    return lead_indices[~np.isin(data[lead_indices], _SYMBOL_LEAD_BYTES)]
