"""Detect and mask personal data (PII) in documents, without a shuffle.

Regex patterns detect email addresses, IP addresses, card numbers and international phone numbers.
A CRF adds the context-dependent kinds: names, account handles, secrets, and other full or partial
personal numbers. It never changes or removes a pattern match.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import apply_in_slices, build_list_array
from quayside.llm.documents import (
    unique_column_name,
    sanitized_text,
    with_struct_fields,
    with_text,
)
from quayside.llm.pii.examples import Example, generate_synthetic_examples
from quayside.llm.pii.field import RandomField
from quayside.llm.pii.patterns import PATTERN_KINDS, Span, find_pattern_spans
from quayside.llm.pii.skip_chain import (
    NUM_EDGE_TYPES,
    NUM_FEATURES,
    LABELS,
    LEARNED_KINDS,
    SkipChain,
)
from quayside.llm.pii.words import Words

KINDS = (*PATTERN_KINDS, *LEARNED_KINDS)

_SLICE_BYTES = 2 * 2**20


@dataclass(frozen=True)
class Tagger:
    field: RandomField

    def spans(self, texts: pa.Array) -> pa.ListArray:
        """Return the PII spans in each text, with character offsets."""
        words, spans = self._find(texts)
        bounds = np.array([span[:2] for span in spans], np.int64).reshape(-1, 2).T
        text_indices = words.text_offsets.searchsorted(bounds[0], "right") - 1
        byte_offsets = np.vstack([bounds, words.text_offsets[text_indices]])
        continuation_bytes = ((words.data & 0xC0) == 0x80).nonzero()[0]
        start, end, text_start = byte_offsets - continuation_bytes.searchsorted(
            byte_offsets
        )
        kinds = pa.array([span.kind for span in spans], pa.string())
        columns = [kinds, start - text_start, end - text_start]
        span_structs = pa.StructArray.from_arrays(columns, ["kind", "start", "end"])
        return build_list_array(
            span_structs, text_indices.searchsorted(np.arange(len(texts) + 1))
        )

    def masked(self, texts: pa.Array) -> pa.StringArray:
        """Return each text with its spans replaced by placeholders, or null if it has no spans."""
        results = [None] * len(texts)
        for index, spans in enumerate(self.spans(texts).to_pylist()):
            if spans:
                results[index] = _mask_spans(texts[index].as_py(), spans)
        return pa.array(results, pa.string())

    def _find(self, texts: pa.Array) -> tuple[Words, list[Span]]:
        chain, matches = _build_skip_chain(texts)
        spans = matches + chain.spans(self.field.marginals(chain.graph).argmax(axis=0))
        return chain.words, sorted(
            spans, key=lambda span: (span.start, KINDS.index(span.kind))
        )


@cache
def default_tagger() -> Tagger:
    """Return a tagger trained on 800 synthetic documents, so it is the same for every corpus."""
    return train_tagger(generate_synthetic_examples(800))


def train_tagger(
    examples: Sequence[Example], steps: int = 50, l2_penalty: float = 0.3
) -> Tagger:
    """Train a tagger on annotated ``examples`` with L2 regularization."""
    chain, _ = _build_skip_chain(
        pa.array([example.text for example in examples], pa.string())
    )
    annotations = [
        Span(
            offset + len(text[:start].encode()), offset + len(text[:end].encode()), kind
        )
        for offset, (text, spans) in zip(chain.words.text_offsets.tolist(), examples)
        for start, end, kind in spans
    ]
    crf = RandomField.untrained(len(LABELS), NUM_FEATURES, NUM_EDGE_TYPES)
    crf.fit(chain.graph, chain.labels(annotations), steps, l2_penalty)
    return Tagger(crf)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``spans`` column for each full text, sorted by ``start`` and then in ``KINDS`` order.

    Offsets are in code points, and ``end`` is exclusive. Spans of different kinds may overlap. Null
    or empty texts have no spans.
    """
    return_type = "array<struct<kind: string, start: long, end: long>>"
    spans = apply_in_slices(tagger.spans, sanitized_text(), return_type, _SLICE_BYTES)
    return with_struct_fields(docs, F.struct(spans.alias("spans")))


def mask_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's placeholder. Texts without spans,
    including null or empty ones, are unchanged.
    """
    temp_col = unique_column_name(docs, "masked")
    masked_text = apply_in_slices(
        tagger.masked, sanitized_text(), "string", _SLICE_BYTES
    )
    masked_df = with_struct_fields(docs, F.struct(masked_text.alias(temp_col)))
    return with_text(masked_df, F.coalesce(temp_col, "text")).drop(temp_col)


def _build_skip_chain(texts: pa.Array) -> tuple[SkipChain, list[Span]]:
    """Return the graph and pattern matches, with byte offsets into the concatenated ``texts``."""
    words = Words.of(texts)
    may_match = pc.match_substring_regex(texts, "[0-9@]").to_numpy(zero_copy_only=False)
    offsets = words.text_offsets[:-1][may_match].tolist()
    matches = [
        Span(offset + start, offset + end, kind)
        for offset, text in zip(
            offsets, texts.filter(may_match).cast(pa.binary()).to_pylist()
        )
        for start, end, kind in find_pattern_spans(text)
    ]
    return SkipChain.of(words, matches), matches


def _mask_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
