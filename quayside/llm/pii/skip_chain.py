"""Build the skip-chain CRF graph for a batch of texts (Sutton and McCallum, 2004).

Chain edges connect adjacent words. Skip edges connect similar words at any distance within a text,
so a name introduced once is also recognized where it has no context. They form a star around the
highest-priority mention, which keeps the edge count linear and links any two mentions in two hops.

Words inside a pattern match have a known label, which propagates along their skip edges. A word is
a PII candidate only if a cue or match applies to it, to a similar word or to its phrase. Other words
get no node and contribute only through their neighbours' features, so nothing is tagged in a text
without cues or matches.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from quayside.llm.arrays import run_start_mask
from quayside.llm.pii.field import Graph
from quayside.llm.pii.patterns import Span
from quayside.llm.pii.words import CUES, GAPS, SHAPES, Words, is_one_of

LEARNED_KINDS = ("name", "handle", "secret", "number")
LABELS = ("other", *LEARNED_KINDS, "mailbox")
OTHER, _NUMBER, _MAILBOX = map(LABELS.index, ("other", "number", "mailbox"))
_UNKNOWN = -1

_SHAPES = len(SHAPES)
_GAPS = len(GAPS)
_CUES = len(CUES)
_ATTRIBUTE_CARDINALITIES = {
    **dict.fromkeys(("shape", "next_shape"), _SHAPES),
    **dict.fromkeys(("gap", "next_gap"), _GAPS),
    **dict.fromkeys(("cue", "last_cue", "cue_before_last"), _CUES),
    "plain_uses": 3,
}
# Each combination of attribute values in a template has one weight per label.
_FEATURE_TEMPLATES = (
    ("shape",),
    ("shape", "cue"),
    ("shape", "plain_uses"),
    ("shape", "gap"),
    ("shape", "gap", "last_cue"),
    ("shape", "last_cue", "cue_before_last"),
    ("shape", "next_gap", "next_shape"),
    ("gap", "last_cue", "next_gap"),
    ("cue", "next_gap", "next_shape"),
)
_TEMPLATE_SIZES = [
    math.prod(_ATTRIBUTE_CARDINALITIES[name] for name in names)
    for names in _FEATURE_TEMPLATES
]
NUM_FEATURES = sum(_TEMPLATE_SIZES)
# An edge type pairs the destination's shape with the gap (chain) or the hub's priority (skip).
_NUM_PRIORITY_LEVELS = 3
NUM_EDGE_TYPES = (_GAPS + _NUM_PRIORITY_LEVELS) * _SHAPES
# Mentions are not independent evidence, so cap their total weight on the hub at this many mentions.
_MAX_VOTES = 3


@dataclass(frozen=True)
class SkipChain:
    """A skip-chain graph and the words it was built from.

    ``nodes`` indexes into ``words``. ``continues`` marks nodes that may extend the previous span.
    """

    words: Words
    nodes: np.ndarray
    known: np.ndarray
    continues: np.ndarray
    graph: Graph

    @classmethod
    def of(cls, words: Words, matches: list[Span]) -> SkipChain:
        known = _labels_from_matches(words, matches)
        after_cue = _follows_cue(words)
        # Treat similar words in the same text as mentions of one entity.
        entity_ids = words.text.astype(np.int64) << 32 | words.key
        is_plain = is_one_of(words.shape, SHAPES, "plain") & (known == _UNKNOWN)
        nodes = _candidate_phrase_mask(
            words, entity_ids, is_plain, after_cue, known != _UNKNOWN
        ).nonzero()[0]

        gap = words.gaps_before(nodes)
        known = known[nodes]
        has_previous = (np.diff(nodes, prepend=-2) == 1) & ~run_start_mask(
            words.text[nodes]
        )
        chain_dst = has_previous.nonzero()[0]
        priority = np.where(known > OTHER, 2, after_cue[nodes])
        hubs, mentions = _build_skip_edges(
            np.where(known == OTHER, -1, entity_ids[nodes]), priority
        )
        endpoints = np.array(
            [np.append(chain_dst - 1, hubs), np.append(chain_dst, mentions)]
        )
        edge_kinds = np.append(gap[chain_dst], _GAPS + priority[hubs])
        message_weights = np.ones(endpoints.shape, np.float32)
        message_weights[0, len(chain_dst) :] = np.minimum(
            1, _MAX_VOTES / np.bincount(hubs)[hubs]
        )

        labels = np.arange(len(LABELS))[:, None]
        graph = Graph(
            _extract_features(
                words,
                nodes,
                gap,
                _count_occurrences(entity_ids[nodes], entity_ids[is_plain]),
            ),
            np.where(known == _UNKNOWN, labels != _MAILBOX, labels == known),
            endpoints,
            edge_kinds * _SHAPES + words.shape[nodes[endpoints[1]]],
            message_weights,
        )
        can_merge = is_one_of(gap, GAPS, "space", "joiner")
        after_initial = is_one_of(
            words.beside(words.shape, nodes, -1), SHAPES, "initial"
        )
        can_merge |= after_initial & is_one_of(gap, GAPS, "full_stop")
        return cls(words, nodes, known, has_previous & can_merge, graph)

    def labels(self, annotations: list[Span]) -> np.ndarray:
        """Return each node's training label from ``annotations``; known labels take precedence."""
        labels = np.full(len(self.words.start), OTHER)
        for span in annotations:
            labels[_span_to_word_slice(self.words, span.start, span.end)] = (
                LABELS.index(span.kind)
            )
        return np.where(self.known == _UNKNOWN, labels[self.nodes], self.known)

    def spans(self, labels: np.ndarray) -> list[Span]:
        """Merge runs of nodes with the same learned label into spans, excluding pattern matches."""
        labels = np.where(self.known == _UNKNOWN, labels, OTHER)
        bounds = np.append(
            (run_start_mask(labels) | ~self.continues).nonzero()[0], len(labels)
        )
        is_pii = labels[bounds[:-1]] != OTHER
        first = bounds[:-1][is_pii]
        last = bounds[1:][is_pii] - 1
        starts = self.words.start[self.nodes[first]]
        ends = self.words.end[self.nodes[last]]
        kinds = (LABELS[label] for label in labels[first])
        return list(map(Span, starts.tolist(), ends.tolist(), kinds))


def _candidate_phrase_mask(
    words: Words,
    entity_ids: np.ndarray,
    is_plain: np.ndarray,
    after_cue: np.ndarray,
    in_match: np.ndarray,
) -> np.ndarray:
    """Return a mask of the words in candidate PII phrases. A phrase is a run of salient words."""
    is_value = _is_field_value(words, after_cue)
    is_salient = ~is_plain | is_value | _is_compound_part(words)
    is_salient |= _count_occurrences(entity_ids, entity_ids[is_value & is_plain]) > 0
    is_candidate = (
        after_cue | in_match | is_value | is_one_of(words.shape, SHAPES, "access_key")
    )
    is_candidate = is_salient & (
        is_candidate | is_one_of(words.cue, CUES, "given_name")
    )
    is_candidate[is_salient] |= (
        _count_occurrences(entity_ids[is_salient], entity_ids[is_candidate]) > 0
    )
    phrase_ids = (run_start_mask(is_salient) | run_start_mask(words.text)).cumsum()
    return np.isin(phrase_ids, phrase_ids[is_candidate])


def _extract_features(
    words: Words, nodes: np.ndarray, gap: np.ndarray, lowercase_counts: np.ndarray
) -> np.ndarray:
    """Return feature indices by template and node. High ``lowercase_counts`` mark common words."""
    attributes = {
        "shape": words.shape[nodes],
        "next_shape": words.beside(words.shape, nodes, 1),
        "gap": gap,
        "next_gap": words.gaps_after(nodes),
        "cue": words.cue[nodes],
        "last_cue": words.beside(words.cue, nodes, -1),
        "cue_before_last": words.beside(words.cue, nodes, -2),
        "plain_uses": np.digitize(lowercase_counts, (1, 5)),
    }
    features = [
        offset
        + np.ravel_multi_index(
            [attributes[n] for n in names], [_ATTRIBUTE_CARDINALITIES[n] for n in names]
        )
        for offset, names in zip(np.cumsum([0, *_TEMPLATE_SIZES]), _FEATURE_TEMPLATES)
    ]
    return np.array(features)


def _span_to_word_slice(words: Words, start: int, end: int) -> slice:
    return slice(words.start.searchsorted(start), words.end.searchsorted(end, "right"))


def _labels_from_matches(words: Words, matches: list[Span]) -> np.ndarray:
    labels = np.full(len(words.start), _UNKNOWN, np.int8)
    for start, end, kind in matches:
        labels[_span_to_word_slice(words, start, end)] = (
            OTHER if kind == "email" else _NUMBER
        )
        if kind == "email":
            local_part_end = start + words.data[start:end].tobytes().index(b"@")
            labels[_span_to_word_slice(words, start, local_part_end)] = _MAILBOX
    return labels


def _follows_cue(words: Words) -> np.ndarray:
    """Return a mask of the three words after each cue word."""
    cue_indices = (~is_one_of(words.cue, CUES, "none", "copula", "anyone")).nonzero()[0]
    mask = np.zeros(len(words.cue), bool)
    for distance in (1, 2, 3):
        mask[
            cue_indices[words.beside(words.end, cue_indices, distance) > 0] + distance
        ] = True
    return mask


def _is_field_value(words: Words, after_cue: np.ndarray) -> np.ndarray:
    """Return a mask of account or credential field values and words directly after an ``@``."""
    indices = after_cue.nonzero()[0]
    indices = indices[
        is_one_of(words.beside(words.cue, indices, -1), CUES, "account", "credential")
    ]
    mask = (words.data[words.start - 1] == ord("@")) & ~run_start_mask(words.text)
    mask[
        indices[is_one_of(words.gaps_before(indices), GAPS, "value", "quoted_value")]
    ] = True
    return mask


def _is_compound_part(words: Words) -> np.ndarray:
    """Return a mask of the words that are part of a compound such as ``jane_doe``."""
    joins_next = (words.start[1:] - words.end[:-1] == 1) & (
        words.data[words.end[:-1]] > ord(" ")
    )
    joins_next &= words.text[1:] == words.text[:-1]
    mask = np.zeros(len(words.start), bool)
    mask[1:] = joins_next
    mask[:-1] |= joins_next
    return mask


def _count_occurrences(entity_ids: np.ndarray, observed_ids: np.ndarray) -> np.ndarray:
    observed_ids = np.sort(observed_ids[observed_ids >= 0])
    return observed_ids.searchsorted(entity_ids, "right") - observed_ids.searchsorted(
        entity_ids
    )


def _build_skip_edges(
    entity_ids: np.ndarray, priority: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from each entity's hub (its first top-priority mention) to its other mentions."""
    order = np.lexsort((-priority, entity_ids))
    order = order[entity_ids[order] >= 0]
    is_hub = run_start_mask(entity_ids[order])
    return order[is_hub][is_hub.cumsum() - 1][~is_hub], order[~is_hub]
