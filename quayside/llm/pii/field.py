"""A pairwise conditional random field (CRF) with loopy belief propagation for inference.

A graph can batch many documents, with no edges between them. The number of message-passing rounds
is fixed, so a document's result does not depend on the rest of the batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from quayside.llm import adam

_MESSAGE_PASSING_ROUNDS = 6
_DAMPING = 0.2


@dataclass(frozen=True)
class Graph:
    """CRF input: ``features`` and ``allowed`` have one column per node, ``ends`` one per edge.

    ``allowed`` masks the valid labels, and ``ends`` holds the edge endpoints. ``trust`` is the
    exponent that each endpoint applies to its incoming message.
    """

    features: np.ndarray
    allowed: np.ndarray
    ends: np.ndarray
    edge_types: np.ndarray
    trust: np.ndarray


@dataclass(frozen=True)
class RandomField:
    """CRF log potentials, indexed by (label, feature) for nodes, (label, label, type) for edges."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    @classmethod
    def untrained(
        cls, num_labels: int, num_features: int, num_edge_types: int
    ) -> RandomField:
        return cls(
            np.zeros((num_labels, num_features), np.float32),
            np.zeros((num_labels, num_labels, num_edge_types), np.float32),
        )

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the approximate marginal probability of each label at each node."""
        return _softmax(self._propagate(graph)[0])

    def fit(
        self, graph: Graph, labels: np.ndarray, steps: int, l2_penalty: float
    ) -> None:
        """Maximize the regularized likelihood of ``labels``, using beliefs as the marginals."""
        src_labels, dst_labels = labels[graph.ends]

        def compute_gradients() -> list[np.ndarray]:
            beliefs, outgoing, potentials = self._propagate(graph)
            node_errors = _softmax(beliefs)
            node_errors[labels, np.arange(len(labels))] -= 1
            edge_errors = potentials * outgoing[:, None, 0] * outgoing[None, :, 1]
            edge_errors /= edge_errors.sum(axis=(0, 1))
            edge_errors[src_labels, dst_labels, np.arange(len(src_labels))] -= 1
            feature_errors = np.tile(node_errors, len(graph.features))
            return [
                _sum_by_group(errors, groups.ravel(), weights.shape)
                + l2_penalty * weights
                for errors, groups, weights in (
                    (feature_errors, graph.features, self.node_weights),
                    (edge_errors, graph.edge_types, self.edge_weights),
                )
            ]

        adam.minimize(
            [self.node_weights, self.edge_weights], compute_gradients, steps, rate=0.2
        )

    def _propagate(self, graph: Graph) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return log beliefs, each endpoint's belief excluding that edge, and edge potentials."""
        unary = self.node_weights.take(graph.features, axis=1).sum(axis=1)
        unary[~graph.allowed] = -np.inf
        potentials = np.exp(self.edge_weights).take(graph.edge_types, axis=2)
        incoming = np.zeros((len(unary), *graph.ends.shape), unary.dtype)
        beliefs = unary
        outgoing = _softmax(unary.take(graph.ends, axis=1))
        for _ in range(_MESSAGE_PASSING_ROUNDS):
            to_src = np.einsum("abe,be->ae", potentials, outgoing[:, 1])
            to_dst = np.einsum("abe,ae->be", potentials, outgoing[:, 0])
            messages = graph.trust * np.log(np.stack([to_src, to_dst], axis=1))
            incoming += (1 - _DAMPING) * (messages - incoming)
            beliefs = unary + _sum_by_group(incoming, graph.ends.ravel(), unary.shape)
            outgoing = _softmax(beliefs.take(graph.ends, axis=1) - incoming)
        return beliefs, outgoing, potentials


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=0))
    return weights / weights.sum(axis=0)


def _sum_by_group(
    values: np.ndarray, groups: np.ndarray, shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the columns of ``values`` by group into an array of the given ``shape``."""
    rows = values.reshape(np.prod(shape[:-1]), len(groups))
    sums = [np.bincount(groups, row, shape[-1]) for row in rows]
    return np.array(sums, np.float32).reshape(shape)
