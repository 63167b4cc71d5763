"""A bidirectional GRU that classifies every byte of a window.

The cell follows Cho et al. (EMNLP 2014), with softsign in place of tanh and sigmoid. Softsign has a
similar shape and is four times faster, which matters at one time step per byte. Inputs have shape
(positions, windows), so each time step is a few vectorized operations over the batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# This byte never occurs in UTF-8. Its input weights stay zero, so it leaves a zero state unchanged.
PADDING = 0xFF

_DIRECTIONS = (slice(None), slice(None, None, -1))
_UPDATE, _RESET, _CANDIDATE = range(3)


@dataclass(frozen=True)
class ByteNetwork:
    """GRU weights. All but ``bias`` are indexed by direction, and the first two then by gate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, num_labels: int, units: int, rng: np.random.Generator
    ) -> ByteNetwork:
        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        inputs = sample_normal(0.3, 2, 3, 256, units)
        # Initialize update gates nearly closed so early gradients propagate across several words.
        inputs[:, _UPDATE] -= 2
        inputs[:, :, PADDING] = 0
        scale = 0.5 / units**0.5
        bias = np.zeros((num_labels, 1), np.float32)
        return cls(
            inputs,
            sample_normal(scale, 2, 3, units, units),
            sample_normal(scale, 2, num_labels, units),
            bias,
        )

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the probability of each label at each position of each window."""
        states = [
            self._run(direction, windows[order])[1:]
            for direction, order in enumerate(_DIRECTIONS)
        ]
        return self._softmax(states)

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray, loss_weights: np.ndarray
    ) -> list[np.ndarray]:
        """Compute cross-entropy gradients, given per-window labels and per-position weights."""
        tapes: list[list] = [[], []]
        hidden_states = [
            self._run(direction, windows[order], tapes[direction])
            for direction, order in enumerate(_DIRECTIONS)
        ]
        logit_grads = self._softmax([states[1:] for states in hidden_states])
        logit_grads[labels, :, np.arange(len(labels))] -= 1
        logit_grads *= loss_weights

        grads = ByteNetwork(*map(np.zeros_like, self.weights))
        grads.bias[:, 0] = logit_grads.sum(axis=(1, 2))
        for direction, (order, states) in enumerate(zip(_DIRECTIONS, hidden_states)):
            units = states.shape[-1]
            flat_logit_grads = logit_grads[:, order].reshape(len(logit_grads), -1)
            grads.outputs[direction] = flat_logit_grads @ states[1:].reshape(-1, units)
            output_grads = (flat_logit_grads.T @ self.outputs[direction]).reshape(
                states[1:].shape
            )
            input_grads, recurrent_grads = self._backward(
                direction, states, tapes[direction], output_grads
            )
            prev_states = states[:-1].reshape(-1, units)
            grads.recurrent[direction] = prev_states.T @ recurrent_grads.reshape(
                3, -1, units
            )
            flat_indices = (
                windows[order, :, None].astype(np.intp) * units + np.arange(units)
            ).ravel()
            for gate, gate_grads in enumerate(input_grads):
                grads.inputs[direction, gate].flat = np.bincount(
                    flat_indices, gate_grads.ravel(), 256 * units
                )
        grads.inputs[:, :, PADDING] = 0
        return grads.weights

    def _run(
        self, direction: int, windows: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Return the initial zero state and each step's state, saving activations to ``tape``."""
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        states = np.zeros(
            (len(windows) + 1, windows.shape[1], inputs.shape[-1]), inputs.dtype
        )
        for step_bytes, state, next_state in zip(windows, states, states[1:]):
            activations = inputs.take(step_bytes, axis=1)
            recurrent_terms = state @ recurrent
            gates = activations[:_CANDIDATE]
            candidate = activations[_CANDIDATE]
            gates += recurrent_terms[:_CANDIDATE]
            _softsign(gates)
            gates += 1
            gates *= 0.5
            candidate += gates[_RESET] * recurrent_terms[_CANDIDATE]
            _softsign(candidate)
            np.subtract(candidate, state, out=next_state)
            next_state *= gates[_UPDATE]
            next_state += state
            if tape is not None:
                tape.append((activations, recurrent_terms[_CANDIDATE]))
        return states

    def _backward(
        self, direction: int, states: np.ndarray, tape: list, output_grads: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time to get gradients for each gate's input and recurrent terms."""
        update, reset, candidate = np.stack(
            [activations for activations, _ in tape], axis=1
        )
        recurrent_terms = np.stack([term for _, term in tape])
        d_candidate = update * (1 - np.abs(candidate)) ** 2
        d_update = (candidate - states[:-1]) * _gate_derivative(update)
        d_reset = d_candidate * recurrent_terms * _gate_derivative(reset)
        input_grads = np.stack([d_update, d_reset, d_candidate])
        recurrent_grads = np.stack([d_update, d_reset, d_candidate * reset])

        transposed_weights = self.recurrent[direction].transpose(0, 2, 1).copy()
        retention = 1 - update
        state_grad = np.zeros_like(states[0])
        for step in reversed(range(len(tape))):
            state_grad += output_grads[step]
            input_grads[:, step] *= state_grad
            recurrent_grads[:, step] *= state_grad
            state_grad = state_grad * retention[step] + (
                recurrent_grads[:, step] @ transposed_weights
            ).sum(axis=0)
        return input_grads, recurrent_grads

    def _softmax(self, states: list[np.ndarray]) -> np.ndarray:
        num_positions, num_windows, units = states[0].shape
        forward_logits, backward_logits = (
            (weights @ hidden.reshape(-1, units).T).reshape(
                -1, num_positions, num_windows
            )
            for weights, hidden in zip(self.outputs, states)
        )
        scores = forward_logits + backward_logits[:, ::-1]
        scores += self.bias[:, None]
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=0)
        return scores


def _softsign(values: np.ndarray) -> None:
    divisors = np.abs(values)
    divisors += 1
    values /= divisors


def _gate_derivative(gate: np.ndarray) -> np.ndarray:
    return 0.5 * (1 - np.abs(2 * gate - 1)) ** 2
