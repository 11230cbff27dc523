"""A byte-level bidirectional GRU (Cho et al., 2014) implemented in NumPy.

A batch is an array of shape (seq_len, batch_size) with one sequence per column, padded with
``PADDING``. Both directions run in the same vectorized operations, so hidden states have shape
(direction, batch_size, hidden_size).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

PADDING = 256

_VOCAB_SIZE = PADDING + 1
_UPDATE, _RESET, _CANDIDATE = range(3)
_CLOSED_GATE_LOGIT = -30.0
_MAX_GRADIENT_NORM = 1.0
# Decay rates of Adam's first and second moment estimates (beta1 and beta2).
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.99


@dataclass(frozen=True)
class ByteGru:
    """GRU weights: ``inputs`` per gate and token, ``recurrent`` per gate, ``readout`` per class."""

    inputs: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, hidden_size: int, n_classes: int, rng: np.random.Generator
    ) -> "ByteGru":
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.5 / hidden_size**0.5, shape).astype(np.float32)

        inputs = init_weights(3, 2 * _VOCAB_SIZE, hidden_size)
        # Bias the update gate toward zero so hidden states persist. On padding it stays closed.
        inputs[_UPDATE] -= 1
        inputs[_UPDATE, PADDING::_VOCAB_SIZE] = _CLOSED_GATE_LOGIT
        return cls(
            inputs,
            init_weights(3, 2, hidden_size, hidden_size),
            init_weights(2, n_classes, hidden_size),
            init_weights(n_classes, 1),
        )

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        return self.inputs, self.recurrent, self.readout, self.bias

    def probabilities(self, batch: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape (seq_len, n_classes, batch_size), zero on padding."""
        states = (state for *_, state in self._run(_bidirectional_indices(batch)))
        return self._classify(batch, states)

    def gradients(
        self, batch: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute gradients of the mean per-token cross-entropy by backpropagation through time."""
        input_ids = _bidirectional_indices(batch)
        activations = list(self._run(input_ids))
        states = np.array(
            [np.zeros_like(activations[0][-1]), *(state for *_, state in activations)]
        )
        token_mask = (batch != PADDING)[:, None]
        d_logits = self._classify(batch, states[1:])
        d_logits -= token_mask & (np.arange(len(self.bias))[:, None] == labels)
        d_logits /= max(int(token_mask.sum()), 1)
        d_directional_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_outputs = d_directional_logits.swapaxes(2, 3) @ self.readout

        d_gates = np.empty((len(batch), 3, *states.shape[1:]), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = 0
        for step in reversed(range(len(batch))):
            (update, reset, candidate), candidate_projection, _ = activations[step]
            d_state = d_state + d_outputs[step]
            d_gate = d_gates[step]
            d_gate[_CANDIDATE] = d_state * update * (1 - candidate**2)
            d_gate[_UPDATE] = (
                d_state * (candidate - states[step]) * 2 * update * (1 - update)
            )
            d_gate[_RESET] = (
                d_gate[_CANDIDATE] * candidate_projection * 2 * reset * (1 - reset)
            )
            d_projections = d_gate.copy()
            d_projections[_CANDIDATE] *= reset
            d_recurrent += states[step].swapaxes(1, 2) @ d_projections
            d_state = d_state * (1 - update) + (
                d_projections @ self.recurrent.swapaxes(2, 3)
            ).sum(0)

        d_readout = (d_directional_logits @ states[1:]).sum(axis=0)
        d_bias = d_logits.sum(axis=(0, 2))[:, None]
        return self._sum_by_symbol(input_ids, d_gates), d_recurrent, d_readout, d_bias

    def train(self, batches: Iterable[tuple[np.ndarray, np.ndarray, float]]) -> None:
        """Run one Adam step for each (batch, labels, learning rate) tuple."""
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in self.weights] for _ in range(2)
        )
        for step, (batch, labels, learning_rate) in enumerate(batches, 1):
            gradients = self.gradients(batch, labels)
            grad_norm = (
                sum(float(np.square(gradient).sum()) for gradient in gradients) ** 0.5
            )
            for weight, gradient, m, v in zip(
                self.weights, gradients, first_moments, second_moments
            ):
                gradient = gradient / max(grad_norm / _MAX_GRADIENT_NORM, 1)
                m += (1 - _MOMENTUM) * (gradient - m)
                v += (1 - _SQUARE_MOMENTUM) * (gradient**2 - v)
                denominator = np.sqrt(v / (1 - _SQUARE_MOMENTUM**step)) + 1e-8
                weight -= learning_rate * m / (1 - _MOMENTUM**step) / denominator

    def _run(
        self, input_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the gates, the candidate's recurrent projection and the hidden state per step."""
        state = np.zeros(
            (*input_ids.shape[1:], self.inputs.shape[-1]), self.inputs.dtype
        )
        for step_ids in input_ids:
            gates = self.inputs.take(step_ids, axis=1, mode="clip")
            projections = state @ self.recurrent
            sigmoid_gates = gates[:_CANDIDATE]
            candidate = gates[_CANDIDATE]
            # (1 + tanh(x)) / 2 equals sigmoid(2x) and is cheaper to compute.
            sigmoid_gates += projections[:_CANDIDATE]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += gates[_RESET] * projections[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            state = state + gates[_UPDATE] * (candidate - state)
            yield gates, projections[_CANDIDATE], state

    def _classify(self, batch: np.ndarray, states: Iterable[np.ndarray]) -> np.ndarray:
        directional_logits = np.array(
            [self.readout @ state.swapaxes(1, 2) for state in states]
        )
        logits = directional_logits[:, 0] + directional_logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits * (
            (batch != PADDING)[:, None] / exp_logits.sum(axis=1, keepdims=True)
        )

    def _sum_by_symbol(self, input_ids: np.ndarray, d_gates: np.ndarray) -> np.ndarray:
        _, n_embeddings, hidden_size = self.inputs.shape
        flat_indices = (
            input_ids[..., None] * hidden_size + np.arange(hidden_size)
        ).ravel()
        grads_by_gate = d_gates.swapaxes(0, 1)
        sums = [
            np.bincount(flat_indices, d_gate.ravel(), n_embeddings * hidden_size)
            for d_gate in grads_by_gate
        ]
        return np.array(sums, self.inputs.dtype).reshape(self.inputs.shape)


def _bidirectional_indices(batch: np.ndarray) -> np.ndarray:
    """Return row indices into ``inputs``, with shape (seq_len, direction, batch_size)."""
    input_ids = np.empty((len(batch), 2, batch.shape[1]), np.intp)
    input_ids[:, 0], input_ids[:, 1] = batch, batch[::-1] + _VOCAB_SIZE
    return input_ids
