"""A bidirectional GRU (Cho et al., 2014) that classifies every byte.

One direction processes a window of bytes forwards and the other backwards. Given a byte's three
input vectors i, and the three recurrent projections u of the hidden state h, each step computes:

    update = sigmoid(i0 + u0),  reset = sigmoid(i1 + u1),  candidate = tanh(i2 + reset * u2)
    h = candidate + update * (h - candidate)

The step cache stores the update gate as ``keep`` and u2 as ``recalled``.

A softmax over both directions' states gives the class probabilities at each position. Windows are
arrays of shape (position, window), padded with ``PADDING``, which leaves the state unchanged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from millrace.llm.descent import optimize_adam

PADDING = 256
_DIRECTIONS = (slice(None), slice(None, None, -1))


class _StepCache(NamedTuple):
    before: np.ndarray
    keep: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


@dataclass(frozen=True)
class Network:
    """Weights by direction: ``inputs`` by gate and byte, ``recurrent`` by gate, and ``outputs``."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, num_classes: int, hidden_size: int, rng: np.random.Generator
    ) -> "Network":
        """Initialise a network with small random weights.

        The update gate is saturated for padding, so it gets no gradient and padding stays a no-op.
        """
        inputs = rng.normal(0, 0.1, (2, 3, PADDING + 1, hidden_size))
        inputs[:, 0] += np.linspace(-1, 3, hidden_size)
        inputs[:, 0, PADDING] = 1000
        recurrent = rng.normal(0, hidden_size**-0.5, (2, 3, hidden_size, hidden_size))
        outputs = rng.normal(0, hidden_size**-0.5, (2, num_classes, hidden_size))
        return cls(
            *map(np.float32, (inputs, recurrent, outputs, np.zeros((num_classes, 1))))
        )

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (position, class, window), with 0 at padded positions."""
        return self._classify(
            windows, [self._read(windows, direction) for direction in (0, 1)]
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        caches = [list(self._read(windows, direction)) for direction in (0, 1)]
        is_byte = windows != PADDING
        grad_logits = self._classify(windows, caches)
        grad_logits[:, labels, np.arange(len(labels))] -= is_byte
        grad_logits /= is_byte.sum()
        grads = Network(*map(np.zeros_like, self.weights))
        grads.bias[:, 0] = grad_logits.sum(axis=(0, 2))
        for direction, order in enumerate(_DIRECTIONS):
            self._unroll(
                direction, caches[direction], windows[order], grad_logits[order], grads
            )
        return grads.weights

    def _read(self, windows: np.ndarray, direction: int) -> Iterator[_StepCache]:
        # Compute sigmoid(x) as (tanh(x / 2) + 1) / 2, because NumPy's tanh is faster.
        gate_scale = np.array([0.5, 0.5, 1], self.inputs.dtype)[:, None, None]
        inputs = self.inputs[direction] * gate_scale
        recurrent = self.recurrent[direction] * gate_scale
        state = np.zeros((windows.shape[1], inputs.shape[-1]), inputs.dtype)
        for input_ids in windows[_DIRECTIONS[direction]]:
            input_proj = inputs.take(input_ids, axis=1)
            recurrent_proj = state @ recurrent
            gates, candidate = input_proj[:2], input_proj[2]
            gates += recurrent_proj[:2]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += gates[1] * recurrent_proj[2]
            np.tanh(candidate, out=candidate)
            next_state = state - candidate
            next_state *= gates[0]
            next_state += candidate
            yield _StepCache(
                state, gates[0], gates[1], recurrent_proj[2], candidate, next_state
            )
            state = next_state

    def _classify(self, windows: np.ndarray, caches: list) -> np.ndarray:
        scores = np.tile(self.bias, (len(windows), 1, windows.shape[1]))
        for direction, order in enumerate(_DIRECTIONS):
            for step_scores, step in zip(scores[order], caches[direction]):
                step_scores += self.outputs[direction] @ step.after.T
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores *= (windows != PADDING)[:, None] / scores.sum(axis=1, keepdims=True)
        return scores

    def _unroll(
        self,
        direction: int,
        steps: list[_StepCache],
        input_ids: np.ndarray,
        grad_logits: np.ndarray,
        grads: "Network",
    ) -> None:
        """Backpropagate through one direction's steps, accumulating gradients into ``grads``."""
        grad_input = np.empty(
            (3, *input_ids.shape, self.inputs.shape[-1]), grad_logits.dtype
        )
        recurrent_transposed = self.recurrent[direction].swapaxes(1, 2).copy()
        grad_state = 0
        for position, step in reversed(list(enumerate(steps))):
            grads.outputs[direction] += grad_logits[position] @ step.after
            grad_state = grad_state + grad_logits[position].T @ self.outputs[direction]
            grad_candidate = grad_state * (1 - step.keep) * (1 - step.candidate**2)
            grad_update = (
                grad_state
                * (step.before - step.candidate)
                * step.keep
                * (1 - step.keep)
            )
            grad_reset = grad_candidate * step.recalled * step.reset * (1 - step.reset)
            grad_input[:, position] = grad_update, grad_reset, grad_candidate
            grad_recurrent_proj = np.stack(
                [grad_update, grad_reset, grad_candidate * step.reset]
            )
            grads.recurrent[direction] += step.before.T @ grad_recurrent_proj
            grad_state = grad_state * step.keep + (
                grad_recurrent_proj @ recurrent_transposed
            ).sum(axis=0)
        hidden_size = grad_input.shape[-1]
        flat_indices = (
            input_ids[..., None].astype(int) * hidden_size + np.arange(hidden_size)
        ).ravel()
        for grad_embedding, grad_gate in zip(grads.inputs[direction], grad_input):
            grad_embedding += np.bincount(
                flat_indices, grad_gate.ravel(), grad_embedding.size
            ).reshape(grad_embedding.shape)


def fit_network(
    windows: np.ndarray,
    labels: np.ndarray,
    *,
    hidden_size: int = 16,
    steps: int = 160,
    batch_size: int = 64,
    learning_rate: float = 0.03,
    seed: int = 0,
) -> Network:
    """Train a network to predict a window's label, a zero-based class index, at every byte."""
    rng = np.random.default_rng(seed)
    network = Network.untrained(labels.max() + 1, hidden_size, rng)

    def compute_gradients() -> list[np.ndarray]:
        batch_indices = rng.integers(len(labels), size=batch_size)
        return network.gradients(windows[:, batch_indices], labels[batch_indices])

    optimize_adam(network.weights, compute_gradients, steps, learning_rate)
    return network
