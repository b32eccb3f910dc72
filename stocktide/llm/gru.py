"""A bidirectional GRU (Cho et al., 2014) that classifies each byte of a window.

Gate arrays have shape (gate, direction, window, unit), with the gates ordered update, reset,
candidate. The second direction processes each window in reverse.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

PAD_ID = 256

_VOCAB_SIZE = PAD_ID + 1
_LEARNING_RATE = 0.03
_MAX_GRADIENT_NORM = 1.0


@dataclass(frozen=True)
class ByteGru:
    """Byte-level GRU weights. Input windows are rows of byte values, padded with `PAD_ID`."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> "ByteGru":
        """Initialize small random weights, biasing the update gates to keep the previous state."""
        inputs = rng.normal(0, 0.3, (3, 2, _VOCAB_SIZE, hidden_size))
        inputs[0] -= 0.5
        # Force the update gate to zero on padding so that the hidden state is left unchanged.
        inputs[0, :, PAD_ID] = -1e4
        weights = (
            inputs.reshape(3, 2 * _VOCAB_SIZE, hidden_size),
            rng.normal(0, 0.5 / np.sqrt(hidden_size), (3, 2, hidden_size, hidden_size)),
            rng.normal(0, 0.1, (2, num_classes, hidden_size)),
            np.zeros((num_classes, 1)),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def label_positions(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (position, class, window), zeroed at padded positions."""
        return self._probabilities(
            self._states(_build_input_indices(windows))
        ) * _non_padding_mask(windows)

    def fit(self, batches: Iterable[tuple[np.ndarray, np.ndarray]], steps: int) -> None:
        """Train with Adam for `steps` steps, using one (windows, labels) batch per step."""
        weights = list(vars(self).values())
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in weights] for _ in range(2)
        )
        for step, (windows, labels) in zip(range(1, steps + 1), batches):
            gradients = self.gradients(windows, labels)
            norm = np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
            lr = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
            lr *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for weight, gradient, m, v in zip(
                weights, gradients, first_moments, second_moments
            ):
                gradient = gradient / max(1, norm / _MAX_GRADIENT_NORM)
                m += 0.1 * (gradient - m)
                v += 0.01 * (np.square(gradient) - v)
                weight -= lr * m / (np.sqrt(v) + 1e-8)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the masked mean cross-entropy by backpropagation through time."""
        input_indices = _build_input_indices(windows)
        cache = []
        mask = _non_padding_mask(windows)
        states = self._states(input_indices, cache)
        d_logits = self._probabilities(states)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= mask / mask.sum()
        d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_output_states = d_direction_logits.swapaxes(2, 3) @ self.outputs

        d_inputs = np.empty((len(cache), 3, *states.shape[1:]), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = np.zeros_like(states[0])
        for t in reversed(range(len(cache))):
            (update, reset, candidate), candidate_proj = cache[t]
            prev_state, d_gates = states[t], d_inputs[t]
            d_state += d_output_states[t]
            d_gates[0] = d_state * (candidate - prev_state) * 2 * update * (1 - update)
            d_gates[2] = d_state * update * (1 - candidate * candidate)
            d_gates[1] = d_gates[2] * candidate_proj * 2 * reset * (1 - reset)
            d_hidden_proj = d_gates.copy()
            d_hidden_proj[2] *= reset
            d_recurrent += prev_state.swapaxes(1, 2) @ d_hidden_proj
            d_state = d_state * (1 - update) + (
                d_hidden_proj @ self.recurrent.swapaxes(2, 3)
            ).sum(axis=0)

        flat_indices = (
            np.arange(self.inputs.size)
            .reshape(self.inputs.shape)[:, input_indices]
            .swapaxes(0, 1)
        )
        d_input_weights = np.bincount(
            flat_indices.ravel(), d_inputs.ravel(), self.inputs.size
        )
        d_outputs = (d_direction_logits @ states[1:]).sum(axis=0)
        d_bias = d_logits.sum(axis=(0, 2))[:, None]
        return [
            d_input_weights.reshape(self.inputs.shape),
            d_recurrent,
            d_outputs,
            d_bias,
        ]

    def _states(
        self, input_indices: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Return the initial and per-step hidden states, saving activations to `cache` if given."""
        seq_len, _, batch_size = input_indices.shape
        states = np.zeros(
            (seq_len + 1, 2, batch_size, self.inputs.shape[-1]), self.inputs.dtype
        )
        for t, step_indices in enumerate(input_indices):
            prev_state, next_state = states[t], states[t + 1]
            gates = self.inputs.take(step_indices, axis=1)
            hidden_proj = prev_state @ self.recurrent
            sigmoid_gates, candidate = gates[:2], gates[2]
            # (1 + tanh x) / 2 equals sigmoid(2x) and is cheaper to compute.
            sigmoid_gates += hidden_proj[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += gates[1] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            np.subtract(candidate, prev_state, out=next_state)
            next_state *= gates[0]
            next_state += prev_state
            if cache is not None:
                cache.append((gates, hidden_proj[2]))
        return states

    def _probabilities(self, states: np.ndarray) -> np.ndarray:
        direction_logits = self.outputs @ states[1:].swapaxes(2, 3)
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _build_input_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into `inputs`, with shape (step, direction, window)."""
    forward = windows.T.astype(np.intp)
    return np.stack([forward, forward[::-1] + _VOCAB_SIZE], axis=1)


def _non_padding_mask(windows: np.ndarray) -> np.ndarray:
    return (windows.T != PAD_ID)[:, None]
