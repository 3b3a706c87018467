"""A bidirectional GRU that classifies every byte of a window.

The cell follows Cho et al. (2014). Both directions are computed together along the first axis of
every array. The batch is the last axis, so that each gate is contiguous in memory.
"""

from dataclasses import dataclass

import numpy as np

# Padding token for positions past the end of a text. It leaves the hidden state unchanged.
PAD = 256
_GATE_SATURATION = 50.0


@dataclass(frozen=True)
class ByteGru:
    """Byte-level GRU weights. Gate weights are ordered update, reset, candidate."""

    embedding: np.ndarray
    inputs: np.ndarray
    gate_bias: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(
        cls, num_labels: int, hidden_size: int, rng: np.random.Generator
    ) -> "ByteGru":
        def sample_normal(*shape: int) -> np.ndarray:
            return rng.normal(0, hidden_size**-0.5, shape).astype(np.float32)

        return cls(
            embedding=sample_normal(PAD + 1, hidden_size),
            inputs=sample_normal(2, 3 * hidden_size, hidden_size),
            gate_bias=np.zeros((2, 3 * hidden_size, 1), np.float32),
            recurrent=sample_normal(2, 3 * hidden_size, hidden_size),
            outputs=sample_normal(2, num_labels, hidden_size),
            output_bias=np.zeros((num_labels, 1), np.float32),
        )

    @property
    def weights(self) -> list[np.ndarray]:
        return list(vars(self).values())

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Map tokens shaped (position, window) to probabilities shaped (position, label, window)."""
        return self._probabilities(self._states(_stack_bidirectional(windows)))

    def _states(self, tokens: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Return the initial hidden state and the state after each step. If ``tape`` is given,
        record the activations needed for backpropagation in it."""
        hidden_size = self.recurrent.shape[2]
        # Two extra input features add the bias and close the update gate on padding.
        is_padding = np.arange(PAD + 1) == PAD
        padding_bias = np.zeros_like(self.gate_bias)
        padding_bias[:, :hidden_size] = -_GATE_SATURATION
        embedding_table = np.column_stack(
            [self.embedding, np.ones_like(is_padding), is_padding]
        )
        input_weights = np.concatenate(
            [self.inputs, self.gate_bias, padding_bias], axis=2
        )

        states = np.zeros(
            (len(tokens) + 1, 2, hidden_size, tokens.shape[2]), embedding_table.dtype
        )
        with np.errstate(over="ignore"):
            for step, (state, next_state) in enumerate(
                zip(states[:-1], states[1:], strict=True)
            ):
                input_proj = (
                    input_weights @ embedding_table.take(tokens[step], axis=0).mT
                )
                hidden_proj = self.recurrent @ state
                gates, candidate = (
                    input_proj[:, : 2 * hidden_size],
                    input_proj[:, 2 * hidden_size :],
                )
                gates += hidden_proj[:, : 2 * hidden_size]
                _scaled_sigmoid_inplace(gates, 1)
                update, reset = gates[:, :hidden_size], gates[:, hidden_size:]
                candidate += reset * hidden_proj[:, 2 * hidden_size :]
                _scaled_sigmoid_inplace(candidate, 2)
                candidate -= 1
                np.add(state, update * (candidate - state), out=next_state)
                if tape is not None:
                    tape.append(
                        (update, reset, candidate, hidden_proj[:, 2 * hidden_size :])
                    )
        return states

    def _probabilities(self, states: np.ndarray) -> np.ndarray:
        logits = self.outputs[0] @ states[1:, 0]
        logits += self.outputs[1] @ states[:0:-1, 1]
        logits += self.output_bias
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=1, keepdims=True)
        return logits

    def loss_and_gradient(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, "ByteGru"]:
        """Compute the mean cross-entropy over non-padding positions, and its gradient by
        backpropagation through time. Every position uses its window's label as the target.
        """
        tokens, tape = _stack_bidirectional(windows), []
        states = self._states(tokens, tape)
        errors = self._probabilities(states)
        valid_mask = windows != PAD
        loss_weights = (valid_mask / max(1, valid_mask.sum())).astype(errors.dtype)
        window_indices = np.arange(len(labels))
        loss = -(loss_weights * np.log(errors[:, labels, window_indices] + 1e-30)).sum()
        errors[:, labels, window_indices] -= 1
        errors *= loss_weights[:, None]

        d_logits = _stack_bidirectional(errors)
        d_states = self.outputs.mT @ d_logits
        d_input_proj = np.empty(
            (len(tape), *self.gate_bias.shape[:2], len(labels)), errors.dtype
        )
        d_hidden_proj = np.empty_like(d_input_proj)
        d_carry = 0
        for step in reversed(range(len(tape))):
            update, reset, candidate, hidden_proj = tape[step]
            d_state = d_states[step] + d_carry
            d_candidate = d_state * update * (1 - candidate * candidate)
            d_update = d_state * (candidate - states[step]) * update * (1 - update)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            np.concatenate(
                [d_update, d_reset, d_candidate], axis=1, out=d_input_proj[step]
            )
            np.concatenate(
                [d_update, d_reset, d_candidate * reset],
                axis=1,
                out=d_hidden_proj[step],
            )
            d_carry = d_state * (1 - update) + self.recurrent.mT @ d_hidden_proj[step]

        d_features = (d_input_proj.mT @ self.inputs).reshape(tokens.size, -1)
        d_embedding = [
            np.bincount(tokens.ravel(), column, PAD + 1) for column in d_features.T
        ]
        return float(loss), ByteGru(
            embedding=np.column_stack(d_embedding).astype(errors.dtype),
            inputs=(d_input_proj @ self.embedding[tokens]).sum(axis=0),
            gate_bias=d_input_proj.sum(axis=(0, 3))[..., None],
            recurrent=(d_hidden_proj @ states[:-1].mT).sum(axis=0),
            outputs=(d_logits @ states[1:].mT).sum(axis=0),
            output_bias=errors.sum(axis=(0, 2))[:, None],
        )


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def _scaled_sigmoid_inplace(values: np.ndarray, scale: int) -> None:
    """Compute ``scale * sigmoid(scale * x)`` in place. Scale 2 gives a fast ``tanh(x) + 1``."""
    values *= -scale
    np.exp(values, out=values)
    values += 1
    np.divide(scale, values, out=values)


def fit(
    windows: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    steps: int,
    seed: int,
    batch_size: int = 48,
    learning_rate: float = 0.03,
) -> ByteGru:
    """Train on (position, window) tokens with Adam, gradient clipping and learning rate decay."""
    rng = np.random.default_rng(seed)
    network = ByteGru.random(labels.max() + 1, hidden_size, rng)
    moments = [
        (np.zeros_like(weight), np.zeros_like(weight)) for weight in network.weights
    ]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(labels), size=batch_size)
        gradients = network.loss_and_gradient(
            windows[:, batch_indices], labels[batch_indices]
        )[1].weights
        clip_divisor = max(
            1.0, sum(float((gradient**2).sum()) for gradient in gradients) ** 0.5
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, gradient, (first_moment, second_moment) in zip(
            network.weights, gradients, moments, strict=True
        ):
            first_moment += 0.1 * (gradient / clip_divisor - first_moment)
            second_moment += 0.01 * ((gradient / clip_divisor) ** 2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
