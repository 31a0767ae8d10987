"""A bidirectional GRU with attention pooling, including backpropagation.

Arrays have shape (time step, feature, batch), so every operation is vectorized across sequences.
`mask` has shape (time step, batch) and is 0 for the padding after the end of a sequence.
"""

from dataclasses import dataclass, field

import numpy as np

Weights = dict[str, np.ndarray]

DIRECTIONS = {"ahead": slice(None), "back": slice(None, None, -1)}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize small random weights and zero biases. Gate rows are update, reset, candidate."""
    shapes = {
        "attention": (1, 2 * hidden_size),
        "output": (1, 2 * hidden_size),
        "output_bias": (1, 1),
    }
    for direction in DIRECTIONS:
        for param, columns in (
            ("input", input_size),
            ("state", hidden_size),
            ("bias", 1),
        ):
            shapes[f"{direction}_{param}"] = (3 * hidden_size, columns)
    return {
        name: rng.normal(0, 0 if "bias" in name else shape[1] ** -0.5, shape).astype(
            np.float32
        )
        for name, shape in shapes.items()
    }


class ForwardPass:
    """A forward pass that computes `logits` and, if `traced`, supports backpropagation."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        traced: bool = False,
    ) -> None:
        self.weights = weights
        self.inputs = inputs
        self.mask = mask
        self.trace = {direction: [] for direction in DIRECTIONS} if traced else None
        self.states = np.concatenate(
            [self._recur(direction) for direction in DIRECTIONS], axis=1
        )
        attention_scores = (weights["attention"] @ self.states)[:, 0] + (mask - 1) * 1e4
        exp_scores = np.exp(attention_scores - attention_scores.max(axis=0))
        self.attention = exp_scores / exp_scores.sum(axis=0)
        self.verdicts = (weights["output"] @ self.states)[:, 0]
        self.pooled = (self.attention * self.verdicts).sum(axis=0)
        self.logits = self.pooled + weights["output_bias"][0]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate `d_logits` and return the loss gradients for the weights and inputs."""
        d_step_logits = self.attention * d_logits
        d_attention_scores = d_step_logits * (self.verdicts - self.pooled)
        grads = {"output_bias": d_logits.sum().reshape(1, 1)}
        d_states = 0
        for name, d_scores in (
            ("output", d_step_logits),
            ("attention", d_attention_scores),
        ):
            grads[name] = np.einsum("ts,tfs->f", d_scores, self.states)[None]
            d_states = d_states + self.weights[name].T * d_scores[:, None]
        direction_grads = zip(DIRECTIONS, np.split(d_states, 2, axis=1))
        d_inputs = sum(
            self._unroll(direction, grad, grads) for direction, grad in direction_grads
        )
        return grads, d_inputs

    def _recur(self, direction: str) -> np.ndarray:
        order = DIRECTIONS[direction]
        w_input, w_state, bias = self._parts(direction)
        hidden_size = w_state.shape[1]
        state = np.zeros((hidden_size, self.mask.shape[1]), self.inputs.dtype)
        states = []
        for inputs, step_mask in zip(self.inputs[order], self.mask[order]):
            input_proj = w_input @ inputs + bias
            state_proj = w_state @ state
            gates = sigmoid(input_proj[:-hidden_size] + state_proj[:-hidden_size])
            update = gates[:hidden_size] * step_mask
            reset = gates[hidden_size:]
            candidate = np.tanh(
                input_proj[-hidden_size:] + reset * state_proj[-hidden_size:]
            )
            if self.trace:
                self.trace[direction].append(
                    (state, update, reset, candidate, state_proj[-hidden_size:])
                )
            state = state + update * (candidate - state)
            states.append(state)
        return np.stack(states[order])

    def _unroll(
        self, direction: str, d_states: np.ndarray, grads: Weights
    ) -> np.ndarray:
        """Backpropagate through time, adding this direction's weight gradients to `grads`."""
        order = DIRECTIONS[direction]
        w_input, w_state, _ = self._parts(direction)
        d_state, d_w_state, d_input_proj = 0, 0, []
        for activations, d_output in zip(
            self.trace[direction][::-1], d_states[order][::-1]
        ):
            prev_state, update, reset, candidate, state_proj = activations
            d_state = d_state + d_output
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - prev_state) * update * (1 - update)
            d_reset = d_candidate * state_proj * reset * (1 - reset)
            d_input_proj.append(np.concatenate([d_update, d_reset, d_candidate]))
            d_state_proj = np.concatenate([d_update, d_reset, d_candidate * reset])
            d_w_state = d_w_state + d_state_proj @ prev_state.T
            d_state = d_state * (1 - update) + w_state.T @ d_state_proj
        d_input_proj = np.stack(d_input_proj[::-1])[order]
        grads[f"{direction}_state"] = d_w_state
        grads[f"{direction}_input"] = (
            d_input_proj @ self.inputs.transpose(0, 2, 1)
        ).sum(axis=0)
        grads[f"{direction}_bias"] = d_input_proj.sum(axis=(0, 2))[:, None]
        return w_input.T @ d_input_proj

    def _parts(self, direction: str) -> list[np.ndarray]:
        return [
            self.weights[f"{direction}_{param}"] for param in ("input", "state", "bias")
        ]


@dataclass
class Adam:
    """The Adam optimizer (Kingma and Ba, 2015) with the standard decay rates."""

    rate: float
    steps: int = 0
    moments: dict[str, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def update(self, weights: Weights, gradients: Weights) -> None:
        self.steps += 1
        step_size = self.rate * (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            mean, mean_sq = self.moments.get(name, (0, 0))
            mean = 0.9 * mean + 0.1 * gradient
            mean_sq = 0.999 * mean_sq + 0.001 * gradient**2
            self.moments[name] = mean, mean_sq
            weights[name] -= step_size * mean / (np.sqrt(mean_sq) + 1e-8)
