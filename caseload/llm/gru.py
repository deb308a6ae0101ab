"""Forward and backward passes for a bidirectional GRU with attention pooling to a single logit.

Inputs have shape `(time, window, feature)`. Both directions are stacked and computed together, the
second over the reversed window. States have shape `(time, direction, unit, window)`, which keeps
each gate contiguous in memory.
"""

from collections.abc import Mapping

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise random weights. Matrix rows are ordered as update gate, reset gate, candidate."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": rng.normal(0, 0.1, 2 * hidden_size),
        "output": rng.normal(0, 0.1, 2 * hidden_size),
        "offset": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _stack_bidirectional(inputs: np.ndarray) -> np.ndarray:
    return np.stack([inputs, inputs[::-1]], axis=1).swapaxes(2, 3)


def _compute_hidden_states(
    weights: Weights, inputs: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Return the hidden states of both directions, with shape `(time, 2 * hidden_size, window)`."""
    hidden_size = weights["recurrent"].shape[2]
    state = np.zeros((2, hidden_size, inputs.shape[1]), inputs.dtype)
    states = np.empty((len(inputs), 2 * hidden_size, inputs.shape[1]), inputs.dtype)
    for t, x_t in enumerate(_stack_bidirectional(inputs)):
        input_proj = weights["input"] @ x_t + weights["bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(
            input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
        )
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, 2 * hidden_size :] + reset * hidden_proj[:, 2 * hidden_size :]
        )
        if tape is not None:
            tape.append(
                (
                    x_t,
                    state,
                    update,
                    reset,
                    candidate,
                    hidden_proj[:, 2 * hidden_size :],
                )
            )
        state = state + update * (candidate - state)
        states[t, :hidden_size], states[-1 - t, hidden_size:] = state
    return states


def _attention_pool(
    weights: Weights, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the attention weights, the per-timestep logits and their attention-weighted sum."""
    scores = weights["attention"] @ states
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = weights["output"] @ states
    return attention, step_logits, (attention * step_logits).sum(axis=0)


def forward(weights: Weights, inputs: np.ndarray) -> np.ndarray:
    """Return the logit for each window."""
    return (
        _attention_pool(weights, _compute_hidden_states(weights, inputs))[2]
        + weights["offset"]
    )


def compute_gradients(
    weights: Weights, inputs: np.ndarray, labels: np.ndarray, label_noise: float = 1e-12
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of the mean logistic loss with respect to the weights and the inputs.

    `label_noise` is the probability that a window is labelled 1 for reasons unrelated to its
    content, so the network is not forced to fit such labels.
    """
    tape: list[tuple[np.ndarray, ...]] = []
    states = _compute_hidden_states(weights, inputs, tape)
    attention, step_logits, pooled = _attention_pool(weights, states)
    probs = sigmoid(pooled + weights["offset"])
    soft_labels = labels * probs / (probs + label_noise * (1 - probs))
    grad_logits = ((probs - soft_labels) / len(labels)).astype(inputs.dtype)
    grad_step_logits = attention * grad_logits
    grad_scores = grad_step_logits * (step_logits - pooled)
    grads = {
        name: np.zeros_like(weights[name]) for name in ("input", "recurrent", "bias")
    }
    grads |= {
        "attention": np.einsum("tuw,tw->u", states, grad_scores),
        "output": np.einsum("tuw,tw->u", states, grad_step_logits),
        "offset": grad_logits.sum(keepdims=True),
    }
    grad_states = weights["output"][:, None] * grad_step_logits[:, None]
    grad_states += weights["attention"][:, None] * grad_scores[:, None]

    hidden_size = weights["recurrent"].shape[2]
    grad_state = np.zeros((2, hidden_size, len(labels)), inputs.dtype)
    grad_inputs = np.zeros_like(inputs)
    for t in reversed(range(len(inputs))):
        x_t, state, update, reset, candidate, candidate_hidden_proj = tape[t]
        grad_state[0] += grad_states[t, :hidden_size]
        grad_state[1] += grad_states[-1 - t, hidden_size:]
        grad_candidate = grad_state * update * (1 - candidate**2)
        grad_update = grad_state * (candidate - state) * update * (1 - update)
        grad_reset = grad_candidate * candidate_hidden_proj * reset * (1 - reset)
        grad_input_proj = np.concatenate(
            [grad_update, grad_reset, grad_candidate], axis=1
        )
        grad_hidden_proj = np.concatenate(
            [grad_update, grad_reset, grad_candidate * reset], axis=1
        )
        grads["input"] += grad_input_proj @ x_t.swapaxes(1, 2)
        grads["recurrent"] += grad_hidden_proj @ state.swapaxes(1, 2)
        grads["bias"] += grad_input_proj.sum(axis=2, keepdims=True)
        grad_x_t = grad_input_proj.swapaxes(1, 2) @ weights["input"]
        grad_inputs[t] += grad_x_t[0]
        grad_inputs[-1 - t] += grad_x_t[1]
        grad_state = (
            grad_state * (1 - update)
            + weights["recurrent"].swapaxes(1, 2) @ grad_hidden_proj
        )
    return grads, grad_inputs


class Adam:
    """Adam optimiser that updates weights in place, with a learning rate per weight array."""

    def __init__(self, weights: Weights, learning_rates: Mapping[str, float]):
        self.weights = weights
        self.rates = learning_rates
        self.steps = 0
        self.mean = {name: np.zeros_like(values) for name, values in weights.items()}
        self.square = {name: np.zeros_like(values) for name, values in weights.items()}

    def step(self, gradients: Weights, lr_scale: float) -> None:
        self.steps += 1
        bias_correction = (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            self.mean[name] += 0.1 * (gradient - self.mean[name])
            self.square[name] += 0.01 * (gradient**2 - self.square[name])
            step_size = lr_scale * bias_correction * self.rates[name]
            self.weights[name] -= (
                step_size * self.mean[name] / (np.sqrt(self.square[name]) + 1e-5)
            )
