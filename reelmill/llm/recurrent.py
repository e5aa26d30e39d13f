"""A byte-level bidirectional GRU, trained with backpropagation through time.

Sequences are the columns of a (time, batch) array of bytes, padded with `PAD`. The two directions are
stacked on a leading axis, as are the three gates: reset, update and candidate.
"""

from collections.abc import Iterable

import numpy as np

PAD = 256

# Saturate the update gate on padding so that the hidden state passes through unchanged.
PAD_UPDATE_GATE_BIAS = 60.0

Weights = dict[str, np.ndarray]


def init_weights(
    hidden_size: int, num_classes: int, rng: np.random.Generator
) -> Weights:
    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    weights = {
        "inputs": sample_normal(0.1, 2, 3, PAD + 1, hidden_size),
        "recurrent": sample_normal(hidden_size**-0.5, 2, 3, hidden_size, hidden_size),
        "output": sample_normal(hidden_size**-0.5, 2, num_classes, hidden_size),
        "bias": np.zeros((num_classes, 1), np.float32),
    }
    weights["inputs"][:, 1] += 1
    weights["inputs"][:, 1, PAD] = PAD_UPDATE_GATE_BIAS
    return weights


def _gru_step(
    w_input: np.ndarray, w_recurrent: np.ndarray, symbols: np.ndarray, state: np.ndarray
):
    """Return one direction's next state, gate activations and recurrent projection for the candidate."""
    gates = w_input.take(symbols, axis=1)
    hidden_proj = state @ w_recurrent
    sigmoid_gates, candidate = gates[:2], gates[2]
    sigmoid_gates += hidden_proj[:2]
    # Compute the sigmoid via tanh to avoid overflow.
    sigmoid_gates *= 0.5
    np.tanh(sigmoid_gates, out=sigmoid_gates)
    sigmoid_gates *= 0.5
    sigmoid_gates += 0.5
    candidate += sigmoid_gates[0] * hidden_proj[2]
    np.tanh(candidate, out=candidate)
    next_state = state - candidate
    next_state *= sigmoid_gates[1]
    next_state += candidate
    return next_state, gates, hidden_proj[2]


def _timesteps(direction: int, length: int) -> range:
    return range(length)[:: -1 if direction else 1]


def predict_position_probabilities(
    weights: Weights, symbols: np.ndarray, tape: list | None = None, margin: int = 0
) -> np.ndarray:
    """Return (time, class, batch) probabilities, appending each step's activations to `tape` if given.

    The first and last `margin` symbols only warm up the hidden state and get no predictions.
    """
    length, batch_size = symbols.shape
    logits = np.tile(weights["bias"], (length - 2 * margin, 1, batch_size))
    for direction in (0, 1):
        w_input, w_recurrent, w_output = (
            weights[name][direction] for name in ("inputs", "recurrent", "output")
        )
        state = np.zeros((batch_size, w_recurrent.shape[-1]), w_recurrent.dtype)
        for step, time in enumerate(_timesteps(direction, length)[: length - margin]):
            next_state, gates, candidate_proj = _gru_step(
                w_input, w_recurrent, symbols[time], state
            )
            if step >= margin:
                logits[time - margin] += w_output @ next_state.T
            if tape is not None:
                tape.append((state, gates, candidate_proj, next_state))
            state = next_state
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def compute_loss_and_gradients(
    weights: Weights, symbols: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean cross-entropy loss and its gradients, for per-sequence or per-position `labels`."""
    tape: list = []
    # Holds the probabilities until it is converted in place to the gradient of the logits.
    d_logits = predict_position_probabilities(weights, symbols, tape)
    mask, (time_idx, batch_idx) = symbols != PAD, np.indices(symbols.shape)
    loss = -np.log(d_logits[time_idx, labels, batch_idx][mask] + 1e-12).mean()
    d_logits[time_idx, labels, batch_idx] -= 1
    d_logits *= mask[:, None] / mask.sum()
    gradients = {name: np.zeros_like(values) for name, values in weights.items()}
    gradients["bias"] += d_logits.sum(axis=(0, 2))[:, None]
    for direction in (1, 0):
        w_recurrent_t = weights["recurrent"][direction].transpose(0, 2, 1)
        d_inputs = np.empty(
            (3, *symbols.shape, w_recurrent_t.shape[-1]), w_recurrent_t.dtype
        )
        d_state = 0
        for time in reversed(_timesteps(direction, len(symbols))):
            state, (reset, update, candidate), candidate_proj, next_state = tape.pop()
            gradients["output"][direction] += d_logits[time] @ next_state
            d_state = d_state + d_logits[time].T @ weights["output"][direction]
            d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
            d_update = d_state * (state - candidate) * update * (1 - update)
            d_gates = np.stack(
                [
                    d_candidate * candidate_proj * reset * (1 - reset),
                    d_update,
                    d_candidate,
                ]
            )
            d_inputs[:, time] = d_gates
            d_gates[2] *= reset
            gradients["recurrent"][direction] += state.T @ d_gates
            d_state = d_state * update + (d_gates @ w_recurrent_t).sum(axis=0)
        gradients["inputs"][direction] = _sum_gradients_by_symbol(d_inputs, symbols)
    return float(loss), gradients


def _sum_gradients_by_symbol(d_inputs: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Sum the input gradients per symbol. `PAD` gets zero, so padding keeps passing the state through."""
    hidden_size = d_inputs.shape[-1]
    flat_indices = (
        symbols[..., None].astype(np.intp) * hidden_size + np.arange(hidden_size)
    ).ravel()
    sums = [
        np.bincount(flat_indices, d_gate.ravel(), (PAD + 1) * hidden_size)
        for d_gate in d_inputs
    ]
    sums = np.reshape(sums, (3, PAD + 1, hidden_size))
    sums[:, PAD] = 0
    return sums


def train(
    weights: Weights,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    steps: int,
    rate: float,
) -> Weights:
    """Train in place using Adam (Kingma and Ba, 2015), gradient clipping and linear learning rate decay to zero."""
    first_moments, second_moments = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    for step, (symbols, labels) in zip(range(1, steps + 1), batches):
        _, gradients = compute_loss_and_gradients(weights, symbols, labels)
        norm = max(
            1.0,
            sum(float(np.square(values).sum()) for values in gradients.values()) ** 0.5,
        )
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, gradient in gradients.items():
            first_moments[name] += 0.1 * (gradient / norm - first_moments[name])
            second_moments[name] += 0.01 * (
                np.square(gradient / norm) - second_moments[name]
            )
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights
