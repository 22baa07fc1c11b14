"""A bidirectional gated recurrent unit (GRU) network (Cho et al., 2014) that classifies every byte in a window.

Windows are processed in batches, so each time step is a few matrix operations. Gates and candidates use softsign,
x / (1 + |x|), which NumPy computes about ten times faster than sigmoid or tanh.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tracklift.llm.training import Adam, Parameters

# Right-pads short windows. This byte never occurs in valid UTF-8.
PADDING = 0xFF

# Time axis slices for the forward and backward directions, and weight indices for the gates and the candidate.
DIRECTIONS = (slice(None), slice(None, None, -1))
RESET, UPDATE, CANDIDATE = range(3)


class StepActivations(NamedTuple):
    """Activations of one time step. The last two axes of each array are (window, unit)."""

    previous: np.ndarray
    carried: np.ndarray
    gates: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def init_parameters(
    num_classes: int, units: int, rng: np.random.Generator
) -> Parameters:
    parameters = {
        "input": rng.normal(0, 0.3, (len(DIRECTIONS), 3, 256, units)),
        "recurrent": rng.normal(
            0, 0.5 / np.sqrt(units), (len(DIRECTIONS), 3, units, units)
        ),
        "output": rng.normal(0, 0.3, (len(DIRECTIONS), num_classes, units)),
        "bias": np.zeros((num_classes, 1)),
    }
    # Vary the update gate bias so that units start with a mix of long- and short-term memory.
    parameters["input"][:, UPDATE] += np.linspace(-4, 1, units)
    return {name: value.astype(np.float32) for name, value in parameters.items()}


def predict_position_probabilities(
    parameters: Parameters, windows: np.ndarray
) -> np.ndarray:
    """Return probabilities of shape (time, class, window) for bytes of shape (time, window), with zeros at padding."""
    return _probabilities(
        parameters,
        windows,
        [
            _forward_steps(parameters, direction, windows)
            for direction in range(len(DIRECTIONS))
        ],
    )


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    num_classes: int,
    units: int,
    steps: int,
    batch_size: int,
    seed: int,
) -> Parameters:
    """Train a network to predict a window's label at each of its bytes. Each column of ``windows`` is one window."""
    rng = np.random.default_rng(seed)
    parameters = init_parameters(num_classes, units, rng)
    optimizer = Adam(parameters, rate=0.08, steps=steps)
    for _ in range(steps):
        batch = rng.integers(len(labels), size=batch_size)
        optimizer.step(compute_gradients(parameters, windows[:, batch], labels[batch]))
    return parameters


def compute_gradients(
    parameters: Parameters, windows: np.ndarray, labels: np.ndarray
) -> Parameters:
    """Compute gradients of the mean cross-entropy over non-padding bytes, using backpropagation through time."""
    histories = [
        list(_forward_steps(parameters, direction, windows))
        for direction in range(len(DIRECTIONS))
    ]
    is_text = windows != PADDING
    grad_logits = _probabilities(parameters, windows, histories)
    grad_logits[:, labels, np.arange(len(labels))] -= is_text
    grad_logits /= int(is_text.sum())

    gradients = {name: np.zeros_like(value) for name, value in parameters.items()}
    gradients["bias"][:, 0] = grad_logits.sum(axis=(0, 2))
    for direction, (order, history) in enumerate(zip(DIRECTIONS, histories)):
        activations = StepActivations(*map(np.stack, zip(*history)))
        gradients["output"][direction] = (grad_logits[order] @ activations.state).sum(
            axis=0
        )
        grad_output = (
            grad_logits[order].swapaxes(1, 2) @ parameters["output"][direction]
        )
        grad_input, grad_recurrent = _backprop_through_time(
            activations, grad_output, parameters["recurrent"][direction]
        )
        gradients["recurrent"][direction] = (
            activations.previous.swapaxes(1, 2)[:, None] @ grad_recurrent
        ).sum(axis=0)
        gradients["input"][direction] = _sum_by_byte(windows[order], grad_input)
    return gradients


def _forward_steps(
    parameters: Parameters, direction: int, windows: np.ndarray
) -> Iterator[StepActivations]:
    input_weights = parameters["input"][direction]
    recurrent_weights = parameters["recurrent"][direction]
    prev_state = np.zeros(
        (windows.shape[1], recurrent_weights.shape[-1]), recurrent_weights.dtype
    )
    for step_bytes in windows[DIRECTIONS[direction]]:
        input_proj = input_weights.take(step_bytes, axis=1)
        recurrent_proj = prev_state @ recurrent_weights
        gates = input_proj[:CANDIDATE]
        candidate = input_proj[CANDIDATE]
        gates += recurrent_proj[:CANDIDATE]
        _softsign_in_place(gates)
        gates *= 0.5
        gates += 0.5
        candidate += gates[RESET] * recurrent_proj[CANDIDATE]
        _softsign_in_place(candidate)
        state = candidate - prev_state
        state *= gates[UPDATE]
        state += prev_state
        yield StepActivations(
            prev_state, recurrent_proj[CANDIDATE], gates, candidate, state
        )
        prev_state = state


def _softsign_in_place(values: np.ndarray) -> None:
    scale = np.abs(values)
    scale += 1
    values /= scale


def _probabilities(
    parameters: Parameters, windows: np.ndarray, histories: list
) -> np.ndarray:
    logits = np.tile(parameters["bias"], (len(windows), 1, windows.shape[1]))
    for order, output_weights, history in zip(
        DIRECTIONS, parameters["output"], histories
    ):
        for step_logits, step in zip(logits[order], history):
            step_logits += output_weights @ step.state.T
    logits -= logits.max(axis=1, keepdims=True)
    probabilities = np.exp(logits, out=logits)
    probabilities *= (windows != PADDING)[:, None] / probabilities.sum(
        axis=1, keepdims=True
    )
    return probabilities


def _backprop_through_time(
    activations: StepActivations, grad_output: np.ndarray, recurrent_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients with respect to the input and recurrent projections at every time step."""
    reset = activations.gates[:, RESET]
    update = activations.gates[:, UPDATE]
    gate_derivatives = 0.5 * (1 - np.abs(2 * activations.gates - 1)) ** 2
    d_candidate = update * (1 - np.abs(activations.candidate)) ** 2
    d_reset = d_candidate * activations.carried * gate_derivatives[:, RESET]
    d_update = (activations.candidate - activations.previous) * gate_derivatives[
        :, UPDATE
    ]
    grad_input = np.stack([d_reset, d_update, d_candidate], axis=1)
    grad_recurrent = np.stack([d_reset, d_update, d_candidate * reset], axis=1)

    transposed_weights = recurrent_weights.swapaxes(1, 2).copy()
    grad_next = 0
    for t in reversed(range(len(grad_output))):
        grad_state = grad_output[t] + grad_next
        grad_input[t] *= grad_state
        grad_recurrent[t] *= grad_state
        grad_next = grad_state * (1 - update[t]) + (
            grad_recurrent[t] @ transposed_weights
        ).sum(axis=0)
    return grad_input, grad_recurrent


def _sum_by_byte(windows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum ``values`` by input byte, reducing shape (time, component, window, unit) to (component, byte value, unit)."""
    units = values.shape[-1]
    flat_indices = (
        windows.astype(np.intp)[:, :, None] * units + np.arange(units)
    ).ravel()
    sums = [
        np.bincount(flat_indices, component.ravel(), 256 * units)
        for component in values.swapaxes(0, 1)
    ]
    return np.reshape(sums, (-1, 256, units))
