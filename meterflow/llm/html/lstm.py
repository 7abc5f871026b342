"""One direction of an LSTM over many sequences at once, laid end to end without padding."""

from collections.abc import Sequence

import numpy as np

from meterflow.llm.arrays import offsets_of


def time_steps(lengths: np.ndarray, backward: bool) -> list[np.ndarray]:
    """The rows read at each step. Longer sequences come first, so each step drops a tail."""
    order = np.argsort(-lengths, kind="stable")
    starts = offsets_of(lengths)[order]
    lengths = lengths[order]
    firsts, stride = (starts + lengths - 1, -1) if backward else (starts, 1)
    n_running = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    return [firsts[:count] + stride * step for step, count in enumerate(n_running)]


def run(
    weights: np.ndarray,
    inputs: np.ndarray,
    steps: Sequence[np.ndarray],
    tape: list | None = None,
) -> np.ndarray:
    """The hidden state at each row. A ``tape`` receives what :func:`differentiate` needs.

    ``weights`` maps an input and the previous state to the input, forget and output gates and the
    candidate cell. Inputs include a constant, so there is no separate bias.
    """
    width = weights.shape[1] // 4
    states = np.zeros((len(inputs), width), weights.dtype)
    state = cell = np.zeros((len(steps[0]) if steps else 0, width), weights.dtype)
    for rows in steps:
        seen = np.hstack([inputs[rows], state[: len(rows)]])
        old_cell = cell[: len(rows)]
        squashed = np.tanh(seen @ weights)
        admit, retain, reveal, candidate = _gates(squashed)
        cell = retain * old_cell + admit * candidate
        shown = np.tanh(cell)
        states[rows] = state = reveal * shown
        if tape is not None:
            tape.append((rows, seen, old_cell, squashed, shown))
    return states


def differentiate(
    weights: np.ndarray, tape: list, state_slopes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate through time. Returns the slopes of the weights and of the inputs."""
    width = weights.shape[1] // 4
    weight_slopes = np.zeros_like(weights)
    input_slopes = np.zeros((len(state_slopes), len(weights) - width), weights.dtype)
    from_state, from_cell = np.zeros((2, len(tape[0][0]), width), weights.dtype)
    for rows, seen, old_cell, squashed, shown in reversed(tape):
        admit, retain, reveal, candidate = _gates(squashed)
        state = state_slopes[rows] + from_state[: len(rows)]
        cell = state * reveal * (1 - shown * shown) + from_cell[: len(rows)]
        logistic = np.hstack([cell * candidate, cell * old_cell, state * shown]) / 2
        gates = np.hstack([logistic, cell * admit]) * (1 - squashed * squashed)
        weight_slopes += seen.T @ gates
        seen_slopes = gates @ weights.T
        input_slopes[rows] = seen_slopes[:, :-width]
        from_state[: len(rows)], from_cell[: len(rows)] = (
            seen_slopes[:, -width:],
            cell * retain,
        )
    return weight_slopes, input_slopes


def _gates(squashed: np.ndarray) -> tuple[np.ndarray, ...]:
    """A logistic function is a shifted tanh, so one tanh serves the gates and the candidate."""
    width = squashed.shape[1] // 4
    gates = (1 + squashed[:, : 3 * width]) / 2
    return (
        gates[:, :width],
        gates[:, width:-width],
        gates[:, -width:],
        squashed[:, -width:],
    )
