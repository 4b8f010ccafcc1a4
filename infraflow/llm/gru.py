"""A gated recurrent layer in numpy, with its gradient, and the Adam optimiser."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def gru_forward(gates: np.ndarray, state: np.ndarray, recur: np.ndarray, fresh: np.ndarray | None = None,
                tape: list | None = None) -> np.ndarray:
    """States after each step, for ``gates`` (steps, rows, 3 * units) made from the inputs.

    ``fresh`` (steps, rows) is 0 where a row starts anew before the step, else 1.
    ``tape`` collects what ``gru_backward`` needs.
    """
    units = state.shape[1]
    out = np.empty((len(gates), *state.shape), np.float32)
    for t, g in enumerate(gates):
        if fresh is not None:
            state = state * fresh[t][:, None]
        past = state @ recur
        zr = sigmoid(g[:, :2 * units] + past[:, :2 * units])
        new = np.tanh(g[:, 2 * units:] + zr[:, units:] * past[:, 2 * units:])
        if tape is not None:
            tape.append((state, zr, new, past[:, 2 * units:]))
        state = new + zr[:, :units] * (state - new)
        out[t] = state
    return out


def gru_backward(d_out: np.ndarray, recur: np.ndarray, tape: list,
                 fresh: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gates and of the recurrent weights."""
    units = d_out.shape[2]
    d_gates = np.empty((*d_out.shape[:2], 3 * units), np.float32)
    d_recur = np.zeros_like(recur)
    carry = np.zeros_like(d_out[0])
    for t in range(len(tape) - 1, -1, -1):
        state, zr, new, past = tape[t]
        z, r = zr[:, :units], zr[:, units:]
        d = d_out[t] + carry
        d_new = d * (1 - z) * (1 - new * new)
        own = d_gates[t]
        own[:, :units] = d * (state - new) * z * (1 - z)
        own[:, units:2 * units] = d_new * past * r * (1 - r)
        own[:, 2 * units:] = d_new
        d_past = own.copy()
        d_past[:, 2 * units:] *= r
        d_recur += state.T @ d_past
        carry = d * z + d_past @ recur.T
        if fresh is not None:
            carry *= fresh[t][:, None]
    return d_gates, d_recur


class Adam:
    """Adam over a dictionary of arrays, changed in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.step_count = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.step_count += 1
        scale = self.rate * np.sqrt(1 - 0.999**self.step_count) / (1 - 0.9**self.step_count)
        for k, g in gradients.items():
            g = np.clip(g, -5, 5)
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            self.weights[k] -= scale * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)
