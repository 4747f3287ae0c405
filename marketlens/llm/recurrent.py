"""Gated recurrent networks in numpy, with their gradients.

Arrays put features first and the batch last, so that each gate of a step is
one contiguous block.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def gru_weights(draw: np.random.Generator, hidden: int) -> np.ndarray:
    """Recurrent weights of the update, reset and candidate parts, on top of each other."""
    return (draw.standard_normal((3 * hidden, hidden)) / np.sqrt(hidden)).astype(np.float32)


def _gates(x: np.ndarray, u: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Update and reset gates in one array, and the candidate state."""
    n = len(h)
    gates = x[:2 * n] + u[:2 * n] @ h
    gates *= 0.5
    np.tanh(gates, out=gates)
    gates += 1
    gates *= 0.5
    candidate = x[2 * n:] + u[2 * n:] @ (gates[n:] * h)
    np.tanh(candidate, out=candidate)
    return gates, candidate


def run_gru(inputs, u: np.ndarray, steps: int, batch: int, reverse: bool = False) -> np.ndarray:
    """All states, (step, hidden, batch). ``inputs(t)`` gives what step t adds to the gates."""
    hidden = u.shape[1]
    states = np.empty((steps, hidden, batch), np.float32)
    h = np.zeros((hidden, batch), np.float32)
    for t in range(steps)[::-1 if reverse else 1]:
        gates, candidate = _gates(inputs(t), u, h)
        candidate -= h
        candidate *= gates[:hidden]
        h = np.add(h, candidate, out=states[t])
    return states


def gru_gradient(inputs, u: np.ndarray, states: np.ndarray, wanted: np.ndarray,
                 reverse: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagation through time.

    ``wanted`` is the loss gradient of each state. Gives the gradients of the
    inputs, (step, 3 * hidden, batch), and of ``u``.
    """
    steps, n, batch = states.shape
    slopes = np.empty((steps, 3 * n, batch), np.float32)
    du = np.zeros_like(u)
    carried = np.zeros((n, batch), np.float32)
    zero = np.zeros((n, batch), np.float32)
    step = -1 if reverse else 1
    for t in range(steps)[::-step]:
        before = states[t - step] if 0 <= t - step < steps else zero
        gates, candidate = _gates(inputs(t), u, before)
        update, reset = gates[:n], gates[n:]
        d = carried + wanted[t]
        dc = d * update * (1 - candidate ** 2)
        through = u[2 * n:].T @ dc
        slopes[t, :n] = d * (candidate - before) * update * (1 - update)
        slopes[t, n:2 * n] = through * before * reset * (1 - reset)
        slopes[t, 2 * n:] = dc
        carried = d * (1 - update) + through * reset + u[:2 * n].T @ slopes[t, :2 * n]
        du[:2 * n] += slopes[t, :2 * n] @ before.T
        du[2 * n:] += dc @ (reset * before).T
    return slopes, du


class Adam:
    """Gradient descent with a step size per weight."""

    def __init__(self, weights: Weights, rate: float):
        self.weights, self.rate, self.step = weights, rate, 0
        self.mean = {k: np.zeros_like(w) for k, w in weights.items()}
        self.square = {k: np.zeros_like(w) for k, w in weights.items()}

    def descend(self, gradients: Weights) -> None:
        self.step += 1
        for k, g in gradients.items():
            g = np.clip(g, -1, 1)
            self.mean[k] = 0.9 * self.mean[k] + 0.1 * g
            self.square[k] = 0.99 * self.square[k] + 0.01 * g * g
            self.weights[k] -= (self.rate * self.mean[k] / (1 - 0.9 ** self.step) / (
                np.sqrt(self.square[k] / (1 - 0.99 ** self.step)) + 1e-7)).astype(np.float32)
