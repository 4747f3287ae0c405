"""A linear-chain conditional random field in numpy."""

from __future__ import annotations

import numpy as np


class LinearChainCRF:
    """Scores label sequences by token features and label pairs.

    Tokens come as rows of feature numbers, sequences padded to one length.
    Feature 0 is padding and has no weight.
    """

    def __init__(self, features: int, labels: int):
        self.emit = np.zeros((features, labels))
        self.move = np.zeros((labels, labels))
        self.start = np.zeros(labels)     # for decoding only, as is a move of minus infinity

    def emissions(self, features: np.ndarray) -> np.ndarray:
        return sum(self.emit[features[..., i]] for i in range(features.shape[-1]))

    def train(self, features: np.ndarray, labels: np.ndarray, real: np.ndarray,
              steps: int = 150, rate: float = 0.1, shrink: float = 1e-3) -> None:
        """Raise the likelihood of ``labels`` by Adam steps over all sequences.

        ``features`` is (sequence, token, feature), ``labels`` and ``real``
        (sequence, token); ``real`` is false at padding, where label 0 stands.
        """
        count = self.emit.shape[1]
        truth = np.eye(count)[labels] * real[..., None]
        pairs = np.zeros_like(self.move)
        np.add.at(pairs, (labels[:, :-1][real[:, 1:]], labels[:, 1:][real[:, 1:]]), 1)
        state = [np.zeros_like(w) for w in (self.emit, self.emit, self.move, self.move)]
        for step in range(1, steps + 1):
            marginal, expected = self._expectations(self.emissions(features), real)
            gradient = np.zeros_like(self.emit)
            error = np.repeat((truth - marginal * real[..., None])[..., None, :],
                              features.shape[-1], axis=-2)
            np.add.at(gradient, features, error)
            gradient[0] = 0
            for weights, slope, i in ((self.emit, gradient, 0), (self.move, pairs - expected, 2)):
                slope = slope / len(features) - shrink * weights
                state[i] = 0.9 * state[i] + 0.1 * slope
                state[i + 1] = 0.99 * state[i + 1] + 0.01 * slope ** 2
                weights += (rate * state[i] / (1 - 0.9 ** step)
                            / (np.sqrt(state[i + 1] / (1 - 0.99 ** step)) + 1e-8))

    def _expectations(self, emit: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label marginals per token and expected label pairs (forward-backward)."""
        n, length, count = emit.shape
        emit = np.exp(emit - emit.max(axis=-1, keepdims=True))
        move = np.exp(self.move)
        ahead, back = np.empty_like(emit), np.ones_like(emit)
        ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(axis=-1, keepdims=True)
        for t in range(1, length):
            ahead[:, t] = (ahead[:, t - 1] @ move) * emit[:, t]
            ahead[:, t] /= ahead[:, t].sum(axis=-1, keepdims=True)
        pairs = np.zeros((count, count))
        for t in range(length - 1, 0, -1):
            carried = (emit[:, t] * back[:, t]) @ move.T
            carried /= carried.sum(axis=-1, keepdims=True)
            back[:, t - 1] = np.where(real[:, t, None], carried, 1)
            joint = ahead[:, t - 1, :, None] * move * (emit[:, t] * back[:, t])[:, None, :]
            joint /= joint.sum(axis=(1, 2), keepdims=True)
            pairs += joint[real[:, t]].sum(axis=0)
        marginal = ahead * back
        return marginal / marginal.sum(axis=-1, keepdims=True), pairs

    def decode(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        """The best label sequence of each (Viterbi over its whole length).

        Sequences may have any lengths but 0. They advance side by side, the
        longest first, so that those still running are always the first ones.
        """
        lengths = np.array([len(s) for s in sequences])
        ends = np.cumsum(lengths)
        rank = np.argsort(np.argsort(-lengths, kind="stable"))
        running = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        begin = np.append(0, np.cumsum(running))
        # Tokens are laid out by their place in the sequence, then by rank.
        place = begin[np.arange(ends[-1]) - np.repeat(ends - lengths, lengths)]
        place += np.repeat(rank, lengths)
        tokens = np.concatenate(sequences)
        tokens[place] = tokens.copy()
        emit = self.emissions(tokens)
        came = np.zeros(emit.shape, np.uint8)
        best = emit[:len(lengths)] + self.start
        for n, low, high in zip(running[1:], begin[1:-1], begin[2:], strict=True):
            paths = best[:n, :, None] + self.move
            came[low:high] = paths.argmax(axis=1)
            best[:n] = paths.max(axis=1) + emit[low:high]
        labels = np.empty(len(emit), np.int64)
        last, rows = best.argmax(axis=1), np.arange(len(lengths))
        for n, low, high in zip(running[::-1], begin[-2::-1], begin[:0:-1], strict=True):
            labels[low:high] = last[:n]
            last[:n] = came[low:high][rows[:n], last[:n]]
        return np.split(labels[place], ends[:-1])
