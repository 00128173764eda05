"""A bidirectional LSTM in numpy that labels each vector of a sequence as 1 or 0."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class SequenceLabeller:
    """Two LSTMs read a padded batch (sequences, steps, features) from either end; a logistic output reads both."""

    def __init__(self, features: int, hidden: int = 16, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {f"{n}{d}": (draw.normal(size=s) / np.sqrt(s[0])).astype(np.float32) for d in "fb" for n, s in (("x", (features, 4 * hidden)), ("h", (hidden, 4 * hidden)))}
        self.weights |= {f"c{d}": np.repeat(np.float32([0, 1, 0, 0]), hidden) for d in "fb"}
        self.weights |= {"o": (draw.normal(size=2 * hidden) / 4).astype(np.float32), "p": np.zeros(1, np.float32)}

    def _read(self, x: np.ndarray, mask: np.ndarray, d: str, keep: list | None = None, state: list | None = None) -> np.ndarray:
        """Hidden states at each step; padding leaves the state as it is. ``state`` is where the reading starts, and then where it ended."""
        n, steps, _ = x.shape
        k, w = self.hidden, self.weights
        given = x.reshape(n * steps, -1) @ w["x" + d] + w["c" + d]
        given, h, c = given.reshape(n, steps, -1), np.zeros((n, k), np.float32), np.zeros((n, k), np.float32)
        if state:
            h, c = state
        out = np.zeros((n, steps, k), np.float32)
        for t in range(steps) if d == "f" else reversed(range(steps)):
            gates = given[:, t] + h @ w["h" + d]
            on = _sigmoid(gates[:, : 3 * k])
            i, f, o, g = on[:, :k], on[:, k : 2 * k], on[:, 2 * k :], np.tanh(gates[:, 3 * k :])
            m = mask[:, t, None]
            new = f * c + i * g
            if keep is not None:
                keep.append((t, i, f, o, g, c, h, np.tanh(new), m))
            c, h = np.where(m, new, c), np.where(m, o * np.tanh(new), h)
            out[:, t] = h
        if state is not None:
            state[:] = h, c
        return out

    def predict(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._read(x, mask, "f"), self._read(x, mask, "b")], axis=2)
        return _sigmoid(both @ self.weights["o"] + self.weights["p"])

    def predict_long(self, vectors: Callable[[int, int], np.ndarray], steps: int, width: int) -> np.ndarray:
        """``predict`` for one sequence too long to hold: ``vectors`` makes those from one step to another, ``width`` at a time."""
        score = np.full(steps, self.weights["p"][0], np.float32)
        starts = range(0, steps, width)
        for d, part, order in (("f", slice(0, self.hidden), starts), ("b", slice(self.hidden, None), reversed(starts))):
            state: list[np.ndarray] = []
            for start in order:
                x = vectors(start, min(start + width, steps))[None]
                score[start : start + width] += self._read(x, np.ones(x.shape[:2], bool), d, state=state)[0] @ self.weights["o"][part]
        return _sigmoid(score)

    def _gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        n, steps, features = x.shape
        k, w, kept = self.hidden, self.weights, {"f": [], "b": []}
        both = np.concatenate([self._read(x, mask, d, kept[d]) for d in "fb"], axis=2)
        error = (_sigmoid(both @ w["o"] + w["p"]) - y) * mask / mask.sum()
        grads = {"o": np.einsum("nt,ntk->k", error, both), "p": error.sum(keepdims=True)[0]}
        for d, part in (("f", slice(0, k)), ("b", slice(k, 2 * k))):
            above = error[:, :, None] * w["o"][part]
            dh, dc, all_gates = np.zeros((n, k), np.float32), np.zeros((n, k), np.float32), np.zeros((n, steps, 4 * k), np.float32)
            grads["h" + d] = np.zeros_like(w["h" + d])
            for t, i, f, o, g, c, h, tanh, m in reversed(kept[d]):
                dh = dh + above[:, t]
                inner = dc + dh * o * (1 - tanh**2)
                gates = np.concatenate([inner * g * i * (1 - i), inner * c * f * (1 - f), dh * tanh * o * (1 - o), inner * i * (1 - g**2)], axis=1) * m
                all_gates[:, t] = gates
                grads["h" + d] += h.T @ gates
                dc, dh = np.where(m, inner * f, dc), np.where(m, gates @ w["h" + d].T, dh)
            flat = all_gates.reshape(n * steps, -1)
            grads["x" + d], grads["c" + d] = x.reshape(n * steps, features).T @ flat, flat.sum(axis=0)
        return grads

    def fit(self, batches: list[tuple[np.ndarray, np.ndarray, np.ndarray]], epochs: int, rate: float = 0.01) -> SequenceLabeller:
        """Adam steps over ``batches`` of (x, mask, labels)."""
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for epoch in range(epochs):
            for x, mask, y in batches:
                step += 1
                now = rate * (1 - epoch / epochs)
                for k, g in self._gradients(x, mask, y).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g**2
                    self.weights[k] = (self.weights[k] - now * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
        return self
