"""A small bidirectional gated recurrent network over bytes, trained in numpy.

The network reads a window of bytes in both directions and gives probabilities of
the labels at every position.  Gates and states use piecewise linear functions
instead of the logistic function and the hyperbolic tangent, which cost several
times as much.
"""

from __future__ import annotations

import numpy as np


def limit(x: np.ndarray, low: float) -> None:
    """Cuts values off at ``low`` and 1, in place."""
    np.maximum(x, low, out=x)
    np.minimum(x, 1, out=x)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


class ByteTagger:
    """Parameters are float32 arrays in ``p``; each direction has its own ``x``, ``h`` and ``b``."""

    def __init__(self, labels: int, size: int = 8, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.size = size
        shapes = {"x0": (256, 3 * size), "h0": (size, 3 * size), "x1": (256, 3 * size), "h1": (size, 3 * size)}
        self.p = {name: rng.normal(0, 0.3, shape).astype(np.float32) for name, shape in shapes.items()}
        self.p |= {"out": rng.normal(0, 0.3, (2 * size, labels)).astype(np.float32), "bias": np.zeros(labels, np.float32)}

    def read(self, windows: np.ndarray, way: int, trace: list | None = None) -> np.ndarray:
        """States after each byte, by position; ``windows`` is (positions, windows)."""
        given = [np.ascontiguousarray(part) for part in np.split(self.p[f"x{way}"], 3, axis=1)]
        past = [np.ascontiguousarray(part) for part in np.split(self.p[f"h{way}"], 3, axis=1)]
        for i in (0, 1):  # the slope and the middle of a gate
            given[i] = given[i] * 0.25 + 0.5
            past[i] *= 0.25
        states = np.empty((*windows.shape, self.size), self.p["out"].dtype)
        h = np.zeros((windows.shape[1], self.size), states.dtype)
        for t in range(len(windows))[:: 1 - 2 * way]:
            keep, reset, before = (h @ weights for weights in past)
            keep += given[0].take(windows[t], axis=0)
            reset += given[1].take(windows[t], axis=0)
            limit(keep, 0)
            limit(reset, 0)
            new = reset * before
            new += given[2].take(windows[t], axis=0)
            limit(new, -1)
            if trace is not None:
                trace.append((t, h, before, keep, reset, new))
            h = np.subtract(h, new, out=states[t])
            h *= keep
            h += new
        return states

    def label_totals(self, windows: np.ndarray) -> np.ndarray:
        """For each window, the label probabilities summed over its positions, without those of zero bytes."""
        labels, (length, count) = len(self.p["bias"]), windows.shape
        states = [self.read(windows, way).reshape(-1, self.size) for way in (0, 1)]
        scores = self.p["out"][: self.size].T @ states[0].T
        scores += self.p["out"][self.size :].T @ states[1].T
        scores += self.p["bias"][:, None]
        scores -= scores.max(0)
        np.exp(scores, out=scores)
        scores *= (windows.reshape(-1) != 0) / scores.sum(0)
        return scores.reshape(labels, length, count).sum(1).T

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over all positions, and its gradient by backpropagation through time."""
        n, traces = self.size, ([], [])
        states = np.concatenate([self.read(windows, way, traces[way]) for way in (0, 1)], axis=-1)
        guess = softmax(states @ self.p["out"] + self.p["bias"])
        picked = guess[:, np.arange(len(labels)), labels]
        error = guess
        error[:, np.arange(len(labels)), labels] -= 1
        error /= windows.size
        grads = {"out": np.einsum("tbi,tbk->ik", states, error), "bias": error.sum((0, 1))}
        back = error @ self.p["out"].T
        for way in (0, 1):
            recurrent, own = self.p[f"h{way}"], back[:, :, way * n : (way + 1) * n]
            by_byte, by_state = np.zeros((256, 3 * n), np.float32), np.zeros((n, 3 * n), np.float32)
            later = np.zeros((windows.shape[1], n), np.float32)
            for t, h, past, keep, reset, new in reversed(traces[way]):
                d = later + own[t]
                d_new = d * (1 - keep) * (np.abs(new) < 1)
                d_keep = d * (h - new) * 0.25 * ((keep > 0) & (keep < 1))
                d_reset = d_new * past * 0.25 * ((reset > 0) & (reset < 1))
                d_past = np.concatenate((d_keep, d_reset, d_new * reset), axis=1)
                np.add.at(by_byte, windows[t], np.concatenate((d_keep, d_reset, d_new), axis=1))
                by_state += h.T @ d_past
                later = d * keep + d_past @ recurrent.T
            grads |= {f"x{way}": by_byte, f"h{way}": by_state}
        return float(-np.log(picked + 1e-9).mean()), grads

    def train(
        self, windows: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int, batch: int = 256, rate: float = 0.02, seed: int = 0
    ) -> float:
        """Fits the parameters with Adam on random batches; returns the last loss.

        ``windows`` (windows, positions) holds those of each text in a row, ``counts`` and
        ``labels`` belong to the texts.  A batch draws texts, and a window anywhere in
        each, so that a long text counts as much as a short one.
        """
        rng, loss = np.random.default_rng(seed), 0.0
        first_window = np.cumsum(counts) - counts
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            drawn = rng.integers(len(counts), size=batch)
            places = first_window[drawn] + rng.integers(counts[drawn])
            loss, grads = self.gradients(np.ascontiguousarray(windows[places].T), labels[drawn])
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in grads.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.p[k] -= pace * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
        return loss
