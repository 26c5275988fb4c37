"""Small linear learners for models fitted on a bounded sample."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def _with_bias(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


def _ridge(width: int, strength: float) -> np.ndarray:
    """Quadratic penalty on all weights, next to none on the bias."""
    penalty = np.full(width, strength)
    penalty[-1] = 1e-6
    return penalty


def fit_squared_hinge(x: np.ndarray, y: np.ndarray, sample_weight: np.ndarray, penalty: float = 1.0,
                      steps: int = 30) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps; bias last.

    ``y`` is -1 or 1.
    """
    x = _with_bias(x)
    ridge = _ridge(x.shape[1], penalty)
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        inside = y * (x @ w) < 1
        xs, weights = x[inside], sample_weight[inside]
        new = np.linalg.solve((xs * weights[:, None]).T @ xs + np.diag(ridge), xs.T @ (weights * y[inside]))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new if not w.any() else 0.5 * (w + new)
    return w


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 50) -> np.ndarray:
    """Logistic regression by damped Newton steps; ``y`` is 0 or 1; bias last."""
    x = _with_bias(x)
    ridge = _ridge(x.shape[1], penalty)
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        curve = np.maximum(p * (1 - p), 1e-6)
        step = np.linalg.solve((x * curve[:, None]).T @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
        w = w + step / max(1.0, np.abs(step).max() / 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


class BoostedTrees:
    """Histogram gradient-boosted trees for a yes-or-no label.

    All trees are complete and of one depth, so they are kept as flat arrays: node i has
    its children at 2i + 1 and 2i + 2.  Prediction walks all rows down level by level with
    numpy.  A node that gains nothing sends every row to the left.
    """

    def __init__(self, features: np.ndarray, limits: np.ndarray, leaves: np.ndarray, start: float):
        self.features, self.limits, self.leaves, self.start = features, limits, leaves, start

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
            bins: int = 64, smoothing: float = 1.0) -> BoostedTrees:
        rows, width = x.shape
        edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins)[1:-1])) for f in range(width)]
        binned = np.stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)])
        inner, start = 2 ** depth - 1, float(np.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3)))
        features = np.zeros((trees, inner), np.int64)
        limits = np.full((trees, inner), np.inf)
        leaves = np.zeros((trees, inner + 1))
        total = np.full(rows, start)
        for tree in range(trees):
            p = sigmoid(total)
            slope, curve = y - p, p * (1 - p)
            node = np.zeros(rows, np.int64)
            for level in range(depth):
                first, number = 2 ** level - 1, 2 ** level
                best = np.full(number, 1e-6)
                for f in range(width):
                    at = (node - first) * bins + binned[f]
                    g = np.bincount(at, slope, number * bins).reshape(number, bins).cumsum(axis=1)
                    h = np.bincount(at, curve, number * bins).reshape(number, bins).cumsum(axis=1)
                    rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                    gain = (g ** 2 / (h + smoothing) + rest_g ** 2 / (rest_h + smoothing)
                            - g[:, -1:] ** 2 / (h[:, -1:] + smoothing))[:, :len(edges[f])]
                    if not gain.size:
                        continue
                    cut = gain.argmax(axis=1)
                    top = gain[np.arange(number), cut]
                    better = np.flatnonzero(top > best)
                    best[better] = top[better]
                    features[tree, first + better] = f
                    limits[tree, first + better] = edges[f][cut[better]]
                node = 2 * node + 1 + (x[np.arange(rows), features[tree, node]] > limits[tree, node])
            leaf = node - inner
            leaves[tree] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + smoothing)
            total += leaves[tree, leaf]
        return cls(features, limits, leaves, start)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for every row."""
        rows, total = np.arange(len(x)), np.full(len(x), self.start)
        inner = self.features.shape[1]
        for features, limits, leaves in zip(self.features, self.limits, self.leaves):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, features[node]] > limits[node])
            total += leaves[node - inner]
        return sigmoid(total)
