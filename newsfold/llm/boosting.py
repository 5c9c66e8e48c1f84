"""Gradient-boosted trees for two classes, fitted on a sample that one machine holds."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Trees of equal depth over binned features, fitted to the gradient of the logistic loss.

    Every tree sees a different quarter of the rows.
    """

    def __init__(self, trees: int = 80, depth: int = 4, rate: float = 0.3):
        self.trees, self.depth, self.rate = trees, depth, rate
        self.splits: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)], 1)
        everything, score = (x, y, binned), np.zeros(len(y))
        for tree in range(self.trees):
            part = slice(tree % 4, None, 4)
            x, y, binned = (a[part] for a in everything)
            p = 1 / (1 + np.exp(-score[part]))
            gradient, curve = y - p, p * (1 - p)
            feature, value = np.zeros(2**self.depth, int), np.full(2**self.depth, np.inf)
            node = np.ones(len(y), int)  # a node's children are at twice its place, and one more
            for level in range(self.depth):
                first, n = 2**level, 2**level
                best = np.full(n, 1e-6)
                for f, edge in enumerate(edges):
                    slot = (node - first) * BINS + binned[:, f]
                    g = np.bincount(slot, gradient, n * BINS).reshape(n, BINS).cumsum(1)
                    h = np.bincount(slot, curve, n * BINS).reshape(n, BINS).cumsum(1)
                    score_of = lambda a, b: a * a / (b + 1)
                    gain = score_of(g, h) + score_of(g[:, -1:] - g, h[:, -1:] - h) - score_of(g[:, -1:], h[:, -1:])
                    gain = gain[:, : len(edge)]
                    if not len(edge):
                        continue
                    cut = gain.argmax(1)
                    top = gain[np.arange(n), cut]
                    better = np.flatnonzero(top > best)
                    best[better] = top[better]
                    feature[first + better], value[first + better] = f, edge[cut[better]]
                node = 2 * node + (x[np.arange(len(y)), feature[node]] > value[node])
            leaf = node - 2**self.depth
            size = 2**self.depth
            step = self.rate * np.bincount(leaf, gradient, size) / (np.bincount(leaf, curve, size) + 1)
            self.splits.append((feature, value, step))
            score += self._steps(everything[0], *self.splits[-1])
        return self

    def _steps(self, x: np.ndarray, feature: np.ndarray, value: np.ndarray, step: np.ndarray) -> np.ndarray:
        node, each = np.ones(len(x), int), np.arange(len(x))
        for _ in range(self.depth):
            node = 2 * node + (x[each, feature[node]] > value[node])
        return step[node - 2**self.depth]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return sum((self._steps(x, *split) for split in self.splits), np.zeros(len(x)))
