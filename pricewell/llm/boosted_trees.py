"""A small gradient-boosted tree classifier for two classes, on numpy arrays."""

from __future__ import annotations

import numpy as np

_BINS = 32


class BoostedTrees:
    """Complete trees of a fixed depth, fitted to the log loss on binned features."""

    def __init__(self, trees: int = 40, depth: int = 4, rate: float = 0.3, smoothing: float = 1.0):
        self.trees, self.depth, self.rate, self.smoothing = trees, depth, rate, smoothing
        self.splits: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, _BINS)[1:-1])) for c in x.T]
        binned = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T, strict=True)], axis=1)
        score = np.zeros(len(y))
        for _ in range(self.trees):
            chance = 1 / (1 + np.exp(-score))
            slope, curve = y - chance, np.maximum(chance * (1 - chance), 1e-6)
            inner = (1 << self.depth) - 1
            feature, border = np.zeros(inner, np.int64), np.full(inner, np.inf)
            node = np.zeros(len(y), np.int64)
            for level in range(self.depth):
                first, width = (1 << level) - 1, 1 << level
                self._split(binned, cuts, slope, curve, node - first, width, feature[first:], border[first:])
                node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > border[node])
            leaf = node - inner
            total, weight = (np.bincount(leaf, v, 1 << self.depth) for v in (slope, curve))
            values = self.rate * total / (weight + self.smoothing)
            self.splits.append((feature, border, values))
            score += values[leaf]
        return self

    def _split(self, binned, cuts, slope, curve, node, width, feature, border) -> None:
        """Choose the split with the greatest gain for each of `width` nodes."""
        best = np.full(width, 1e-9)
        for f, cut in enumerate(cuts):
            at = node * _BINS + binned[:, f]
            g, h = (np.bincount(at, v, width * _BINS).reshape(width, _BINS).cumsum(axis=1) for v in (slope, curve))
            whole_g, whole_h = g[:, -1:], h[:, -1:]
            gain = g**2 / (h + self.smoothing) + (whole_g - g) ** 2 / (whole_h - h + self.smoothing)
            gain = (gain - whole_g**2 / (whole_h + self.smoothing))[:, : len(cut)]
            if not len(cut):
                continue
            top = gain.argmax(axis=1)
            better = gain[np.arange(width), top] > best
            best[better] = gain[np.arange(width), top][better]
            feature[:width][better], border[:width][better] = f, cut[top[better]]

    def chance(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        score, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, border, values in self.splits:
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > border[node])
            score += values[node - (1 << self.depth) + 1]
        return 1 / (1 + np.exp(-score))
