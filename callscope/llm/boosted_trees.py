"""Gradient-boosted decision trees for yes-or-no questions, on binned features."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Trees of ``depth`` levels, each fitted to what the ones before it leave of the logistic loss."""

    def __init__(self, rows: np.ndarray, truth: np.ndarray, trees: int = 80, depth: int = 5, rate: float = 0.25, ridge: float = 1.0, least: float = 2.0):
        self.depth, self.rate = depth, rate
        self.edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
        binned = self._bin(rows)
        flat = binned + np.arange(rows.shape[1]) * BINS
        self.start = float(np.log((truth.mean() + 1e-6) / (1 - truth.mean() + 1e-6)))
        score, self.trees = np.full(len(rows), self.start), []
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-score))
            slope, curve = chance - truth, np.maximum(chance * (1 - chance), 1e-9)
            node, feature, cut = np.zeros(len(rows), np.int64), np.zeros(2**depth, np.int64), np.full(2**depth, BINS, np.int64)
            for level in range(depth):
                for at in range(2**level):
                    here = np.flatnonzero(node == at)
                    if len(here) < 2:
                        continue
                    cells = flat[here].ravel()
                    g, h = (np.bincount(cells, np.repeat(v[here], rows.shape[1]), rows.shape[1] * BINS).reshape(-1, BINS).cumsum(axis=1) for v in (slope, curve))
                    all_g, all_h = g[:, -1:], h[:, -1:]
                    gain = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
                    gain[(h < least) | (all_h - h < least)] = 0
                    best = int(gain.argmax())
                    if gain.flat[best] > 1e-6:
                        feature[2**level + at - 1], cut[2**level + at - 1] = divmod(best, BINS)
                node = self._step(binned, node, feature, cut, level)
            leaf = -np.bincount(node, slope, 2**depth) / (np.bincount(node, curve, 2**depth) + ridge) * rate
            self.trees.append((feature, cut, leaf))
            score += leaf[node]

    def _bin(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, column) for edges, column in zip(self.edges, rows.T)], axis=1)

    @staticmethod
    def _step(binned: np.ndarray, node: np.ndarray, feature: np.ndarray, cut: np.ndarray, level: int) -> np.ndarray:
        at = 2**level + node - 1
        return 2 * node + (binned[np.arange(len(node)), feature[at]] > cut[at])

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The log-odds of yes for each row."""
        binned, score = self._bin(rows), np.full(len(rows), self.start)
        for feature, cut, leaf in self.trees:
            node = np.zeros(len(rows), np.int64)
            for level in range(self.depth):
                node = self._step(binned, node, feature, cut, level)
            score += leaf[node]
        return score
