"""Gradient-boosted trees for two classes, with isotonic calibration, in numpy.

Made for a bounded sample of rows with few numeric features; the fitted model
is small and scores any number of rows at once.
"""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Trees of equal depth over features cut into quantile bins."""

    def __init__(self, rounds: int = 80, depth: int = 3, rate: float = 0.15, bins: int = 48, penalty: float = 3.0):
        self.rounds, self.depth, self.rate, self.bins, self.penalty = rounds, depth, rate, bins, penalty
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        quantiles = np.linspace(0, 1, self.bins + 1)[1:-1]
        cuts = [np.unique(np.quantile(column, quantiles)) for column in x.T]
        binned = np.column_stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T, strict=True)])
        mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(mean / (1 - mean)))
        margin = np.full(len(y), self.start)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-margin))
            margin += self._grow(binned, cuts, y - p, p * (1 - p))
        return self

    def _grow(self, binned: np.ndarray, cuts: list[np.ndarray], slope: np.ndarray, bend: np.ndarray) -> np.ndarray:
        """Adds one tree; returns what it adds to each row."""
        node = np.zeros(len(slope), dtype=np.int64)
        features, limits = np.zeros(2**self.depth - 1, dtype=np.int64), np.full(2**self.depth - 1, np.inf)
        for level in range(self.depth):
            nodes, first = 2**level, 2**level - 1
            best = np.zeros(nodes)
            split = np.full(nodes, self.bins + 1)
            for f, column in enumerate(binned.T):
                key = node * self.bins + column
                size = nodes * self.bins
                g = np.bincount(key, slope, size).reshape(nodes, -1).cumsum(axis=1)
                h = np.bincount(key, bend, size).reshape(nodes, -1).cumsum(axis=1)
                total_g, total_h = g[:, -1:], h[:, -1:]
                gain = (
                    g**2 / (h + self.penalty)
                    + (total_g - g) ** 2 / (total_h - h + self.penalty)
                    - total_g**2 / (total_h + self.penalty)
                )[:, : len(cuts[f])]
                if gain.shape[1]:
                    at = gain.argmax(axis=1)
                    top = gain[np.arange(nodes), at]
                    better = top > best + 1e-9
                    best[better], split[better] = top[better], at[better]
                    features[first : first + nodes][better] = f
                    limits[first : first + nodes][better] = cuts[f][at[better]]
            node = 2 * node + (binned[np.arange(len(node)), features[first + node]] > split[node])
        leaves = 2**self.depth
        values = np.bincount(node, slope, leaves) / (np.bincount(node, bend, leaves) + self.penalty) * self.rate
        self.trees.append((features, limits, values))
        return values[node]

    def margin(self, x: np.ndarray) -> np.ndarray:
        out, rows = np.full(len(x), self.start), np.arange(len(x))
        for features, limits, values in self.trees:
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, features[node]] > limits[node])
            out += values[node - len(features)]
        return out


class Isotonic:
    """A non-decreasing map from margins to the share of positive rows, by pooling adjacent violators."""

    def fit(self, margin: np.ndarray, y: np.ndarray) -> Isotonic:
        blocks: list[list[float]] = []  # rows, positive rows, sum of margins
        for m, label in sorted(zip(margin.tolist(), y.tolist(), strict=True)):
            blocks.append([1.0, label, m])
            while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
                last = blocks.pop()
                blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
        self.at = np.array([total / n for n, _, total in blocks])
        self.share = np.array([(positive + 0.02) / (n + 0.1) for n, positive, _ in blocks])
        self.share = np.maximum.accumulate(self.share)
        return self

    def map(self, margin: np.ndarray) -> np.ndarray:
        return np.interp(margin, self.at, self.share)
