"""Gradient-boosted trees for a small labelled table, scored on arrays inside tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH = 3
BINS = 32


@dataclass
class BoostedTrees:
    """Trees of one depth, each a row: the feature and bound of every split, top down, and the values of the leaves."""

    features: np.ndarray
    bounds: np.ndarray
    leaves: np.ndarray
    start: float

    def chances(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total = np.full(len(x), self.start)
        for features, bounds, leaves in zip(self.features, self.bounds, self.leaves):
            total += leaves[_leaf(x, features, bounds)]
        return 1 / (1 + np.exp(-total))


def _leaf(x: np.ndarray, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    at = np.zeros(len(x), np.int64)
    for _ in range(DEPTH):
        at = 2 * at + 1 + (x[np.arange(len(x)), features[at]] > bounds[at])
    return at - len(features)


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, rate: float = 0.3) -> BoostedTrees:
    """Fit trees one after another, each to what the log-loss of those before it leaves over."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in x.T]
    bins = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)], 1)  # bin b: at most cut b, above the one before
    start = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    total, splits, fitted = np.full(len(y), start), 2**DEPTH - 1, []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = y - chance, chance * (1 - chance)
        features, bounds, at = np.zeros(splits, np.int64), np.full(splits, np.inf), np.zeros(len(y), np.int64)
        for node in range(splits):
            rows, best = np.flatnonzero(at == node), 1e-6
            for f, cut in enumerate(cuts):
                left, weight = (np.cumsum(np.bincount(bins[rows, f], v[rows], BINS)) for v in (slope, bend))
                gain = left**2 / (weight + 1) + (left[-1] - left) ** 2 / (weight[-1] - weight + 1) - left[-1] ** 2 / (weight[-1] + 1)
                b = int(np.argmax(gain[: len(cut)])) if len(cut) else 0
                if len(cut) and gain[b] > best:
                    best, features[node], bounds[node] = gain[b], f, cut[b]
            at[rows] = 2 * node + 1 + (x[rows, features[node]] > bounds[node])
        at -= splits
        leaves = rate * np.bincount(at, slope, splits + 1) / (np.bincount(at, bend, splits + 1) + 1)
        total += leaves[at]
        fitted.append((features, bounds, leaves))
    return BoostedTrees(*(np.array(part) for part in zip(*fitted)), start)
