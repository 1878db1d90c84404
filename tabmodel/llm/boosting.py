"""Gradient-boosted trees of two levels for small whole-number features."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Each tree is a root split, a split on either side of it, and four leaf values."""

    trees: list[tuple] = field(default_factory=list)
    threshold: float = 0.5

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row of features."""
        x = np.clip(x, 0, BINS - 1)
        return 1 / (1 + np.exp(-sum((_leaves(x, *t) for t in self.trees), np.zeros(len(x)))))


def _leaves(x, root, sides, values) -> np.ndarray:
    right = x[:, root[0]] > root[1]
    low, high = (x[:, f] > cut for f, cut in sides)
    return np.where(right, np.where(high, values[3], values[2]), np.where(low, values[1], values[0]))


def _best_split(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> tuple[int, int]:
    """Feature and highest bin of the left side with the largest drop in loss."""
    best = (0.0, 0, BINS)
    for f in range(x.shape[1]):
        g = np.cumsum(np.bincount(x[:, f], gradient, BINS))
        h = np.cumsum(np.bincount(x[:, f], weight, BINS))
        gain = g ** 2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
        best = max(best, (float(gain.max()), f, int(gain.argmax())))
    return best[1:]


def fit_trees(x: np.ndarray, y: np.ndarray, rounds: int = 40, rate: float = 0.3, precision: float = 0.99) -> BoostedTrees:
    """Boost on three quarters of the rows; on the rest, set the threshold.

    The threshold is the lowest score from which on at least ``precision`` of
    the held-back rows are positive.
    """
    x = np.clip(x, 0, BINS - 1)
    held = np.arange(len(y)) % 4 == 3
    model, own, target = BoostedTrees(), x[~held], y[~held].astype(float)
    margin = np.zeros(len(own))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-margin))
        g, h = target - p, p * (1 - p)
        root = _best_split(own, g, h)
        right = own[:, root[0]] > root[1]
        sides = [_best_split(own[side], g[side], h[side]) if side.any() else (0, BINS) for side in (~right, right)]
        leaf = _leaves(own, root, sides, (0, 1, 2, 3)).astype(int)
        values = rate * np.bincount(leaf, g, 4) / (np.bincount(leaf, h, 4) + 1)
        model.trees.append((root, sides, tuple(values)))
        margin += values[leaf]
    scores = model.scores(x[held])
    order = np.argsort(-scores)
    right_so_far = np.cumsum(y[held][order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(right_so_far >= precision)
    model.threshold = max(0.5, float(scores[order][good[-1]])) if len(good) else 1.0
    return model
