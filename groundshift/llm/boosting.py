"""Histogram gradient-boosted trees for a yes/no label, kept as flat arrays.

Features are cut into at most 64 bins by quantile. Every tree of depth ``d`` is complete, so node ``i`` has the
children ``2i + 1`` and ``2i + 2`` and a batch of rows walks all trees with ``d`` array steps each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """``feature`` and ``cut`` have a row per tree and a column per inner node; ``leaf`` a column per leaf."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    base: float
    depth: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += leaf[node - (2**self.depth - 1)]
        return 1 / (1 + np.exp(-np.clip(total, -40, 40)))


def fit(
    x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, l2: float = 1.0
) -> Trees:
    """Boost ``trees`` trees on the log loss. Without rows, or with one label only, the score is constant."""
    inner = 2**depth - 1
    mean = (y.sum() + 0.5) / (len(y) + 1)
    model = Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), float(np.log(mean / (1 - mean))), depth)
    if not len(y) or y.min() == y.max():
        return model
    n, width = x.shape
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(cuts[f], x[:, f], "left") for f in range(width)], 1)
    flat = binned + np.arange(width) * bins
    total = np.full(n, model.base)
    features, thresholds, leaves = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        grad, hess = y - p, p * (1 - p)
        feature, cut, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (width * bins) + flat).ravel()
            size = count * width * bins
            g = np.bincount(at, np.repeat(grad, width), size).reshape(count, width, bins).cumsum(2)
            h = np.bincount(at, np.repeat(hess, width), size).reshape(count, width, bins).cumsum(2)
            g_all, h_all = g[:, :1, -1:], h[:, :1, -1:]
            gain = g**2 / (h + l2) + (g_all - g) ** 2 / (h_all - h + l2) - g_all**2 / (h_all + l2)
            gain[(h < 1) | (h_all - h < 1)] = 0
            for f in range(width):
                gain[:, f, len(cuts[f]) :] = 0
            best = gain.reshape(count, -1).argmax(1)
            for k in range(count):
                f, b = divmod(int(best[k]), bins)
                if gain[k, f, b] > 1e-6:
                    feature[first + k], cut[first + k] = f, cuts[f][b]
            node = 2 * node + 1 + (x[np.arange(n), feature[node]] > cut[node])
        leaf_of = node - inner
        leaf = rate * np.bincount(leaf_of, grad, inner + 1) / (np.bincount(leaf_of, hess, inner + 1) + l2)
        total += leaf[leaf_of]
        features.append(feature), thresholds.append(cut), leaves.append(leaf)
    model.feature, model.cut, model.leaf = np.stack(features), np.stack(thresholds), np.stack(leaves)
    return model
