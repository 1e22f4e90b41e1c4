"""Gradient-boosted regression trees for yes/no labels, in numpy."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Trees of fixed depth, each fitted to the logistic loss's gradients.

    A tree is a row of ``2 ** depth - 1`` (feature, cut) tests and
    ``2 ** depth`` leaf values; a row of features goes right where its value
    is above the cut.
    """

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.3, least: float = 5.0):
        self.size, self.depth, self.rate, self.least = trees, depth, rate, least
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.base = 0.0

    def fit(self, x: np.ndarray, y: np.ndarray) -> None:
        share = (y.sum() + 1) / (len(y) + 2)
        self.base = float(np.log(share / (1 - share)))
        cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, 33)[:-1])) for f in range(x.shape[1])]
        margin = np.full(len(y), self.base)
        for _ in range(self.size):
            p = 1 / (1 + np.exp(-margin))
            tree = self.grow(x, p - y, p * (1 - p), cuts)
            self.trees.append(tree)
            margin += self.leaves(x, tree)

    def grow(self, x: np.ndarray, slope: np.ndarray, curve: np.ndarray, cuts: list[np.ndarray]):
        inner = 2 ** self.depth - 1
        feature, cut, leaf = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(inner + 1)
        node = np.zeros(len(x), int)
        for k in range(inner):
            own = np.flatnonzero(node == k)
            g, c = slope[own], curve[own]
            best = 1e-6
            for f, tried in enumerate(cuts):
                if not len(own):
                    break
                right = x[own, f][None] > tried[:, None]
                gr, cr = right @ g, right @ c
                gl, cl = g.sum() - gr, c.sum() - cr
                gain = gl ** 2 / (cl + 1) + gr ** 2 / (cr + 1) - g.sum() ** 2 / (c.sum() + 1)
                gain[(right.sum(1) < self.least) | (len(own) - right.sum(1) < self.least)] = 0
                if gain.max() > best:
                    best, feature[k], cut[k] = gain.max(), f, tried[gain.argmax()]
            node[own] = 2 * k + 1 + (x[own, feature[k]] > cut[k])
        for k in range(inner + 1):
            own = node == inner + k
            leaf[k] = -self.rate * slope[own].sum() / (curve[own].sum() + 1)
        return feature, cut, leaf

    def leaves(self, x: np.ndarray, tree) -> np.ndarray:
        feature, cut, leaf = tree
        node = np.zeros(len(x), int)
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > cut[node])
        return leaf[node - len(feature)]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of a yes for each row."""
        margin = np.full(len(x), self.base)
        for tree in self.trees:
            margin += self.leaves(x, tree)
        return 1 / (1 + np.exp(-margin))
