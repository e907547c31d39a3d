"""Small regression trees in NumPy, boosted or single, kept as flat node arrays.

Training takes a bounded table on Spark's driver; scoring walks all rows of a batch down the
node arrays at once. Missing values are not supported: callers pass finite numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Tree:
    """Node n tests feature[n] <= threshold[n] and goes to left[n] or right[n]; a leaf has feature -1."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        node = np.zeros(len(rows), np.int64)
        while (inner := np.flatnonzero(self.feature[node] >= 0)).size:
            at = node[inner]
            low = rows[inner, self.feature[at]] <= self.threshold[at]
            node[inner] = np.where(low, self.left[at], self.right[at])
        return self.value[node]


def fit_tree(
    rows: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int, least: int, signs: np.ndarray, penalty: float = 1.0
) -> Tree:
    """Fit values gradient / (weight + penalty) in leaves by exact gain over quantile cuts.

    signs has +1, -1 or 0 for each feature: the value must not fall, must not rise, or may do
    either as the feature grows. Bounds handed down to children keep this true for whole trees.
    """
    nodes: list[list[float]] = []

    def grow(index: np.ndarray, level: int, low: float, high: float) -> int:
        number = len(nodes)
        total, mass = gradient[index].sum(), weight[index].sum()
        nodes.append([-1, 0.0, 0, 0, float(np.clip(total / (mass + penalty), low, high))])
        best = (1e-9, -1, 0.0, 0.0, 0.0)
        if level < depth and len(index) >= 2 * least:
            for column in range(rows.shape[1]):
                best = max(best, _best_cut(column, index, total, mass, low, high))
        gain, column, cut, left_value, right_value = best
        if column >= 0:
            middle = (left_value + right_value) / 2
            sign = signs[column]
            below = rows[index, column] <= cut
            left = grow(index[below], level + 1, middle if sign < 0 else low, middle if sign > 0 else high)
            right = grow(index[~below], level + 1, middle if sign > 0 else low, middle if sign < 0 else high)
            nodes[number][:4] = [column, cut, left, right]
        return number

    def _best_cut(column: int, index: np.ndarray, total: float, mass: float, low: float, high: float) -> tuple:
        values = rows[index, column]
        cuts = np.unique(np.quantile(values, np.linspace(0, 1, BINS + 1)[1:-1], method="lower"))
        place = np.searchsorted(cuts, values)
        size = len(cuts) + 1
        grads = np.cumsum(np.bincount(place, gradient[index], size))[:-1]
        masses = np.cumsum(np.bincount(place, weight[index], size))[:-1]
        counts = np.cumsum(np.bincount(place, minlength=size))[:-1]
        left = np.clip(grads / (masses + penalty), low, high)
        right = np.clip((total - grads) / (mass - masses + penalty), low, high)
        gain = grads**2 / (masses + penalty) + (total - grads) ** 2 / (mass - masses + penalty) - total**2 / (mass + penalty)
        allowed = (counts >= least) & (len(index) - counts >= least) & ((right - left) * signs[column] >= 0)
        gain = np.where(allowed, gain, -1.0)
        n = int(np.argmax(gain))
        return (float(gain[n]), column, float(cuts[n]), float(left[n]), float(right[n]))

    grow(np.arange(len(rows)), 0, -np.inf, np.inf)
    feature, threshold, left, right, value = map(np.array, zip(*nodes, strict=True))
    return Tree(feature.astype(np.int64), threshold, left.astype(np.int64), right.astype(np.int64), value)


@dataclass
class Boosted:
    """A sum of trees, as a log-odds score."""

    base: float
    trees: list[Tree]

    def probability(self, rows: np.ndarray) -> np.ndarray:
        score = self.base + sum(tree.predict(rows) for tree in self.trees)
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit_boosted(
    rows: np.ndarray, labels: np.ndarray, signs: np.ndarray, rounds: int = 60, depth: int = 4, rate: float = 0.2, least: int = 10
) -> Boosted:
    """Gradient boosting for the log loss of 0/1 labels."""
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    model = Boosted(float(np.log(share / (1 - share))), [])
    score = np.full(len(rows), model.base)
    for _ in range(rounds):
        probability = 1 / (1 + np.exp(-score))
        tree = fit_tree(rows, labels - probability, probability * (1 - probability), depth, least, signs)
        tree.value *= rate
        model.trees.append(tree)
        score += tree.predict(rows)
    return model
