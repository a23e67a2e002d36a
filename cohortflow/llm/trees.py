"""Small decision trees on numeric features, for random forests and gradient boosting."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class Tree:
    """Nodes by position: a leaf has feature -1; values up to ``cut`` go left, others right."""

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    value: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        at = np.zeros(len(x), np.int64)
        rows = np.arange(len(x))
        while (self.feature[at] >= 0).any():
            f = self.feature[at]
            down = self.child[at] + (x[rows, f] > self.cut[at])
            at = np.where(f >= 0, down, at)
        return self.value[at]


def grow(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int, least: int = 5, penalty: float = 1.0,
         tried: int | None = None, rng: np.random.Generator | None = None) -> Tree:
    """A tree whose leaves hold sum(slope) / (sum(curve) + penalty), split where that fits best.

    ``tried`` features, drawn anew at each node, compete for a split; all by default.
    """
    nodes: list[list] = [[-1, 0.0, 0, 0.0]]
    todo = [(0, np.arange(len(x)), depth)]
    while todo:
        at, rows, left = todo.pop()
        g, h = slope[rows].sum(), curve[rows].sum()
        nodes[at][3] = g / (h + penalty)
        if not left or len(rows) < 2 * least:
            continue
        best = (1e-9, -1, 0.0)
        some = range(x.shape[1]) if tried is None else rng.choice(x.shape[1], min(tried, x.shape[1]), replace=False)
        for f in some:
            v = x[rows, f]
            cuts = np.unique(np.quantile(v, np.linspace(0, 1, BINS + 1)[:-1], method="lower"))
            if cuts[-1] == v.max():
                cuts = cuts[:-1]
            if not cuts.size:
                continue
            side = np.searchsorted(cuts, v)  # values up to cuts[i] have a number of i or less
            sums = [np.cumsum(np.bincount(side, w, len(cuts) + 1))[:-1] for w in (slope[rows], curve[rows], np.ones(len(rows)))]
            gain = (sums[0] ** 2 / (sums[1] + penalty) + (g - sums[0]) ** 2 / (h - sums[1] + penalty) - g * g / (h + penalty))
            gain[(sums[2] < least) | (len(rows) - sums[2] < least)] = 0
            i = int(np.argmax(gain))
            if gain[i] > best[0]:
                best = (gain[i], f, cuts[i])
        if best[1] >= 0:
            _, f, cut = best
            nodes[at][:3] = [f, cut, len(nodes)]
            low = x[rows, f] <= cut
            todo += [(len(nodes), rows[low], left - 1), (len(nodes) + 1, rows[~low], left - 1)]
            nodes += [[-1, 0.0, 0, 0.0], [-1, 0.0, 0, 0.0]]
    f, c, n, v = zip(*nodes)
    return Tree(np.array(f), np.array(c, float), np.array(n), np.array(v, float))


@dataclass
class Forest:
    """The mean of trees that each saw another draw of the rows."""

    trees: list[Tree]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return np.mean([t.predict(x) for t in self.trees], axis=0) if self.trees else np.zeros(len(x))


def fit_forest(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 8, seed: int = 3) -> Forest:
    rng = np.random.default_rng(seed)
    made = []
    for _ in range(trees if len(x) else 0):
        rows = rng.integers(0, len(x), len(x))
        made.append(grow(x[rows], y[rows].astype(float), np.ones(len(x)), depth, 2, 0.01, int(np.ceil(np.sqrt(x.shape[1]))), rng))
    return Forest(made)


@dataclass
class Boosted:
    """Trees whose sum is the log odds."""

    base: float
    trees: list[Tree]
    rate: float = 0.2

    def probability(self, x: np.ndarray) -> np.ndarray:
        odds = self.base + self.rate * sum((t.predict(x) for t in self.trees), np.zeros(len(x)))
        return 1 / (1 + np.exp(-odds))


def fit_boosted(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4) -> Boosted:
    """Gradient boosting of the logistic loss."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = Boosted(float(np.log(share / (1 - share))), [])
    odds = np.full(len(y), model.base)
    for _ in range(trees if 0 < y.sum() < len(y) else 0):
        p = 1 / (1 + np.exp(-odds))
        model.trees.append(grow(x, y - p, p * (1 - p), depth))
        odds += model.rate * model.trees[-1].predict(x)
    return model
