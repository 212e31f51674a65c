"""Gradient-boosted trees for small numeric feature tables."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Full binary trees in level order: node i has children 2i + 1 and 2i + 2."""

    feature: np.ndarray  # (trees, inner nodes)
    above: np.ndarray  # go right if the feature is above this
    leaf: np.ndarray  # (trees, leaves)
    base: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.base)
        inner = self.feature.shape[1]
        for feature, above, leaf in zip(self.feature, self.above, self.leaf):
            at = np.zeros(len(x), np.int64)
            while at.size and at[0] < inner:
                at = 2 * at + 1 + (x[np.arange(len(x)), feature[at]] > above[at])
            out += leaf[at - inner]
        return out


def fit_boosted(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3,
                ridge: float = 1.0) -> BoostedTrees:
    """Second-order boosting of the log loss; ``y`` holds 0 and 1."""
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, 33)[:-1], method="lower")) for c in x.T]
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    feature, above = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf, score = np.zeros((trees, inner + 1)), np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, curve = y - p, p * (1 - p)
        at = np.zeros(len(y), np.int64)
        for node in range(inner):
            here = np.flatnonzero(at == node)
            g, h = gradient[here].sum(), curve[here].sum()
            best = g * g / (h + ridge) + 1e-6
            for j, values in enumerate(cuts):
                for cut in values:
                    right = x[here, j] > cut
                    gr, hr = gradient[here][right].sum(), curve[here][right].sum()
                    gain = gr * gr / (hr + ridge) + (g - gr) ** 2 / (h - hr + ridge)
                    if gain > best:
                        best, feature[t, node], above[t, node] = gain, j, cut
            at[here] = 2 * node + 1 + (x[here, feature[t, node]] > above[t, node])
        place = at - inner
        leaf[t] = rate * np.bincount(place, gradient, inner + 1) / (np.bincount(place, curve, inner + 1) + ridge)
        score += leaf[t][place]
    return BoostedTrees(feature, above, leaf, base)
