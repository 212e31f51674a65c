"""BK-trees over 64-bit fingerprints, built and searched for many groups at once."""

from __future__ import annotations

import numpy as np

# Pairs of a fingerprint and a tree node that are compared in one step.
STEP = 1 << 20


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


class BKForest:
    """One BK-tree for each group of consecutive equal ``groups``.

    A node's children are keyed by their Hamming distance to it. Fingerprints
    must be distinct within a group.
    """

    def __init__(self, groups: np.ndarray, prints: np.ndarray):
        self.prints = prints
        new = np.r_[True, groups[1:] != groups[:-1]] if len(groups) else np.zeros(0, bool)
        roots = np.flatnonzero(new)
        self.root = roots[np.cumsum(new) - 1] if len(groups) else roots
        keys, nodes = [], []
        rest = np.flatnonzero(~new)
        at = self.root[rest]
        while len(rest):
            # The first fingerprint at a free distance becomes the child; the others go on from there.
            edge = at * 65 + distance(prints[rest], prints[at])
            key, first, which = np.unique(edge, return_index=True, return_inverse=True)
            keys.append(key)
            nodes.append(rest[first])
            stays = np.ones(len(rest), bool)
            stays[first] = False
            at, rest = rest[first][which][stays], rest[stays]
        keys = np.concatenate(keys) if keys else np.zeros(0, np.int64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.nodes = (np.concatenate(nodes) if nodes else np.zeros(0, np.int64))[order]

    def links(self, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (i, j), i < j, of one group within ``radius`` bits."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        work = [(np.arange(len(self.prints)), self.root)]
        while work:
            query, node = work.pop()
            if len(query) > STEP:
                half = len(query) // 2
                work += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            d = distance(self.prints[query], self.prints[node])
            hit = (d <= radius) & (query < node)
            found.append((query[hit], node[hit]))
            # Only children whose edge is within the radius of d can hold a match.
            low = np.searchsorted(self.keys, node * 65 + np.maximum(d - radius, 0))
            high = np.searchsorted(self.keys, node * 65 + np.minimum(d + radius, 64), side="right")
            n = high - low
            if total := int(n.sum()):
                child = np.arange(total) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
                work.append((np.repeat(query, n), self.nodes[child]))
        a, b = zip(*found)
        return np.concatenate(a), np.concatenate(b)


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For items 0 to n - 1 and links a-b, the smallest item that each one reaches."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, label[a], low)
        np.minimum.at(after, label[b], low)
        after = after[after]
        if (after == label).all() and (label[a] == label[b]).all():
            return label
        label = after
