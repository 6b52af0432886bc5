"""Trees of random projections that bring similar vectors into the same leaves."""

from __future__ import annotations

import numpy as np

# Thresholds tried for a split, as shares of the node's vectors below them.
SHARES = np.linspace(0.3, 0.7, 9)
# A node stays whole if more than this share of it would go both ways, as in a dense group of near copies.
MOST_SPILLED = 0.4
# Sampled vectors that a node needs to be split.
LEAST_SAMPLE = 32
MOST_LEVELS = 40


class Tree:
    """One tree over unit vectors: each level has a random direction, each node its own threshold.

    Vectors closer to the threshold than the margin go both ways. The margin is a third of the typical
    distance, along a random direction, between two vectors of the cosine ``least``.
    """

    def __init__(self, sample: np.ndarray, seed: int, least: float, leaf_share: float):
        self.seed, self.margin = seed, np.sqrt((2 - 2 * least) / sample.shape[1]) / 3
        self.thresholds, self.children = [], []
        along = sample @ self.directions(sample.shape[1])
        self._grow(along, np.arange(len(sample)), 0, max(LEAST_SAMPLE, leaf_share * len(sample)))
        self.thresholds, self.children = np.array(self.thresholds), np.array(self.children)

    def directions(self, width: int) -> np.ndarray:
        random = np.random.default_rng((self.seed, width)).standard_normal((width, MOST_LEVELS))
        return random / np.linalg.norm(random, axis=0)

    def _grow(self, along: np.ndarray, rows: np.ndarray, level: int, leaf: float) -> int:
        node = len(self.thresholds)
        self.thresholds.append(np.nan)
        self.children.append((0, 0))
        if len(rows) > leaf and level < MOST_LEVELS:
            values = along[rows, level]
            tried = np.quantile(values, SHARES)
            spilled = (np.abs(values - tried[:, None]) <= self.margin).sum(1)
            if spilled.min() <= MOST_SPILLED * len(rows):
                self.thresholds[node] = threshold = tried[spilled.argmin()]
                sides = rows[values <= threshold + self.margin], rows[values >= threshold - self.margin]
                self.children[node] = tuple(self._grow(along, side, level + 1, leaf) for side in sides)
        return node

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``vectors`` and leaves they reach, one pair for each."""
        along = vectors @ self.directions(vectors.shape[1])
        rows, nodes, found = np.arange(len(vectors)), np.zeros(len(vectors), np.int64), []
        for level in range(MOST_LEVELS + 1):
            ended = np.isnan(self.thresholds[nodes])
            found.append((rows[ended], nodes[ended]))
            rows, nodes = rows[~ended], nodes[~ended]
            if not len(rows):
                break
            beyond = along[rows, level] - self.thresholds[nodes]
            left, right = beyond <= self.margin, beyond >= -self.margin
            nodes = np.concatenate((self.children[nodes[left], 0], self.children[nodes[right], 1]))
            rows = np.concatenate((rows[left], rows[right]))
        return tuple(np.concatenate(part) for part in zip(*found, strict=True))
