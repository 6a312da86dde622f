"""A search tree for vectors whose split points know how far all branches lie from them.

Vectors go to the nearest of several split points. Each split point stores the smallest and largest
distance to the vectors of every branch, its own and its siblings'. A query that looks for vectors
within a ring around itself then rules out every branch whose distances from some split point can't
meet the ring. Leaves are compared in full, so results are exact.

Scores are inner products. Adding one component that gives all stored vectors the same length turns
"a score between two limits" into "a distance between two limits".
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FANOUT, LEAF_ROWS = 16, 256


def lifted(vectors: np.ndarray, length: float) -> np.ndarray:
    """The vectors with one more component, so that each has the given length."""
    rest = np.maximum(length ** 2 - np.einsum("ij,ij->i", vectors, vectors), 0)
    return np.hstack([vectors, np.sqrt(rest)[:, None]])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = np.einsum("ij,ij->i", a, a)[:, None] + np.einsum("ij,ij->i", b, b)[None, :]
    return np.sqrt(np.maximum(squares - 2 * a @ b.T, 0))


@dataclass
class Split:
    """Split points (lifted), and from each (row) the nearest and farthest of each branch (column)."""
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def may_hold(self, branch: int, to_points: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        """For each query, whether ``branch`` can hold a vector between ``near`` and ``far`` of the
        query. ``to_points`` are the queries' distances to the split points."""
        slack = 1e-6 * (1 + np.abs(self.points).max())  # for rounding in the distances
        near, far = near[:, None], far[:, None]
        least, most = np.maximum(near - to_points, to_points - far) - slack, to_points + far + slack
        return ((least <= self.high[:, branch]) & (most >= self.low[:, branch])).all(axis=1)


@dataclass
class Leaf:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


@dataclass
class Branches:
    split: Split
    children: list


def build(leaf: Leaf, length: float) -> Leaf | Branches:
    """The tree over a leaf's vectors; equal vectors stay in one leaf."""
    if len(leaf.ids) <= LEAF_ROWS:
        return leaf
    rows = lifted(leaf.vectors, length)
    chosen, to_points = [0], distances(rows[:1], rows)
    while len(chosen) < FANOUT:
        nearest = to_points.min(axis=0)
        farthest = int(nearest.argmax())
        if (leaf.vectors[chosen] == leaf.vectors[farthest]).all(axis=1).any():
            break
        chosen.append(farthest)
        to_points = np.vstack([to_points, distances(rows[farthest:farthest + 1], rows)])
    if len(chosen) == 1:
        return leaf
    branch = to_points.argmin(axis=0)
    branch[chosen] = np.arange(len(chosen))
    members = [np.flatnonzero(branch == j) for j in range(len(chosen))]
    low = np.array([to_points[:, m].min(axis=1) for m in members]).T
    high = np.array([to_points[:, m].max(axis=1) for m in members]).T
    children = [build(Leaf(leaf.ids[m], leaf.labels[m], leaf.vectors[m]), length) for m in members]
    return Branches(Split(rows[chosen], low, high), children)


class Search:
    """The ``k`` highest scores within each query's limits, among vectors of the same label (``alike``)
    or of other labels. Ties go to the smaller id; a query's own id is left out."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray,
                 k: int, alike: bool, length: float):
        self.ids, self.labels, self.vectors, self.alike, self.length = ids, labels, vectors, alike, length
        self.low, self.high = low.astype(float), high.astype(float)
        self.squares = np.einsum("ij,ij->i", vectors, vectors) + length ** 2
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def ring(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distances at which vectors still matter for the queries ``rows``."""
        least = np.maximum(self.low[rows], self.scores[rows, -1])
        near = np.sqrt(np.maximum(self.squares[rows] - 2 * self.high[rows], 0))
        return near, np.sqrt(np.maximum(self.squares[rows] - 2 * least, 0))

    def to_points(self, split: Split, rows: np.ndarray) -> np.ndarray:
        products = self.vectors[rows] @ split.points[:, :-1].T
        return np.sqrt(np.maximum(self.squares[rows, None] - 2 * products, 0))

    def visit(self, tree: Leaf | Branches, rows: np.ndarray) -> None:
        """Search ``tree`` for the queries ``rows``."""
        if isinstance(tree, Leaf):
            return self.compare(tree, rows)
        to_points = self.to_points(tree.split, rows)
        near, _ = self.ring(rows)
        # Branches whose split point lies closest to the inner edge of the rings come first.
        for j in np.abs(to_points - near[:, None]).mean(axis=0).argsort():
            held = tree.split.may_hold(j, to_points, *self.ring(rows))
            if held.any():
                self.visit(tree.children[j], rows[held])

    def compare(self, leaf: Leaf, rows: np.ndarray) -> None:
        scores = self.vectors[rows] @ leaf.vectors.T
        fits = (self.labels[rows, None] == leaf.labels) == self.alike
        least = np.maximum(self.low[rows], self.scores[rows, -1])
        fits &= (self.ids[rows, None] != leaf.ids) & (scores >= least[:, None]) & (scores <= self.high[rows, None])
        better = fits.any(axis=1)
        rows, scores, fits = rows[better], scores[better], fits[better]
        scores = np.hstack([self.scores[rows], np.where(fits, scores, -np.inf)])
        found = np.hstack([self.found[rows], np.where(fits, leaf.ids, np.iinfo(np.int64).max)])
        best = np.lexsort((found, -scores), axis=-1)[:, :self.scores.shape[1]]
        self.scores[rows] = np.take_along_axis(scores, best, 1)
        self.found[rows] = np.take_along_axis(found, best, 1)
