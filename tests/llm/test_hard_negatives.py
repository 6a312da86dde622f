"""Hard negatives against comparing all vectors. The vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm import hard_negatives
from vitrine.llm.hyperplane_tree import Branches, Leaf, Search, build

SCHEMA = "vec_id long, embedding array<double>, label int, positive string"


def by_comparing_all(ids, labels, vectors, anchors):
    rows = []
    for a in anchors:
        scores = (vectors @ vectors[a]).astype(np.int64)
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            rows += [(ids[a], ids[p], r, ids[i], scores[p], scores[i]) for r, i in enumerate(fits[:3], 1)]
    return sorted(tuple(map(int, r)) for r in rows)


@pytest.mark.parametrize("block_rows", [4096, 40])
def test_negatives_equal_comparing_all_vectors(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    vectors = centres[rng.integers(0, 6, 500)] + rng.normal(size=(500, 8)) * 0.3
    vectors[100:260] = vectors[100]  # one vector held by a third of all rows
    labels = rng.integers(0, 4, 500)
    rows = [(i, v.tolist(), int(l), "x") for i, (v, l) in enumerate(zip(vectors, labels))]
    nan, inf = float("nan"), float("inf")
    odd = [(1000, None, 1, ""), (1010, [nan] * 8, 1, ""), (1020, [inf] * 8, 1, ""), (1030, [None] * 8, 1, ""),
           (1040, [], 1, ""), (1050, [1.0] * 8, None, ""), (None, [1.0] * 8, 1, ""), rows[10]]
    found = hard_negatives.mine(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    expected = by_comparing_all(np.arange(500), labels, np.floor(256 * vectors), range(0, 500, 10))
    assert expected and sorted(map(tuple, found)) == expected


def test_tables_without_answers(spark):
    rows = [(0, [1.0, 0.0], 1, ""), (1, [1.0, 0.0], 1, "")]
    for some in ([], rows[:1], rows):
        assert hard_negatives.mine(spark.createDataFrame(some, SCHEMA), F.col("vec_id") == 0).count() == 0


def test_branches_outside_the_ring_are_never_compared():
    rng = np.random.default_rng(1)
    centres = np.eye(8) * 1000
    vectors = np.floor(np.repeat(centres, 200, axis=0) + rng.normal(size=(1600, 8)) * 5)
    tree = build(Leaf(np.arange(1600), np.zeros(1600), vectors), 1100.0)
    assert isinstance(tree, Branches)
    compared = []

    class Counted(Search):
        def compare(self, leaf, rows):
            compared.append(len(leaf.ids))
            super().compare(leaf, rows)

    search = Counted(np.array([0]), np.zeros(1), vectors[:1], np.array([-np.inf]), np.array([np.inf]), 5, True, 1100.0)
    search.visit(tree, np.array([0]))
    scores = vectors @ vectors[0]
    assert search.found[0].tolist() == [i for i in np.lexsort((np.arange(1600), -scores)) if i][:5]
    assert sum(compared) <= 400
