from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from verst.llm import hard_negatives
from verst.llm.hard_negatives import HyperplaneTree, mine_hard_negatives


def by_all_pairs(rows: dict[int, tuple[list[float], int]], every: int) -> list[tuple]:
    size = max(len(v) for v, _ in rows.values())
    whole = {i: np.array([math.floor(256 * x) for x in v] + [0] * (size - len(v))) for i, (v, _) in rows.items()}
    out = []
    for a in sorted(i for i in rows if i % every == 0):
        scores = {i: int(whole[a] @ whole[i]) for i in rows if i != a}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if rows[i][1] == rows[a][1]][:5]:
            fits = [i for i in order if rows[i][1] != rows[a][1] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            out += [(a, p, r, i, scores[p], scores[i]) for r, i in enumerate(fits[:3], 1)]
    return sorted(out)


@pytest.fixture()
def vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    rows = {i: ((centres[rng.integers(12)] + 0.3 * rng.normal(size=8)).astype(np.float32).tolist(), int(rng.integers(4))) for i in range(900)}
    rows |= {i: ([0.5] * 8, i % 4) for i in range(900, 1200)}  # one vector many times
    rows |= {1200: ([0.0] * 8, 1), 1201: ([0.25] * 3, 2), 1210: ([], 3), 1220: ([-1.0] * 8, 9)}
    return rows


@pytest.mark.parametrize("small", [False, True])
def test_result_equals_all_pairs(spark, monkeypatch, vectors, small):
    if small:  # small sample and blocks: bounds are loose and leaves are cut
        monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", 400)
        monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 7)
    table = [(i, v, label, 0) for i, (v, label) in vectors.items()]
    table += [(2000, None, 1, 0), (2010, [1.0, None], 1, 0), (2020, [float("nan")] * 8, 1, 0), (2030, [float("inf")] * 8, 1, 0)]
    table += [(2040, [1.0] * 8, None, 0), (None, [1.0] * 8, 1, 0), table[0], table[905]]
    df = spark.createDataFrame(table, "vec_id long, embedding array<float>, label int, leaf int")
    found = mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    assert sorted(tuple(r) for r in found) == by_all_pairs(vectors, 10)


def test_siblings_are_eliminated_without_loss():
    rng = np.random.default_rng(1)
    rows = np.floor(256 * (rng.normal(size=(40, 16))[rng.integers(40, size=4000)] + 0.05 * rng.normal(size=(4000, 16))))
    tree = HyperplaneTree(rows[:1000], 64)
    tree.learn_ranges(tree.measure(rows))
    leaf, scores = tree.leaf_of(rows), rows[:50] @ rows.T
    low = np.sort(scores, axis=1)[:, -20]
    who, where = tree.visits(rows[:50], low, np.full(50, 1 << 62))
    visited = set(zip(who.tolist(), where.tolist()))
    assert all((i, leaf[j]) in visited for i, j in zip(*np.nonzero(scores >= low[:, None])))
    assert len(visited) < 0.5 * 50 * tree.leaves


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert mine_hard_negatives(df, F.col("vec_id") % 50 == 0).count() == 0
