from __future__ import annotations

import numpy as np
import pytest

from verst.operators import matrix, tiles
from verst.plans.matrices import approximate_matrices


def cells_of(spark, matrices: dict[int, np.ndarray]):
    parts = [np.column_stack([np.full(a.size, m), *(x.ravel() for x in np.indices(a.shape)), a.ravel()]) for m, a in matrices.items()]
    df = spark.createDataFrame(np.concatenate(parts), "m double, i double, j double, v double")
    return df.selectExpr("cast(m as long) matrix_id", "cast(i as long) i", "cast(j as int) j", "v")


def dense(df, shape, matrix_id=1) -> np.ndarray:
    out = np.zeros(shape)
    rows = df.filter(f"matrix_id = {matrix_id}").toPandas()
    out[rows.i, rows.j] = rows.v
    return out


@pytest.fixture(autouse=True)
def small_tiles(monkeypatch):
    monkeypatch.setattr(tiles, "HELD_TILES", 3)


def test_products_of_many_tiles(spark):
    rng = np.random.default_rng(1)
    a, b, c, d = (rng.normal(size=s) for s in ((300, 270), (270, 140), (1, 5), (5, 1)))
    a[rng.random(a.shape) < 0.5] = 0
    left = cells_of(spark, {1: a, 2: c, 3: c}).filter("v <> 0")  # zeros are left out
    found = tiles.multiply(left, cells_of(spark, {1: b, 2: d}))
    assert np.allclose(dense(found, (300, 140)), a @ b) and np.allclose(dense(found, (1, 1), 2), c @ d)
    assert found.filter("matrix_id = 3").count() == 0


def test_leading_directions_of_a_square_matrix_match_numpy(spark):
    rng = np.random.default_rng(2)
    u, v = (np.linalg.qr(rng.normal(size=(300, 300)))[0] for _ in range(2))
    a = (u * 0.7 ** np.arange(300)) @ v.T
    low = np.outer(np.arange(1.0, 9), np.arange(1.0, 6))  # rank 1
    cells = cells_of(spark, {1: a, 2: low, 3: np.zeros((3, 3))})
    sigma, vectors = tiles.truncated_svd(cells, 6)
    values = {(r.matrix_id, r.pos): r.sigma for r in sigma.collect()}
    assert [values[1, p] for p in range(6)] == pytest.approx((0.7 ** np.arange(6)).tolist(), rel=1e-8)
    assert {k for k in values if k[0] > 1} == {(2, 0)} and values[2, 0] == pytest.approx(np.linalg.norm(low))
    found = dense(tiles.approximate(cells, vectors, 4), a.shape)
    assert np.abs(found - (u[:, :4] * 0.7 ** np.arange(4)) @ v[:, :4].T).max() < 1e-5


def test_large_and_small_matrices_are_approximated_alike(spark, monkeypatch, scratch):
    monkeypatch.setattr(matrix, "LONGEST_SIDE", 20)
    rng = np.random.default_rng(3)
    u, v = (np.linalg.qr(rng.normal(size=(40, 40)))[0] for _ in range(2))
    matrices = {1: (u * 0.5 ** np.arange(40)) @ v.T, 2: rng.normal(size=(40, 5))}
    found = approximate_matrices(spark, cells_of(spark, matrices), scratch, (3, 2)).cache()
    for m, a in matrices.items():
        left, sigma, right = np.linalg.svd(a, full_matrices=False)
        for k in (3, 2):
            assert np.allclose(dense(found.filter(f"k = {k}"), a.shape, m), (left[:, :k] * sigma[:k]) @ right[:k], atol=1e-5)
