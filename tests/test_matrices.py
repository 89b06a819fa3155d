from __future__ import annotations

import numpy as np
import pytest

from sqlcheck import assert_matches_sql
from verst.operators import grids, matrix
from verst.plans import matrices as jobs
from verst.plans.matrices_sql import MATRIX_SQL
from verst.storage import job_path


def _cells(spark, mats: dict[int, np.ndarray]):
    rows = [(m, i, j, float(a[i, j])) for m, a in mats.items() for i in range(a.shape[0]) for j in range(a.shape[1])]
    return spark.createDataFrame(rows, "matrix_id long, i long, j int, v double")


def _dense_of(rows, key="v"):
    out = {}
    for r in rows:
        out.setdefault(r.matrix_id, {})[(r.i, r.j)] = getattr(r, key)
    return out


def test_reductions_small_case(spark):
    cells = _cells(spark, {1: np.array([[1, 0, 2], [3, 0, 4]])})
    r = matrix.reductions(cells).first()
    assert (r.n_rows, r.n_cols, r.trace, r.has_zero_column) == (2, 3, 1.0, True)
    assert r.mean == pytest.approx(10 / 6)
    assert [(z.matrix_id, z.j) for z in matrix.zero_columns(cells).collect()] == [(1, 1)]


def test_negative_zero_counts_as_zero(spark):
    cells = _cells(spark, {1: np.array([[-0.0, 1.0], [0.0, 2.0]])})
    assert matrix.reductions(cells).first().has_zero_column


def test_fill_column_plants_a_zero_column(spark):
    cells = _cells(spark, {1: np.arange(12, dtype=float).reshape(3, 4) + 1, 2: np.array([[5.0]])})
    filled = matrix.fill_column(cells, 0.0)
    flags = {r.matrix_id: r.has_zero_column for r in matrix.reductions(filled).collect()}
    assert flags == {1: True, 2: True}


def _svd_check(spark, mats):
    cells = _cells(spark, mats)
    oriented = matrix.oriented(cells)
    factors = matrix.factorize(oriented, matrix.max_row_blocks(oriented)).cache()
    sig = {}
    for r in matrix.singular_values(factors).collect():
        sig.setdefault(r.matrix_id, {})[r.pos] = r.sigma
    u, vt = matrix.factor_tables(oriented, factors)
    us, vts = {}, {}
    for r in u.collect():
        us.setdefault(r.matrix_id, {})[(r.i, r.pos)] = r.u
    for r in vt.collect():
        vts.setdefault(r.matrix_id, {})[(r.pos, r.j)] = r.vt
    approx = {}
    for r in matrix.low_rank(oriented, factors).collect():
        approx.setdefault((r.matrix_id, r.k), {})[(r.i, r.j)] = r.v
    for mid, a in mats.items():
        rr, cc = a.shape
        m = min(rr, cc)
        expected = np.linalg.svd(a, compute_uv=False)
        got = np.array([sig[mid][p] for p in range(m)])
        assert np.allclose(got, expected, rtol=1e-6, atol=1e-9 * max(expected[0], 1e-300))
        U = np.array([[us[mid][(i, p)] for p in range(m)] for i in range(rr)])
        VT = np.array([[vts[mid][(p, j)] for j in range(cc)] for p in range(m)])
        assert np.allclose(U @ np.diag(got) @ VT, a, rtol=1e-6, atol=1e-9 * max(expected[0], 1.0))
        uf, sf, vtf = np.linalg.svd(a, full_matrices=False)
        for k in matrix.LOW_RANKS:
            kk = min(k, rr, cc)
            best = uf[:, :kk] @ np.diag(sf[:kk]) @ vtf[:kk]
            mine = np.array([[approx[(mid, k)][(i, j)] for j in range(cc)] for i in range(rr)])
            assert np.allclose(mine, best, rtol=1e-6, atol=1e-9 * max(sf[0], 1.0))


def test_svd_small_case_and_shapes(spark):
    rng = np.random.default_rng(7)
    low = rng.normal(size=(30, 3)) @ rng.normal(size=(3, 12))
    _svd_check(
        spark,
        {
            1: np.array([[3.0, 0.0], [0.0, 4.0]]),
            2: rng.normal(size=(40, 6)),
            3: rng.normal(size=(5, 17)),
            4: low,
            5: np.array([[2.5]]),
            6: np.zeros((3, 2)),
        },
    )


def test_svd_through_several_merge_levels(spark, monkeypatch):
    monkeypatch.setattr(matrix, "BLOCK_CELLS", 16)
    monkeypatch.setattr(matrix, "FAN_IN", 3)
    rng = np.random.default_rng(3)
    _svd_check(spark, {1: rng.normal(size=(90, 4)), 2: rng.normal(size=(4, 50))})


def test_gram_matches_numpy_with_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(matrix, "BLOCK_CELLS", 10)
    rng = np.random.default_rng(5)
    a = rng.normal(size=(23, 4))
    got = {(r.j, r.l): r.g for r in matrix.gram(_cells(spark, {1: a})).collect()}
    g = a.T @ a
    assert all(abs(got[(j, l)] - g[j, l]) < 1e-9 for j in range(4) for l in range(4))


def test_matrix_svd_job_writes_factors(spark, small_root):
    sig = jobs.matrix_svd(spark, small_root).collect()
    u = spark.read.parquet(job_path(spark, small_root, "matrix_left_factor"))
    vt = spark.read.parquet(job_path(spark, small_root, "matrix_right_factor"))
    cells = jobs.matrix_cells(spark, small_root).collect()
    mats = {}
    for r in cells:
        mats.setdefault(r.matrix_id, {})[(r.i, r.j)] = r.v
    for mid, d in mats.items():
        rr = max(i for i, _ in d) + 1
        cc = max(j for _, j in d) + 1
        a = np.array([[d[(i, j)] for j in range(cc)] for i in range(rr)])
        s = sorted((r.pos, r.sigma) for r in sig if r.matrix_id == mid)
        assert np.allclose([x for _, x in s], np.linalg.svd(a, compute_uv=False), rtol=1e-6, atol=1e-9)
    assert u.count() > 0 and vt.count() > 0


def test_grid_roll_and_back(spark):
    cells = spark.createDataFrame(
        [(1, i, j, (i * 5 + j) % 2) for i in range(3) for j in range(5)], "grid_id long, i int, j int, v int"
    )
    there = grids.roll(cells, 1, -1)
    back = grids.roll(there, -1, 1)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, cells.collect()))


def test_neighbour_sums_small_cases(spark):
    rows = [(1, i, j, 1 if (i, j) == (0, 0) else 0) for i in range(5) for j in range(5)] + [(2, 0, 0, 1)]
    cells = spark.createDataFrame(rows, "grid_id long, i int, j int, v int")
    got = {(r.grid_id, r.i, r.j): r.n for r in grids.neighbour_sums(cells).collect()}
    near = {4, 0, 1}
    for i in range(5):
        for j in range(5):
            expected = 1 if (i in near and j in near and (i, j) != (0, 0)) else 0
            assert got[(1, i, j)] == expected
    assert got[(2, 0, 0)] == 8


@pytest.mark.parametrize("name", sorted(MATRIX_SQL))
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_jobs_match_reference_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(getattr(jobs, name)(spark, root), root, MATRIX_SQL[name], rel=1e-9, abs_=1e-7)


def test_fill_chosen_column(spark):
    cells = spark.createDataFrame([(1, i, j, 1.0) for i in range(2) for j in range(3)], "matrix_id long, i long, j int, v double")
    assert {r.j for r in matrix.fill_column(cells, 5.0, column=0).filter("v = 5").collect()} == {0}
    assert matrix.fill_column(cells, 5.0, column=7).filter("v = 5").count() == 0
