"""The Game of Life against whole grids rolled in memory."""

from __future__ import annotations

import numpy as np
import pytest

from verst.operators import life
from verst.plans import matrices


def evolve(grid: np.ndarray) -> np.ndarray:
    around = sum(
        np.roll(grid, (di, dj), (0, 1)) for di in (-1, 0, 1) for dj in (-1, 0, 1) if (di, dj) != (0, 0)
    )
    return ((around == 3) | ((grid == 1) & (around == 2))).astype(int)


def as_rows(grids: dict[int, np.ndarray]) -> list[tuple[int, int, int, int]]:
    return [(g, i, j, int(v)) for g, grid in grids.items() for (i, j), v in np.ndenumerate(grid)]


@pytest.mark.parametrize("side, stride", [(128, 25), (8, 8), (7, 3), (1, 1)])
def test_all_generations_equal_rolled_grids(spark, scratch, side, stride):
    rng = np.random.default_rng(3)
    shapes = [(1, 1), (1, 3), (2, 2), (2, 5), (3, 17), (23, 31)]
    grids = {g: rng.integers(0, 2, shape) for g, shape in enumerate(shapes)} | {90: np.zeros((4, 4), int)}
    cells = spark.createDataFrame(as_rows(grids), "grid_id long, i int, j int, v int")
    frames = life.write_generations(cells, 9, f"{scratch}/frames", side, stride)
    want = set()
    for generation in range(1, 10):
        grids = {g: evolve(grid) for g, grid in grids.items()}
        want |= {(g, generation, i, j) for g, i, j, v in as_rows(grids) if v}
    got = [tuple(r) for r in frames.select("grid_id", "generation", "i", "j").collect()]
    assert len(got) == len(want) and set(got) == want
    last = life.cells_at(cells, frames, 9).collect()
    assert sorted(map(tuple, last)) == as_rows(grids)


def test_empty_table_and_impossible_settings(spark, scratch):
    cells = spark.createDataFrame([], "grid_id long, i int, j int, v int")
    frames = life.write_generations(cells, 30, f"{scratch}/frames")
    assert frames.count() == 0 and life.cells_at(cells, frames, 30).count() == 0
    with pytest.raises(ValueError):
        life.write_generations(cells, 30, f"{scratch}/more", side=4, stride=5)


def test_stored_grids_after_100_generations(spark, small_root):
    cells = matrices.life_cells(spark, small_root).toPandas()
    got = matrices.simulate_game_of_life(spark, small_root).toPandas()
    assert len(got) == len(cells)
    results = dict(list(got.groupby("grid_id")))
    for grid_id, rows in cells.groupby("grid_id"):
        grid = np.zeros((rows.i.max() + 1, rows.j.max() + 1), int)
        result = grid.copy()
        grid[rows.i, rows.j] = rows.v
        for _ in range(100):
            grid = evolve(grid)
        result[results[grid_id].i, results[grid_id].j] = results[grid_id].v
        assert (result == grid).all()
