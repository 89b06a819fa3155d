"""The Game of Life on binary grids of any size, many generations to a shuffle.

A grid is cut into tiles. Each tile receives its own live cells and those
around it, as far away as the number of generations it is about to compute: no
cell further off can matter in that time. So 100 generations take four shuffles
of live cells instead of a hundred, and no task holds a whole large grid. Edges
wrap around; on a narrow grid the surroundings hold the same cell several times,
and it counts as often.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verst.operators.grids import grid_shapes
from verst.storage import materialize

#: Tiles have at least so many rows and columns, and less than twice as many, unless the grid is smaller.
TILE_SIDE = 128
#: Generations between two exchanges of live cells. May not exceed the side of a tile.
STRIDE = 25


def next_generation(alive: np.ndarray) -> np.ndarray:
    """The inner cells of a block, one generation on."""
    rows = alive[:-2] + alive[1:-1] + alive[2:]
    block = rows[:, :-2] + rows[:, 1:-1] + rows[:, 2:]  # neighbours and the cell itself
    return ((block == 3) | ((block == 4) & (alive[1:-1, 1:-1] == 1))).astype(np.uint8)


def _tile_bounds(tile: int, size: int, side: int) -> tuple[int, int]:
    tiles = max(1, size // side)
    return -(-tile * size // tiles), -(-(tile + 1) * size // tiles)


def _advance(live: DataFrame, shapes: DataFrame, before: int, steps: int, side: int) -> DataFrame:
    """Live cells of the ``steps`` generations that follow generation ``before``."""

    def tiles(position: str, size: str) -> str:
        """The tiles that have a position among their own or in their surroundings."""
        return (
            f"explode(array_distinct(transform(array(-{steps}, 0, {steps}), d ->"
            f" pmod({position} + d, {size}) * greatest(1L, {size} div {side}) div {size})))"
        )

    def advance(key: tuple[pa.Scalar, ...], cells: pa.Table) -> pa.Table:
        grid, *tile = (k.as_py() for k in key)
        sizes = cells["_R"][0].as_py(), cells["_C"][0].as_py()
        starts, places = [], []
        for at, size in zip(tile, sizes):
            start, end = _tile_bounds(at, size, side)
            starts.append(start)
            places.append(np.unique(np.arange(start - steps, end + steps) % size, return_inverse=True))
        (rows, row_of), (columns, column_of) = places
        alive = np.zeros((len(rows), len(columns)), np.uint8)
        alive[np.searchsorted(rows, cells["i"].to_numpy()), np.searchsorted(columns, cells["j"].to_numpy())] = 1
        alive = alive[np.ix_(row_of, column_of)]
        found = []
        for step in range(1, steps + 1):
            alive = next_generation(alive)
            around = steps - step
            i, j = np.nonzero(alive[around : len(alive) - around, around : alive.shape[1] - around])
            found.append((np.full(len(i), before + step), i + starts[0], j + starts[1]))
        generation, i, j = (pa.array(np.concatenate(c).astype(np.int32)) for c in zip(*found))
        return pa.table({"grid_id": pa.array(np.full(len(i), grid, np.int64)), "generation": generation, "i": i, "j": j})

    return (
        live.join(shapes, "grid_id")
        .select("*", F.expr(tiles("i", "_R")).alias("_down"))
        .select("*", F.expr(tiles("j", "_C")).alias("_across"))
        .groupBy("grid_id", "_down", "_across")
        .applyInArrow(advance, "grid_id long, generation int, i int, j int")
    )


def write_generations(
    cells: DataFrame, generations: int, path: str, side: int = TILE_SIDE, stride: int = STRIDE
) -> DataFrame:
    """Run ``cells(grid_id, i, j, v)`` for so many generations and write the live
    cells of each one, generation 0 left out, under the new folder ``path``.

    Returns the written ``(grid_id, generation, i, j)``. Generations without
    live cells have no rows.
    """
    if not 0 < stride <= side:
        raise ValueError("the stride must lie between 1 and the side of a tile")
    if generations < 1:
        raise ValueError("there must be at least one generation")
    spark = cells.sparkSession
    shapes = materialize(grid_shapes(cells))
    live = cells.where("v = 1").select("grid_id", "i", "j")
    for before in range(0, generations, stride):
        until = min(before + stride, generations)
        part = f"{path}/until={until}"
        _advance(live, shapes, before, until - before, side).write.parquet(part)
        live = spark.read.parquet(part).where(F.col("generation") == until).drop("generation")
    return spark.read.parquet(path).drop("until")


def cells_at(cells: DataFrame, frames: DataFrame, generation: int) -> DataFrame:
    """Every cell of the grids, dead ones included, as written for a generation."""
    live = frames.where(F.col("generation") == generation).select("grid_id", "i", "j", F.lit(1).alias("_live"))
    return cells.join(live, ["grid_id", "i", "j"], "left").select(
        "grid_id", "i", "j", F.coalesce("_live", F.lit(0)).alias("v")
    )
