"""Binary grids stored as cells ``(grid_id, i, j, v)``: cyclic shifts and
wrap-around neighbourhood sums.

A neighbourhood sum is a spatial aggregation: every live cell sends its value
to each cell it neighbours and Spark sums what each cell receives. Only live
cells send anything. Grids take little room in files, so a task may read very
many cells; it only passes them on, and sums are made by as many tasks as the
number of cells needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verst.operators.dealing import deal

# The eight neighbour offsets (di, dj) around a cell.
MOORE_OFFSETS = tuple((di, dj) for di in (-1, 0, 1) for dj in (-1, 0, 1) if (di, dj) != (0, 0))


def grid_shapes(cells: DataFrame) -> DataFrame:
    """R distinct rows and C distinct columns of every grid."""
    return cells.groupBy("grid_id").agg(
        F.count_distinct("i").alias("_R"), F.count_distinct("j").alias("_C")
    )


def roll(cells: DataFrame, di: int, dj: int) -> DataFrame:
    """Move the value of (i, j) to ((i + di) mod R, (j + dj) mod C) with a
    non-negative remainder."""
    joined = cells.join(grid_shapes(cells), "grid_id")
    return joined.select(
        "grid_id",
        F.pmod(F.col("i") + di, F.col("_R")).cast("int").alias("i"),
        F.pmod(F.col("j") + dj, F.col("_C")).cast("int").alias("j"),
        "v",
    )


def neighbour_sums(cells: DataFrame, offsets: Sequence[tuple[int, int]] = MOORE_OFFSETS) -> DataFrame:
    """For every cell, the sum of v over its neighbours at the given offsets,
    wrapping around the edges (a neighbour reached twice counts twice)."""
    n_cells = cells.count()
    shapes = grid_shapes(deal(cells.select("grid_id", "i", "j"), "grid_id", "i", "j", rows=n_cells))
    shaped = cells.join(shapes, "grid_id")
    offs = F.array(*[F.struct(F.lit(a).alias("di"), F.lit(b).alias("dj")) for a, b in offsets])
    # The value at (a, b) is the (di, dj) neighbour of the cell (a - di, b - dj).
    sent = (
        shaped.filter(F.col("v") != 0)
        .select("grid_id", "i", "j", "v", "_R", "_C", F.explode(offs).alias("_o"))
        .select(
            "grid_id",
            F.pmod(F.col("i") - F.col("_o.di"), F.col("_R")).cast("int").alias("i"),
            F.pmod(F.col("j") - F.col("_o.dj"), F.col("_C")).cast("int").alias("j"),
            F.col("v").cast("long").alias("n"),
        )
    )
    every = cells.select("grid_id", "i", "j", F.lit(0).cast("long").alias("n"))
    received = deal(sent.unionByName(every), "grid_id", "i", "j", rows=n_cells * (len(offsets) + 1))
    return (
        received.groupBy("grid_id", "i", "j")
        .agg(F.sum("n").cast("int").alias("n"))
    )
