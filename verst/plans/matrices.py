"""Matrix and grid jobs over ``matrix_cells`` (dense real matrices, one row
per cell) and ``life_cells`` (binary grids, one row per cell)."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verst.operators import grids, life, matrix
from verst.sources.tables import read_table
from verst.storage import job_path, write_version


def matrix_cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "matrix_cells", "matrix_id", "i", "j", "v")


def life_cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "life_cells", "grid_id", "i", "j", "v")


def matrix_reductions(spark: SparkSession, root: str) -> DataFrame:
    return matrix.reductions(matrix_cells(spark, root))


def zero_columns(spark: SparkSession, root: str) -> DataFrame:
    return matrix.zero_columns(matrix_cells(spark, root))


def fill_matrix_column(spark: SparkSession, root: str) -> DataFrame:
    """Zero the middle column of every matrix."""
    return matrix.fill_column(matrix_cells(spark, root), 0.0)


def matrix_gram_product(spark: SparkSession, root: str) -> DataFrame:
    return matrix.gram(matrix_cells(spark, root))


def write_factors(spark: SparkSession, cells: DataFrame, path: str) -> DataFrame:
    """Factor every matrix once, write ``(matrix_id, sigma, vt)`` to ``path``
    and return the written table, so later steps read the factors instead of
    recomputing them."""
    oriented = matrix.oriented(cells)
    factors = matrix.factorize(oriented, matrix.max_row_blocks(oriented))
    return spark.read.parquet(write_version(factors, path))


def matrix_svd(spark: SparkSession, root: str) -> DataFrame:
    """Singular values of every matrix, descending; the thin left factor and
    the right factor (transposed) are written as tables of their own."""
    cells = matrix_cells(spark, root)
    factors = write_factors(spark, cells, job_path(spark, root, "matrix_factors"))
    u, vt = matrix.factor_tables(matrix.oriented(cells), factors)
    u.write.mode("overwrite").parquet(job_path(spark, root, "matrix_left_factor"))
    vt.write.mode("overwrite").parquet(job_path(spark, root, "matrix_right_factor"))
    return matrix.singular_values(factors)


def matrix_low_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank-100, 50, 25, 20 and 10 approximations of every matrix."""
    return approximate_matrices(spark, matrix_cells(spark, root), job_path(spark, root, "matrix_factors"))


def approximate_matrices(spark: SparkSession, cells: DataFrame, path: str, ranks: Sequence[int] = matrix.LOW_RANKS) -> DataFrame:
    """Best approximations of the given ranks. Matrices with a short side are factored
    whole, with their factors written to ``path``; those long on both sides are not."""
    sides = matrix.shapes(cells).filter(F.least("n_rows", "n_cols") > matrix.LONGEST_SIDE).select("matrix_id")
    large = [r.matrix_id for r in sides.collect()]  # each has millions of cells, so there are few
    short = cells.filter(~F.col("matrix_id").isin(large)) if large else cells
    found = matrix.low_rank(matrix.oriented(short), write_factors(spark, short, path), ranks)
    return found.union(matrix.low_rank_of_large(cells.filter(F.col("matrix_id").isin(large)), ranks)) if large else found


def cyclic_shift_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every grid shifted one row down and one column left, cyclically."""
    return grids.roll(life_cells(spark, root), 1, -1)


def life_neighbour_counts(spark: SparkSession, root: str) -> DataFrame:
    """Live neighbours of every cell among the eight around it, wrapping."""
    return grids.neighbour_sums(life_cells(spark, root))


def simulate_game_of_life(spark: SparkSession, root: str) -> DataFrame:
    """Every grid after 100 generations of the Game of Life. The live cells of
    each generation are written beside it, as frames of an animation."""
    cells = life_cells(spark, root)
    frames = life.write_generations(cells, 100, f"{job_path(spark, root, 'life_frames')}/{uuid.uuid4().hex}")
    return life.cells_at(cells, frames, 100)
