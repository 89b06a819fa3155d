"""Dense matrices stored as cells ``(matrix_id, i, j, v)``.

Reductions are plain two-level aggregations. Products and factorisations
work on row blocks: Spark groups the cells of each block of rows, NumPy does
the dense arithmetic inside the task, and Spark combines the per-block
results. No matrix is ever gathered whole into one task or the driver:

* ``matmul`` and ``gram`` add up products of square tiles.
* ``factorize`` is a tall-skinny QR (TSQR): each block is reduced to its
  triangular factor ``R_b``, the R factors are merged in a tree of QR steps,
  and only the final small ``n x n`` stack is decomposed by SVD. Wide
  matrices are transposed first, so ``n`` is always the smaller dimension.
* Left factors and low-rank approximations are computed block by block from
  the right singular vectors: ``U_b = A_b V S^+`` and ``A_b V_k V_k^T``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verst.operators.tiles import approximate, multiply, transpose, truncated_svd

# Cells handed to one NumPy call (about 2 MB of doubles).
BLOCK_CELLS = 1 << 18
# R factors merged per QR step of the reduction tree.
FAN_IN = 32
# Matrices whose shorter side is longer than this are approximated by block iteration.
LONGEST_SIDE = 2048
# Ranks of the low-rank approximations.
LOW_RANKS = (100, 50, 25, 20, 10)


def _div(a, b):
    """Integer division of non-negative columns or numbers."""
    a = a if not isinstance(a, int) else F.lit(a)
    b = b if not isinstance(b, int) else F.lit(b)
    return F.floor(a / b).cast("long")


def column_stats(cells: DataFrame) -> DataFrame:
    """Per (matrix, column): cell count, whether all cells are zero (-0.0
    counts as zero), the column sum and its diagonal cell."""
    return cells.groupBy("matrix_id", "j").agg(
        F.count("*").alias("_n"),
        F.bool_and(F.col("v") == 0).alias("_zero"),
        F.sum("v").alias("_sum"),
        F.sum(F.when(F.col("i") == F.col("j"), F.col("v"))).alias("_diag"),
    )


def reductions(cells: DataFrame) -> DataFrame:
    """Shape, mean, trace and zero-column flag per dense matrix."""
    per_col = column_stats(cells)
    return per_col.groupBy("matrix_id").agg(
        F.max("_n").cast("bigint").alias("n_rows"),
        F.count("*").cast("bigint").alias("n_cols"),
        (F.sum("_sum") / F.sum("_n")).alias("mean"),
        F.coalesce(F.sum("_diag"), F.lit(0.0)).alias("trace"),
        F.bool_or("_zero").alias("has_zero_column"),
    )


def zero_columns(cells: DataFrame) -> DataFrame:
    return column_stats(cells).filter(F.col("_zero")).select("matrix_id", "j")


def fill_column(cells: DataFrame, value: float = 0.0, column: int | None = None) -> DataFrame:
    """Set every cell of one column of each matrix to ``value``: of ``column``,
    or else of the middle one, ``floor(n_cols / 2)``. Matrices without that
    column stay as they are."""
    if column is not None:
        filled = F.when(F.col("j") == column, F.lit(value).cast("double")).otherwise(F.col("v"))
        return cells.select("matrix_id", "i", "j", filled.alias("v"))
    middle = cells.groupBy("matrix_id").agg(
        F.floor(F.count_distinct("j") / 2).cast("int").alias("_j0")
    )
    return cells.join(middle, "matrix_id").select(
        "matrix_id", "i", "j",
        F.when(F.col("j") == F.col("_j0"), F.lit(value).cast("double")).otherwise(F.col("v")).alias("v"),
    )


def matmul(a: DataFrame, b: DataFrame) -> DataFrame:
    """Product of cell tables with matching ``matrix_id``, ``c(i, l) = sum_j
    a(i, j) * b(j, l)``, tile by tile. Cells absent from either side count as zero."""
    return multiply(a, b).select("matrix_id", "i", F.col("j").cast(b.schema["j"].dataType).alias("j"), "v")


def shapes(cells: DataFrame) -> DataFrame:
    """Rows and columns of each dense, 0-based matrix."""
    return cells.groupBy("matrix_id").agg(
        (F.max("i") + 1).cast("long").alias("n_rows"), (F.max("j") + 1).cast("long").alias("n_cols")
    )


def _dense(pdf: pd.DataFrame, first_row: int, n_cols: int, r: str = "_r", c: str = "_c") -> np.ndarray:
    local = pdf[r].to_numpy() - first_row
    a = np.zeros((int(local.max()) + 1, n_cols))
    a[local, pdf[c].to_numpy()] = pdf["v"].to_numpy(dtype=float)
    return a


def gram(cells: DataFrame) -> DataFrame:
    """``A^T A`` per matrix: products of tiles summed by ``(matrix_id, j, l)``."""
    return multiply(transpose(cells), cells).select(
        "matrix_id", F.col("i").cast("int").alias("j"), F.col("j").cast("int").alias("l"), F.col("v").alias("g")
    )


def oriented(cells: DataFrame, key: str = "matrix_id") -> DataFrame:
    """Cells with rows along the longer side: ``_r``, ``_c``, ``_nr >= _nc``,
    ``_t`` (transposed) and the row block ``_block`` of each cell."""
    sh = shapes(cells)
    wide = F.col("n_cols") > F.col("n_rows")
    block_rows = F.greatest(F.lit(1), _div(BLOCK_CELLS, F.least("n_rows", "n_cols")))
    meta = sh.select(
        "matrix_id",
        wide.alias("_t"),
        F.greatest("n_rows", "n_cols").alias("_nr"),
        F.least("n_rows", "n_cols").cast("int").alias("_nc"),
        block_rows.alias("_block_rows"),
    )
    joined = cells.join(meta, "matrix_id")
    r = F.when(F.col("_t"), F.col("j").cast("long")).otherwise(F.col("i").cast("long"))
    c = F.when(F.col("_t"), F.col("i").cast("int")).otherwise(F.col("j").cast("int"))
    return joined.select(
        "matrix_id", r.alias("_r"), c.alias("_c"), F.col("v").cast("double").alias("v"),
        "_t", "_nr", "_nc", "_block_rows", _div(r, F.col("_block_rows")).alias("_block"),
    )


_R_SCHEMA = "matrix_id long, _block long, _row int, _vals array<double>, _nc int"


def _qr_cells(pdf: pd.DataFrame) -> pd.DataFrame:
    n_cols = int(pdf["_nc"].iloc[0])
    block = int(pdf["_block"].iloc[0])
    a = _dense(pdf, block * int(pdf["_block_rows"].iloc[0]), n_cols)
    return _r_frame(pdf["matrix_id"].iloc[0], block, np.linalg.qr(a, mode="r"), n_cols)


def _r_frame(matrix_id, block: int, r: np.ndarray, n_cols: int) -> pd.DataFrame:
    return pd.DataFrame(
        {"matrix_id": matrix_id, "_block": block, "_row": np.arange(r.shape[0]), "_vals": list(r), "_nc": n_cols}
    )


def _stacked(pdf: pd.DataFrame) -> np.ndarray:
    ordered = pdf.sort_values(["_block", "_row"])
    return np.vstack([np.asarray(v, dtype=float) for v in ordered["_vals"]])


def _qr_merge(pdf: pd.DataFrame) -> pd.DataFrame:
    block = int(pdf["_block"].min()) // FAN_IN
    return _r_frame(pdf["matrix_id"].iloc[0], block, np.linalg.qr(_stacked(pdf), mode="r"), int(pdf["_nc"].iloc[0]))


def _svd_of_stack(pdf: pd.DataFrame) -> pd.DataFrame:
    _, s, vt = np.linalg.svd(_stacked(pdf), full_matrices=False)
    return pd.DataFrame({"matrix_id": [pdf["matrix_id"].iloc[0]], "sigma": [s], "vt": [vt.ravel()]})


def factorize(cells_oriented: DataFrame, max_blocks: int) -> DataFrame:
    """Singular values (descending) and right singular vectors of every
    oriented matrix: ``(matrix_id, sigma array, vt array)``, ``vt`` being the
    ``n x n`` matrix ``V^T`` flattened by rows.

    ``max_blocks`` (the most row blocks any matrix has) sets how many QR
    merge levels the tree needs so that the last stack has at most
    ``FAN_IN`` factors.
    """
    r = cells_oriented.groupBy("matrix_id", "_block").applyInPandas(_qr_cells, _R_SCHEMA)
    blocks = max_blocks
    while blocks > FAN_IN:
        r = r.withColumn("_group", _div(F.col("_block"), FAN_IN)).groupBy("matrix_id", "_group").applyInPandas(
            _qr_merge, _R_SCHEMA
        )
        blocks = -(-blocks // FAN_IN)
    return r.groupBy("matrix_id").applyInPandas(
        _svd_of_stack, "matrix_id long, sigma array<double>, vt array<double>"
    )


def max_row_blocks(cells_oriented: DataFrame) -> int:
    """The most row blocks of any matrix (one small aggregate)."""
    row = cells_oriented.agg(F.max(F.col("_nr") / F.col("_block_rows")).alias("m")).first()
    return int(np.ceil(row.m)) if row and row.m is not None else 1


def _with_factors(cells_oriented: DataFrame, factors: DataFrame):
    # Fresh column identities: this side is derived from the cells themselves.
    blocks = cells_oriented.select(
        F.col("matrix_id").alias("_m"), F.col("_block").alias("_b")
    ).distinct()
    per_block = blocks.join(factors, blocks["_m"] == factors["matrix_id"]).select(
        F.col("_m").alias("matrix_id"), F.col("_b").alias("_block"), "sigma", "vt"
    )
    return cells_oriented.groupBy("matrix_id", "_block").cogroup(per_block.groupBy("matrix_id", "_block"))


def _right_vectors(f: pd.DataFrame, n_cols: int) -> tuple[np.ndarray, np.ndarray]:
    sigma = np.asarray(f["sigma"].iloc[0], dtype=float)
    v = np.asarray(f["vt"].iloc[0], dtype=float).reshape(len(sigma), n_cols).T
    return sigma, v


def _left_block(cells: pd.DataFrame, f: pd.DataFrame) -> pd.DataFrame:
    n_cols = int(cells["_nc"].iloc[0])
    first = int(cells["_block"].iloc[0]) * int(cells["_block_rows"].iloc[0])
    a = _dense(cells, first, n_cols)
    sigma, v = _right_vectors(f, n_cols)
    tol = (sigma[0] if len(sigma) else 0.0) * max(a.shape[0], n_cols) * np.finfo(float).eps
    inv = np.where(sigma > tol, 1.0 / np.where(sigma > tol, sigma, 1.0), 0.0)
    u = (a @ v) * inv
    rows, pos = np.meshgrid(np.arange(u.shape[0]) + first, np.arange(u.shape[1]), indexing="ij")
    return pd.DataFrame({"matrix_id": cells["matrix_id"].iloc[0], "_r": rows.ravel(), "pos": pos.ravel(), "u": u.ravel()})


def left_vectors(cells_oriented: DataFrame, factors: DataFrame) -> DataFrame:
    """``U = A V S^+`` of the oriented matrix, block by block:
    ``(matrix_id, _r, pos, u)``. Columns of zero singular values are zero."""
    return _with_factors(cells_oriented, factors).applyInPandas(
        _left_block, "matrix_id long, _r long, pos int, u double"
    )


def _low_rank_block(ranks: Sequence[int]):
    def run(cells: pd.DataFrame, f: pd.DataFrame) -> pd.DataFrame:
        n_cols = int(cells["_nc"].iloc[0])
        first = int(cells["_block"].iloc[0]) * int(cells["_block_rows"].iloc[0])
        a = _dense(cells, first, n_cols)
        _, v = _right_vectors(f, n_cols)
        av = a @ v
        out = []
        rows, cols = np.meshgrid(np.arange(a.shape[0]) + first, np.arange(n_cols), indexing="ij")
        for k in ranks:
            kk = min(k, n_cols)
            approx = av[:, :kk] @ v[:, :kk].T
            out.append(pd.DataFrame({"k": k, "_r": rows.ravel(), "_c": cols.ravel(), "v": approx.ravel()}))
        frame = pd.concat(out, ignore_index=True)
        frame.insert(0, "matrix_id", cells["matrix_id"].iloc[0])
        return frame

    return run


def low_rank(cells_oriented: DataFrame, factors: DataFrame, ranks: Sequence[int] = LOW_RANKS) -> DataFrame:
    """Best rank-k approximations ``A V_k V_k^T`` for every k, with
    ``k' = min(k, rows, cols)``, mapped back to the original ``(i, j)``."""
    approx = _with_factors(cells_oriented, factors).applyInPandas(
        _low_rank_block(list(ranks)), "matrix_id long, k int, _r long, _c int, v double"
    )
    orientation = cells_oriented.select("matrix_id", "_t").distinct()
    back = approx.join(orientation, "matrix_id")
    return back.select(
        "matrix_id", "k",
        F.when(F.col("_t"), F.col("_c").cast("long")).otherwise(F.col("_r")).alias("i"),
        F.when(F.col("_t"), F.col("_r").cast("int")).otherwise(F.col("_c")).alias("j"),
        "v",
    )


def low_rank_of_large(cells: DataFrame, ranks: Sequence[int] = LOW_RANKS) -> DataFrame:
    """The same approximations for matrices that are large on both sides, from
    their leading singular directions only."""
    _, vectors = truncated_svd(cells, max(ranks))
    parts = [approximate(cells, vectors, k).select("matrix_id", F.lit(k).alias("k"), "i", F.col("j").cast("int").alias("j"), "v") for k in ranks]
    return reduce(DataFrame.union, parts)


def singular_values(factors: DataFrame) -> DataFrame:
    return factors.select("matrix_id", F.posexplode("sigma").alias("pos", "sigma"))


def factor_tables(
    cells_oriented: DataFrame, factors: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Thin ``U`` as ``(matrix_id, i, pos, u)`` and ``V^T`` as
    ``(matrix_id, pos, j, vt)`` in the original orientation."""
    orientation = cells_oriented.select("matrix_id", "_t", "_nc").distinct()
    left = left_vectors(cells_oriented, factors).join(orientation, "matrix_id")
    right = (
        factors.join(orientation, "matrix_id")
        .select("matrix_id", "_t", "_nc", F.posexplode("vt").alias("_k", "_x"))
        .select(
            "matrix_id", "_t",
            _div(F.col("_k"), F.col("_nc")).cast("int").alias("pos"),
            (F.col("_k") % F.col("_nc")).cast("long").alias("_c"),
            "_x",
        )
    )
    u = left.filter(~F.col("_t")).select("matrix_id", F.col("_r").alias("i"), "pos", F.col("u"))
    u = u.unionByName(
        right.filter(F.col("_t")).select("matrix_id", F.col("_c").alias("i"), "pos", F.col("_x").alias("u"))
    )
    vt = right.filter(~F.col("_t")).select("matrix_id", "pos", F.col("_c").cast("int").alias("j"), F.col("_x").alias("vt"))
    vt = vt.unionByName(
        left.filter(F.col("_t")).select("matrix_id", "pos", F.col("_r").cast("int").alias("j"), F.col("u").alias("vt"))
    )
    return u, vt
