"""Products and truncated factorisations of matrices of any size, by square tiles.

Matrices are cells ``(matrix_id, i, j, v)``. Cells are packed into tiles of
``TILE`` rows and columns that meet on the inner index. A task multiplies two
tiles at a time and adds up products for the same place, so neither a matrix nor
a whole row of one is ever in one task.

``truncated_svd`` finds the leading singular directions by block subspace
iteration: a panel a little wider than the wanted rank is multiplied by the
matrix and its transpose in turn and made orthonormal again, until its singular
values stand still.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verst.functions.numbers import hashed_normal
from verst.storage import materialize

TILE = 128
#: Sums that a task holds before it hands them on.
HELD_TILES = 256
OVERSAMPLE = 10
MOST_STEPS = 200


def transpose(cells: DataFrame) -> DataFrame:
    return cells.select("matrix_id", F.col("j").cast("long").alias("i"), F.col("i").alias("j"), "v")


def _packed(cells: DataFrame, outer: str, inner: str, name: str) -> DataFrame:
    """One row per tile: matrix_id, _k (tile number along ``inner``), the one along
    ``outer``, and arrays of places and values."""

    def tile(column: str) -> Column:
        return F.floor(F.col(column) / TILE).cast("long")

    keyed = cells.select(
        "matrix_id", tile(inner).alias("_k"), tile(outer).alias(f"_{name}_tile"),
        F.struct((F.col(outer) % TILE).cast("int").alias("o"), (F.col(inner) % TILE).cast("int").alias("k"), F.col("v").cast("double").alias("v")).alias("_c"),
    )
    # Tiles stay where their cells went, ready to be joined on the inner index.
    return keyed.repartition("matrix_id", "_k").groupBy("matrix_id", "_k", f"_{name}_tile").agg(F.collect_list("_c").alias(name))


def _dense_tiles(column: pa.Array) -> Iterator[np.ndarray]:
    """Each tile as an array of outer by inner index."""
    flat, ends = column.flatten(), np.cumsum(column.value_lengths().to_numpy())
    outer, inner, values = (flat.field(n).to_numpy() for n in ("o", "k", "v"))
    for first, last in zip([0, *ends[:-1].tolist()], ends.tolist()):
        tile = np.zeros((int(outer[first:last].max()) + 1, TILE))
        tile[outer[first:last], inner[first:last]] = values[first:last]
        yield tile


def _multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[tuple[int, int, int], np.ndarray] = {}

    def sums() -> Iterator[pa.RecordBatch]:
        for (matrix_id, row, column), tile in held.items():
            i, j = np.indices(tile.shape)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(tile.size, matrix_id)), pa.array(i.ravel() + row * TILE), pa.array(j.ravel() + column * TILE), pa.array(tile.ravel())],
                ["matrix_id", "i", "j", "v"],
            )
        held.clear()

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = zip(*(batch.column(c).to_pylist() for c in ("matrix_id", "_a_tile", "_b_tile")))
        for key, a, b in zip(keys, _dense_tiles(batch.column("a")), _dense_tiles(batch.column("b"))):
            product = a @ b.T
            known = held.get(key)
            if known is not None and known.shape != product.shape:  # tiles with cells left out
                shape = np.maximum(known.shape, product.shape)
                known, product = (np.pad(t, [(0, n - m) for n, m in zip(shape, t.shape)]) for t in (known, product))
            held[key] = product if known is None else known + product
            if len(held) > HELD_TILES:
                yield from sums()
    yield from sums()


def multiply(a: DataFrame, b: DataFrame) -> DataFrame:
    """The product of each pair of matrices with the same id, as cells. Cells that
    are left out count as zero."""
    pairs = _packed(a, "i", "j", "a").join(_packed(b, "j", "i", "b"), ["matrix_id", "_k"])
    partial = pairs.select("matrix_id", "_a_tile", "_b_tile", "a", "b").mapInArrow(_multiply, "matrix_id long, i long, j long, v double")
    return partial.groupBy("matrix_id", "i", "j").agg(F.sum("v").alias("v"))


def _orthonormal(panel: DataFrame) -> DataFrame:
    """Orthonormal columns that span those of a narrow panel, from its small Gram matrix.

    Columns that depend on others are left out. A second pass removes what rounding leaves.
    """
    for _ in range(2):
        gram = multiply(transpose(panel), panel)
        panel = materialize(multiply(panel, gram.groupBy("matrix_id").applyInArrow(_inverse_root, "matrix_id long, i long, j long, v double")))
    return panel


def _small(table: pa.Table) -> np.ndarray:
    i, j = table.column("i").to_numpy(), table.column("j").to_numpy()
    out = np.zeros((int(i.max()) + 1, int(j.max()) + 1))
    out[i, j] = table.column("v").to_numpy()
    return out


def _cells(matrix_id: int, a: np.ndarray) -> pa.Table:
    i, j = np.indices(a.shape)
    return pa.table({"matrix_id": np.full(a.size, matrix_id), "i": i.ravel(), "j": j.ravel(), "v": a.ravel()})


def _directions(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a Gram matrix, greatest first, without those that are only rounding."""
    values, vectors = np.linalg.eigh(_small(table))
    kept = values > max(values[-1], 0) * len(values) * np.finfo(float).eps
    return values[kept][::-1], vectors[:, kept][:, ::-1]


def _inverse_root(table: pa.Table) -> pa.Table:
    values, vectors = _directions(table)
    return _cells(table.column("matrix_id")[0].as_py(), vectors / np.sqrt(values))


def truncated_svd(cells: DataFrame, rank: int, tolerance: float = 1e-9) -> tuple[DataFrame, DataFrame]:
    """The ``rank`` greatest singular values of each matrix, ``(matrix_id, pos,
    sigma)``, and their right singular vectors as cells ``(matrix_id, i, j, v)``,
    vector ``j`` in column j. Values that are zero but for rounding are left out.

    The panel is as tall as a matrix has columns; only products of the panel with
    itself, ``rank`` plus a few wide, are decomposed in one task.
    """
    cells = materialize(cells.select("matrix_id", "i", F.col("j").cast("long").alias("j"), "v"))
    flipped = transpose(cells)
    columns = cells.select("matrix_id", F.col("j").alias("i")).distinct()
    panel = columns.withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(rank + OVERSAMPLE - 1)).cast("array<long>")))
    panel = _orthonormal(panel.withColumn("v", hashed_normal("i", "j")))
    before: dict[tuple[int, int], float] = {}
    for _ in range(MOST_STEPS):
        image = materialize(multiply(cells, panel))
        gram = materialize(multiply(transpose(image), image))  # rank + a few, squared, for each matrix
        turned = gram.groupBy("matrix_id").applyInArrow(_ritz, "matrix_id long, i long, j long, v double, sigma double")
        turned = materialize(turned)
        sigma = turned.filter((F.col("i") == 0) & (F.col("j") < rank)).select("matrix_id", F.col("j").cast("int").alias("pos"), "sigma")
        now = {(m, pos): value for m, pos, value in sigma.collect()}
        largest = {m: value for (m, pos), value in now.items() if pos == 0}
        moved = max((abs(value - before.get(key, 0.0)) / largest[key[0]] for key, value in now.items()), default=0.0)
        if moved <= tolerance and now.keys() == before.keys():
            break
        before = now
        panel = _orthonormal(multiply(flipped, image))
    vectors = multiply(panel, turned.drop("sigma")).filter(F.col("j") < rank)
    return sigma, vectors


def _ritz(table: pa.Table) -> pa.Table:
    """Turns the panel into singular vectors, with the singular value of each column."""
    values, vectors = _directions(table)
    out = _cells(table.column("matrix_id")[0].as_py(), vectors)
    return out.append_column("sigma", pa.array(np.sqrt(values)[out.column("j").to_numpy()]))


def approximate(cells: DataFrame, vectors: DataFrame, rank: int) -> DataFrame:
    """The best approximation of the given rank: ``A V V^T`` with the leading right singular vectors."""
    leading = vectors.filter(F.col("j") < rank)
    return multiply(multiply(cells, leading), transpose(leading))
