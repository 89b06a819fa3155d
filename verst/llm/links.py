"""Comparing the members of groups of any size, and joining links into components.

A group is cut into blocks of bounded size and every pair of blocks becomes a
cell, so no task holds a whole group. A cell reports one row per member at
most, never its pairs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from verst.storage import shared_root

FILTER_BITS = 1 << 26


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` once into the session's shared folder and read it back, so
    later steps neither recompute it nor depend on the executors that made it."""
    path = f"{shared_root(df.sparkSession)}/verst/stages/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def may_be_in(ids: DataFrame, column: str) -> Column:
    """A test of ``column`` that every id of the one-column table ``ids`` passes, and few others.

    A bit map of fixed size travels to all tasks, so rows that a join would
    drop need not be shuffled for it. With very many ids more rows pass; the
    join that follows decides.
    """
    (name,) = ids.columns
    bit = F.pmod(F.xxhash64(F.col(name).cast("long")), F.lit(FILTER_BITS))
    words = ids.select(bit.alias("b")).groupBy(F.shiftright("b", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(b % 64 as int))")).alias("bits")
    ).toArrow()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[words.column("at").to_numpy()] = words.column("bits").to_numpy()

    @F.arrow_udf("boolean")
    def test(bits: pa.Array) -> pa.Array:
        at = bits.to_numpy()
        return pa.array(((table[at >> 6] >> (at & 63)) & 1).astype(bool))

    return test(F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(FILTER_BITS)))


def cells(rows: DataFrame, group: str, member: str, block_rows: int) -> DataFrame:
    """Deal the rows of groups with two members or more into comparison cells.

    Adds ``cell``, and ``side``: 0 where all members of the cell are compared
    with each other, 1 and 2 where only members of different sides are.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / block_rows).cast("int")
    return (
        rows.join(sizes, group)
        .withColumn("_blocks", blocks)
        .withColumn("_own", F.pmod(F.xxhash64(member), "_blocks").cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("cell", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")))
        .withColumn("side", F.expr("case when _own = _other then 0 when _own < _other then 1 else 2 end"))
        .drop(group, "_n", "_blocks", "_own", "_other")
    )


def by_cell(df: DataFrame) -> DataFrame:
    return df.repartition("cell").sortWithinPartitions("cell")


def whole_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``cell`` so that no cell is cut in two."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cell = batch.column("cell").to_numpy()
        cut = int(np.searchsorted(cell, cell[-1]))
        if kept and cut == 0 and kept[-1].column("cell")[-1].as_py() == cell[-1]:
            kept.append(batch)
            continue
        if kept or cut:
            yield pa.Table.from_batches([*kept, batch.slice(0, cut)], batch.schema)
        kept = [batch.slice(cut)]
    if kept:
        yield pa.Table.from_batches(kept)


def spans(cell: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last position of each cell in a sorted column."""
    cuts = np.flatnonzero(np.diff(cell)) + 1
    yield from zip([0, *cuts.tolist()], [*cuts.tolist(), len(cell)])


def comparable(side: np.ndarray, first: int, last: int) -> np.ndarray:
    """Which members ``first:last`` of a cell meet which others, each pair once.

    Side 0 rows of a cell are alone in it; a cell of two blocks has sides 1
    and 2 only.
    """
    if side[0] == 0:
        return np.arange(first, last)[:, None] < np.arange(len(side))[None, :]
    return (side[first:last, None] == 1) & (side[None, :] == 2)


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For n members and links a-b: the smallest position each can reach."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def connected_components(links: DataFrame) -> DataFrame:
    """``links(a, b)`` to ``(id, component)``: for each linked id, the smallest
    id it can reach.

    Alternates two star contractions. The first hangs the larger neighbours of
    each id on its smallest one, the second does so with its smaller ones; the
    number of steps grows with the logarithm of the longest chain. Repeated
    links and links of an id to itself are allowed.
    """
    edges = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = large.where("u <> v")
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = saved(small.where("u <> v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = now
