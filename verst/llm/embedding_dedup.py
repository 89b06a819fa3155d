"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

Vectors with equal labels and lengths form a group. Rotations learnt on a
bounded sample turn each vector into balanced bits: codes alternate with the
orthogonal matrix that fits them best. Every few bits of a code are the key of a
hash table, more of them for larger groups, so that buckets stay small. Vectors
that share a key are compared by the bits in which their codes differ; only
those with a close partner are fetched, and their cosine in double precision
decides.

How many tables that takes, and how many bits may differ, depends on the cosine
and on how much the vectors have in common. So rotations are added until pairs
planted in the sample at just that cosine all meet. Where they never do, all
pairs of the group are compared.

Equal vectors are one class with a count. Buckets are compared in blocks of
bounded size, and a pair that several tables find counts in the first of them
only. Defined results: vectors that are null, empty, all zero or hold a null or
non-finite component, and rows without a label, link with nothing; rows without
an id only link with equal vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from verst.llm.links import (
    by_cell,
    cells,
    comparable,
    connected_components,
    local_roots,
    saved,
    spans,
    whole_cells,
)
from verst.sources.tables import read_table

BITS = 64
#: The rotation is learnt from so many vectors at most, chosen by a hash of their id.
SAMPLE_ROWS = 16384
ROUNDS = 50
#: So many rotations, of eight tables each, are tried before all pairs are compared.
MOST_ROTATIONS = 16
#: Pairs planted to try the tables, at least.
PLANTED_PAIRS = 8192
BLOCK = 1024
#: Bits of a table's key: as many as bring a group's buckets down to about a block, within these bounds.
LEAST_KEY_BITS, MOST_KEY_BITS = 8, 16


class Tables(NamedTuple):
    """How vectors of one length become table keys, and in how many bits close ones differ."""

    centre: np.ndarray
    projection: np.ndarray
    key_bits: int
    radius: int


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learn_rotation(vectors: np.ndarray, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Centre and projection to 64 signs. Short vectors get several rotations."""
    rng = np.random.default_rng(seed)
    centre = vectors.mean(axis=0)
    moved = vectors - centre
    _, axes = np.linalg.eigh(moved.T @ moved)
    axes = axes[:, ::-1][:, :BITS]
    reduced, found = moved @ axes, []
    while sum(r.shape[1] for r in found) < BITS:
        rotation = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2))[0]
        for _ in range(ROUNDS):
            left, _, right = np.linalg.svd(np.where(reduced @ rotation > 0, 1.0, -1.0).T @ reduced)
            rotation = (left @ right).T
        found.append(axes @ rotation)
    return centre, np.concatenate(found, axis=1)[:, :BITS]


def encode(vectors: np.ndarray, centre: np.ndarray, projection: np.ndarray, key_bits: int) -> np.ndarray:
    """One key per vector and table, made of the signs of ``key_bits`` projections."""
    signs = ((vectors - centre) @ projection > 0).reshape(len(vectors), -1, key_bits)
    return np.packbits(signs, axis=2, bitorder="little").astype(np.uint16) @ np.array([1, 256], np.uint16)[: -(-key_bits // 8)]


def plant(vectors: np.ndarray, cosine: float, seed: int = 1) -> np.ndarray:
    """For each vector one at the given cosine to it: half lean towards another vector, half anywhere."""
    towards = np.random.default_rng(seed).normal(size=vectors.shape)
    towards[::2] = np.roll(vectors, 1, axis=0)[::2] + 1e-6 * towards[::2]
    towards -= np.einsum("ij,ij->i", towards, vectors)[:, None] * vectors
    length = np.maximum(np.linalg.norm(towards, axis=1, keepdims=True), 1e-300)
    return cosine * vectors + np.sqrt(max(0.0, 1 - cosine**2)) * towards / length


def learn_tables(vectors: np.ndarray, cosine: float, key_bits: int = LEAST_KEY_BITS) -> Tables | None:
    """As many tables as planted pairs need to meet; None if they never do."""
    vectors = vectors[np.resize(np.arange(len(vectors)), max(len(vectors), PLANTED_PAIRS))]
    near, found = plant(vectors, cosine), []
    apart, distance = np.ones(len(vectors), bool), np.zeros(len(vectors), int)
    while apart.any():
        if len(found) == MOST_ROTATIONS:
            return None
        centre, projection = learn_rotation(vectors, len(found) + 1)
        projection = projection[:, : BITS // key_bits * key_bits]
        odd = encode(vectors, centre, projection, key_bits) ^ encode(near, centre, projection, key_bits)
        apart &= (odd != 0).all(axis=1)
        distance += np.bitwise_count(odd).sum(axis=1, dtype=int)
        found.append(projection)
    return Tables(centre, np.concatenate(found, axis=1), key_bits, int(distance.max()))


def _coded(learnt: dict[tuple[int, int], Tables]):
    """Codes of vectors by the tables learnt for their length and key size."""

    @F.arrow_udf("struct<code:binary,radius:int>")
    def code(embedding: pa.Array, key_bits: pa.Array) -> pa.Array:
        sizes, bits = embedding.value_lengths().to_numpy(), key_bits.to_numpy()
        flat, ends = embedding.flatten().to_numpy(), np.cumsum(sizes)
        codes, radius = [b""] * len(sizes), np.zeros(len(sizes), np.int32)
        for (size, own_bits), tables in learnt.items():
            rows = np.flatnonzero((sizes == size) & (bits == own_bits))
            if len(rows):
                vectors = unit(flat[(ends[rows] - size)[:, None] + np.arange(size)])
                radius[rows] = tables.radius
                for row, own in zip(rows.tolist(), encode(vectors, tables.centre, tables.projection, own_bits)):
                    codes[row] = own.tobytes()
        return pa.StructArray.from_arrays([pa.array(codes, pa.binary()), pa.array(radius)], ["code", "radius"])

    return code


def has_close_code(cell: np.ndarray, side: np.ndarray, place: np.ndarray, radius: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Which rows, sorted by cell, have a partner there whose code differs in
    ``radius`` bits at most and shares no earlier table with theirs."""
    close = np.zeros(len(cell), bool)
    last = np.searchsorted(cell, cell, side="right")
    i, ahead = np.arange(len(cell)), 1
    while len(i := i[i + ahead < last[i]]):
        a = i[(side[i] == 0) | (side[i] != side[i + ahead])]
        odd = codes[a] ^ codes[a + ahead]
        near = np.flatnonzero(np.bitwise_count(odd).sum(axis=1) <= radius[a])
        near = near[(odd[near] == 0).argmax(axis=1) == place[a[near]]]
        close[a[near]] = close[a[near] + ahead] = True
        ahead += 1
    return close


def _candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the members of each cell that have a close partner; all where there are no tables."""
    for table in whole_cells(batches):
        code = table.column("code").combine_chunks()
        sizes = pc.binary_length(code).to_numpy()
        columns = [table.column(c).to_numpy() for c in ("cell", "side", "place", "radius")]
        kept = sizes == 0
        for size in np.unique(sizes[~kept]).tolist():
            rows = np.flatnonzero(sizes == size)
            codes = np.frombuffer(b"".join(code.take(pa.array(rows)).to_pylist()), np.uint16).reshape(len(rows), -1)
            kept[rows] = has_close_code(*(c[rows] for c in columns), codes)
        yield from table.filter(pa.array(kept)).to_batches()


def _compare(cosine: float):
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            ids, side, copies, place = (table.column(c).to_numpy() for c in ("rep", "side", "copies", "place"))
            codes = table.column("code").to_pylist()
            embedding = table.column("embedding").combine_chunks()
            flat, ends = embedding.flatten().to_numpy(), np.cumsum(embedding.value_lengths().to_numpy())
            out: tuple[list, ...] = ([], [], [])
            for first, last in spans(table.column("cell").to_numpy()):
                vectors = unit(flat[ends[first - 1] if first else 0 : ends[last - 1]].reshape(last - first, -1))
                order = np.argsort(ids[first:last], kind="stable")
                vectors, at, n = vectors[order], side[first:last][order], copies[first:last][order]
                code = np.frombuffer(b"".join(codes[first:last]), np.uint16).reshape(last - first, len(codes[first]) // 2)[order]
                left, right = [], []
                for row in range(0, len(order), 256):
                    dots = vectors[row : row + 256] @ vectors.T
                    i, j = np.nonzero((dots >= cosine - 1e-9) & comparable(at, row, min(row + 256, len(order))))
                    close = dots[i, j]
                    i += row
                    edge = np.flatnonzero(close < cosine + 1e-9)  # summed in the same order in every cell
                    close[edge] = np.einsum("ij,ij->i", vectors[i[edge]], vectors[j[edge]])
                    fresh = (close >= cosine) & ~(code[i, : place[first]] == code[j, : place[first]]).any(axis=1)
                    left.append(i[fresh])
                    right.append(j[fresh])
                i, j = np.concatenate(left), np.concatenate(right)
                links = np.bincount(i, n[j], len(order)) + np.bincount(j, n[i], len(order))
                hit = np.flatnonzero(links)
                own = ids[first:last][order]
                for column, values in zip(out, (own[hit], links[hit].astype(np.int64), own[local_roots(len(order), i, j)[hit]])):
                    column.append(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], ["rep", "links", "root"])

    return compare


def link_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """vec_id, n_links, component_id and kept for each of ``vectors(vec_id,
    embedding, label)``; only vectors with equal labels are compared."""
    usable = F.expr(
        "label is not null and size(embedding) > 0"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        " and exists(embedding, x -> x <> 0)"
    )
    keyed = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding",
        F.when(usable, F.struct(F.xxhash64("label", "embedding"), F.xxhash64(F.lit(1), "embedding", "label"))).alias("key"),
    )
    classes = saved(
        keyed.where("key is not null").groupBy("key")
        .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.first("label").alias("label"),
             F.first("embedding").alias("embedding"))
    )
    groups = classes.where("rep is not null").withColumn("n", F.size("embedding")).withColumn("group", F.xxhash64("label", "n"))
    wanted_bits = F.ceil(F.log2(F.col("members") / BLOCK))
    sizes = saved(
        groups.groupBy("group", "n").agg(F.count("*").alias("members")).where("members > 1")
        .select("group", "n", F.least(F.greatest(wanted_bits, F.lit(LEAST_KEY_BITS)), F.lit(MOST_KEY_BITS)).cast("int").alias("key_bits"))
    )
    learnt = {}
    for size, key_bits in sizes.select("n", "key_bits").distinct().collect():
        alike = sizes.where((F.col("n") == size) & (F.col("key_bits") == key_bits)).select("group")
        members = groups.where(F.col("n") == size).join(alike, "group", "left_semi")
        sample = members.select("embedding").orderBy(F.xxhash64("rep"), "rep").limit(SAMPLE_ROWS).toArrow().column(0)
        tables = learn_tables(unit(sample.combine_chunks().flatten().to_numpy().reshape(-1, size)), cosine, key_bits)
        if tables:
            learnt[size, key_bits] = tables
    coded = saved(
        groups.join(sizes.select("group", "key_bits"), "group")
        .select("key", "group", _coded(learnt)("embedding", "key_bits").alias("own")).select("key", "group", "own.*")
    )
    buckets = coded.select(
        "*", F.explode(F.sequence(F.lit(0), F.greatest(F.expr("length(code) div 2"), F.lit(1)) - 1).cast("array<int>")).alias("place"),
    ).withColumn("bucket", F.xxhash64("group", "place", F.expr("substring(code, 2 * place + 1, 2)"))).drop("group")
    members = by_cell(cells(buckets, "bucket", "key", BLOCK))
    near = members.mapInArrow(_candidates, members.schema).join(groups.select("key", "rep", "copies", "embedding"), "key")
    found = saved(by_cell(near.drop("key", "radius")).mapInArrow(_compare(cosine), "rep long, links long, root long"))
    joined = connected_components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    named = (
        classes.select("key", "rep", "copies")
        .join(found.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left")
        .join(joined.withColumnRenamed("id", "rep"), "rep", "left")
        .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                F.coalesce("component", "rep").alias("component"))
    )
    return keyed.select("vec_id", "key").join(named, "key", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def mark_near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all embeddings at cosine 0.93 or more."""
    return link_vectors(read_table(spark, root, "embeddings"))
