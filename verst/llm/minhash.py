"""Near-duplicate documents by b-bit MinHash.

Each text becomes the set of its word shingles and keeps the minima of that set
under many hash functions. Whole minima form bands; two sets that agree in a
band become candidates. Only the low bits of every minimum are kept beyond
that, packed into four 64-bit words: counting equal fields, corrected for
fields that agree by chance, estimates the similarity of candidates cheaply.
What passes is confirmed on the full shingle sets.

Texts with equal sets are one class from the start, so a text copied a million
times costs no more than one. Within a class or band, members are compared in
blocks of bounded size and only links to a common member leave a task.

Defined results for odd input: null and empty texts, and texts without words,
have the empty set and are alone in their component; a text shorter than a
shingle has its whole word sequence as its only shingle; rows that repeat an
id count as texts of their own with the same id; rows without an id join the
component of an equal text that has one, else theirs is null. Very long texts
are read whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from verst.llm.links import (
    by_cell,
    cells,
    comparable,
    connected_components,
    local_roots,
    may_be_in,
    saved,
    spans,
    whole_cells,
)
from verst.llm.shingles import MinHash, shingle_sets, slices
from verst.sources.tables import read_table

BANDS, BAND_ROWS = 25, 5
FIELD_BITS, FIELDS_PER_WORD, WORDS = 2, 32, 4
SIGNATURE_BLOCK, SET_BLOCK = 2048, 384
#: Estimates within this distance below the threshold still go to the exact check: over four standard errors.
MARGIN = 0.2
COLUMN_CHUNK = 4096


def pack(minima: np.ndarray) -> list[int]:
    """The two low bits of each minimum, 32 fields to a signed 64-bit word."""
    fields = np.zeros(FIELDS_PER_WORD * WORDS, np.uint64)
    fields[: len(minima)] = minima & np.uint32(3)
    places = np.arange(FIELDS_PER_WORD, dtype=np.uint64) * np.uint64(FIELD_BITS)
    return np.bitwise_or.reduce(fields.reshape(WORDS, -1) << places, axis=1).view(np.int64).tolist()


def estimate(a: np.ndarray, b: np.ndarray, count: int = BANDS * BAND_ROWS) -> np.ndarray:
    """Similarity of packed signatures along the last axis.

    A share c = 1/4 of unequal minima agree in two bits by chance, so the share
    p of equal fields stands for (p - c) / (1 - c).
    """
    odd = a ^ b
    odd = (odd | (odd >> np.uint64(1))) & np.uint64(0x5555555555555555)
    equal = 1 - np.bitwise_count(odd).sum(axis=-1, dtype=np.int64) / count
    chance = 0.5**FIELD_BITS
    return (equal - chance) / (1 - chance)


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, size of the shingle set, its digest, packed low bits and bands."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minima_of = MinHash(BANDS * BAND_ROWS)
        weights = np.random.default_rng(2).integers(0, 1 << 63, BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            for part in slices(batch):
                out: tuple[list, ...] = ([], [], [], [])
                for shingles in shingle_sets(part.column("text"), shingle_words):
                    minima = minima_of(shingles)
                    out[0].append(len(shingles))
                    out[1].append(_digest(shingles))
                    out[2].append(pack(minima))
                    keyed = (minima.reshape(BANDS, BAND_ROWS) * weights).sum(axis=1, dtype=np.uint64)
                    keyed = (keyed ^ (keyed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + np.arange(BANDS, dtype=np.uint64)
                    out[3].append(keyed.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(out[0], pa.int64()), pa.array(out[1], pa.binary()),
                     pa.array(out[2], pa.list_(pa.int64())), pa.array(out[3], pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "digest", "bits", "bands"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sign, "doc_id long, n_shingles long, digest binary, bits array<long>, bands array<long>"
    )


def _digest(shingles: np.ndarray) -> bytes:
    import hashlib

    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _likely(threshold: float):
    """Per cell of signatures: links members to the first one that they may be similar to, directly or not."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            ids = table.column("rep").to_numpy()
            side = table.column("side").to_numpy()
            words = table.column("bits").combine_chunks().flatten().to_numpy().reshape(-1, WORDS).view(np.uint64)
            bounds = np.array(list(spans(table.column("cell").to_numpy())))
            twos = bounds[bounds[:, 1] - bounds[:, 0] == 2, 0]
            close = twos[estimate(words[twos], words[twos + 1]) >= threshold]
            a, b = [ids[close]], [ids[close + 1]]
            for first, last in bounds[bounds[:, 1] - bounds[:, 0] > 2].tolist():
                order = first + np.argsort(ids[first:last], kind="stable")
                own, at = words[order], side[order]
                left, right = [], []
                for row in range(0, len(order), 128):
                    i, j = np.nonzero(
                        comparable(at, row, min(row + 128, len(order)))
                        & (estimate(own[row : row + 128, None], own[None]) >= threshold)
                    )
                    left.append(i + row)
                    right.append(j)
                root = local_roots(len(order), np.concatenate(left), np.concatenate(right))
                moved = np.flatnonzero(root != np.arange(len(order)))
                a.append(ids[order[root[moved]]])
                b.append(ids[order[moved]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return compare


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sorted sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column = np.cumsum(shared) - 1
    kept = shared[place]
    owner, column = owner[kept], column[place[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(shared.sum()), COLUMN_CHUNK):
        first, last = np.searchsorted(column, (at, at + COLUMN_CHUNK))
        present = np.zeros((len(sets), COLUMN_CHUNK), np.float32)
        present[owner[first:last], column[first:last] - at] = 1
        out += present @ present.T
    return out


def _similar(percent: int):
    """Per cell of shingle sets: links members whose similarity reaches ``percent``."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            ids = table.column("doc_id").to_numpy()
            side = table.column("side").to_numpy()
            packed = table.column("shingles")
            a, b = [ids[:0]], [ids[:0]]
            for first, last in spans(table.column("cell").to_numpy()):
                order = first + np.argsort(ids[first:last], kind="stable")
                sets = [np.frombuffer(packed[i].as_py(), np.uint64) for i in order.tolist()]
                size = np.array([len(s) for s in sets])
                both = overlaps(sets).astype(np.int64)
                linked = 100 * both >= percent * (size[:, None] + size[None, :] - both)
                i, j = np.nonzero(linked & comparable(side[order], 0, len(order)))
                root = local_roots(len(order), i, j)
                moved = np.flatnonzero(root != np.arange(len(order)))
                a.append(ids[order[root[moved]]])
                b.append(ids[order[moved]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return compare


def full_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Every text's sorted distinct shingles as packed 64-bit hashes."""

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = [s.tobytes() for s in shingle_sets(part.column("text"), shingle_words)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("cluster"), pa.array(sets, pa.binary())],
                    ["doc_id", "cluster", "shingles"],
                )

    return docs.mapInArrow(build, "doc_id long, cluster long, shingles binary")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest doc_id that links lead to)
    and kept (whether that is the document itself) for each of ``docs(doc_id,
    text)``; other columns are ignored.

    Two documents are linked when their sets share at least ``percent`` in a
    hundred of their union.
    """
    signed = saved(signatures(docs, shingle_words))
    classes = saved(
        signed.where("n_shingles > 0").groupBy("digest")
        .agg(F.min("doc_id").alias("rep"), F.first("bits").alias("bits"), F.first("bands").alias("bands"))
    )
    banded = classes.where("rep is not null").select("rep", "bits", F.explode("bands").alias("band"))
    likely = by_cell(cells(banded, "band", "rep", SIGNATURE_BLOCK)).mapInArrow(
        _likely(percent / 100 - MARGIN), "a long, b long"
    )
    clusters = saved(connected_components(likely))
    clusters = clusters.union(clusters.select(F.col("component").alias("id"), "component").distinct())
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    chosen = texts.where(may_be_in(clusters.select("id"), "doc_id")).join(clusters.select(F.col("id").alias("doc_id"), F.col("component").alias("cluster")), "doc_id")
    # Repeated rows would only meet themselves.
    sets = saved(full_sets(chosen.select("doc_id", "cluster", "text").distinct(), shingle_words))
    confirmed = by_cell(cells(sets, "cluster", "doc_id", SET_BLOCK)).mapInArrow(_similar(percent), "a long, b long")
    joined = connected_components(confirmed)
    named = classes.select("digest", "rep").join(joined, F.col("rep") == F.col("id"), "left")
    named = named.select("digest", F.coalesce("component", "rep").alias("component_id"))
    return signed.select("doc_id", "n_shingles", "digest").join(
        named, "digest", "left"
    ).select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def mark_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents alike in at least 80% of their two-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), shingle_words=2)
