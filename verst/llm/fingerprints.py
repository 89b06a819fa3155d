"""MinHash fingerprints of documents.

A fingerprint holds the minima of a text's five-word shingles under 64 universal
hash functions, as hexadecimal digits. The share of equal minima estimates the
Jaccard similarity of two texts. ``similar_groups`` finds documents alike in
whole: bands of their fingerprints meet in a join, and exact shingle sets decide.

``compare_with_neighbours`` also shows how far a fingerprint moves when half of
the text is replaced by that of the next document in descending id order. Texts
travel once, in ranges of ids; only the first document of each range goes to
the range before it as well.

Defined results: a null text is an empty one; texts without words share one
fingerprint; a text under five words has its whole sequence as its shingle; a
single document is its own neighbour.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from verst.llm.minhash import near_duplicates
from verst.llm.shingles import MinHash, shingle_sets, slices
from verst.sources.tables import read_table

MINIMA = 64
SHINGLE_WORDS = 5


def minima(texts: pa.Array) -> np.ndarray:
    """One row of 64 minima per text."""
    of = MinHash(MINIMA, seed=4)
    rows = [of(s) for s in shingle_sets(texts, SHINGLE_WORDS)]
    return np.array(rows, np.uint32).reshape(-1, MINIMA)


def as_hex(rows: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in rows.astype(">u4")]


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column."""

    @F.arrow_udf("string")
    def sign(texts: pa.Array) -> pa.Array:
        out: list[str] = []
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"])):
            out += as_hex(minima(part.column(0)))
        return pa.array(out, pa.string())

    return sign(text.cast("string"))


def similar_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of documents that share ``percent`` of their five-word shingles:
    banded signatures meet in a join and the full sets confirm each link."""
    return near_duplicates(docs, SHINGLE_WORDS, percent)


def _ranges(docs: DataFrame, parts: int) -> DataFrame:
    """Deal ``docs(doc_id, text)`` into ranges of descending ids.

    Adds ``part`` and ``guest``, true for the copy of the document that follows
    the range's last one. The driver sees two ids per range.
    """
    steps = [i / parts for i in range(1, parts)]
    cuts = np.unique(docs.approxQuantile("doc_id", steps, 0.1 / parts) if steps else []).astype(np.int64)

    def place(ids: pa.Array) -> pa.Array:
        held = ids.fill_null(np.iinfo(np.int64).min).to_numpy()
        return pa.array((len(cuts) - np.searchsorted(cuts, held, side="right")).astype(np.int32))

    part = F.arrow_udf(place, "int")("doc_id").alias("part")
    heads = sorted(docs.select("doc_id").groupBy(part).agg(F.max("doc_id")).collect())
    before = {head: heads[i - 1][0] for i, (_, head) in enumerate(heads)}

    @F.arrow_udf("array<int>")
    def parts_of(ids: pa.Array) -> pa.Array:
        pairs = zip(place(ids).to_pylist(), ids.to_pylist())
        return pa.array([[p, before[i]] if i in before else [p] for p, i in pairs], pa.list_(pa.int32()))

    return docs.select("doc_id", "text", F.posexplode(parts_of("doc_id")).alias("guest", "part"))


def compare_with_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprints of ``docs(doc_id, text)`` and of their edited texts, with likenesses.

    The edited text has its last half, rounded down, replaced by as many
    characters from the start of the next document, or all that it has.
    """

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for part in slices(batch):
                ids, texts, guests = (part.column(c).to_pylist() for c in ("doc_id", "text", "guest"))
                own = minima(part.column("text"))
                if last:
                    ids, texts, guests = [last[0], *ids], [last[1], *texts], [last[2], *guests]
                    own = np.concatenate([last[3], own])
                last = ids[-1], texts[-1], guests[-1], own[-1:]
                rows = [i for i in range(len(ids) - 1) if not guests[i]]
                sizes = [len(texts[i]) for i in rows]
                edited = pa.array(
                    [texts[i][: n - n // 2] + texts[i + 1][: n // 2] for i, n in zip(rows, sizes)], pa.string()
                )
                changed = minima(edited)
                at = np.array(rows, int)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[i] for i in rows], pa.int64()), pa.array(sizes, pa.int64()),
                     pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited.to_pylist()], pa.string()),
                     pa.array(as_hex(own[at]), pa.string()), pa.array(as_hex(changed), pa.string()),
                     pa.array((own[at] == changed).mean(axis=1)), pa.array((own[at] == own[at + 1]).mean(axis=1))],
                    ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
                )

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    whole = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return (
        _ranges(whole, parts)
        .repartition(parts, "part").sortWithinPartitions("part", "guest", F.desc("doc_id"))
        .mapInArrow(
            compare,
            "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
            " near_edited double, near_next double",
        )
    )


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, and of each with half its text replaced."""
    return compare_with_neighbours(read_table(spark, root, "documents"))
