"""Packing documents into training sequences of several permitted lengths.

Longer documents are cut at the greatest length; the pieces of a group of
documents are then placed longest first. Each goes into the open sequence that
it fills best. Where none has room, a new one opens with the length that costs
least per word it is likely to hold: a longer sequence costs more per word, and
can only be filled with what is left to place. In the end every sequence shrinks to the
least permitted length that holds its contents.

Groups are dealt by a hash of the document id and hold a bounded number of
pieces on average, so groups pack independently, and one partly filled
sequence of each length per group is all that this costs. Defined results:
null and empty texts have no words and get no piece; documents that repeat an
id are packed each on their own, and spread over the groups too.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from verst.llm.links import by_cell, saved, spans, whole_cells
from verst.llm.mixing import word_count
from verst.llm.shingles import Words, slices
from verst.sources.tables import read_table

LENGTHS = (512, 1024, 2048, 4096)
#: Words on top of a sequence's length at which attention costs as much as all else.
ATTENTION_WORDS = 16384
GROUP_PIECES = 16384


def sequence_cost(length: int) -> float:
    return length * (1 + length / ATTENTION_WORDS) + 16


def best_fit(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS) -> tuple[list[int], list[int], list[int]]:
    """For each size its sequence and offset, and the length of each sequence."""
    lengths = sorted(lengths)
    costs = {n: sequence_cost(n) for n in lengths}
    remaining = sum(sizes)
    room: list[list[int]] = [[] for _ in range(lengths[-1] + 1)]  # open sequences by the words they still take
    some = 0  # bit r is set where room[r] has a sequence
    used: list[int] = []
    capacity: list[int] = []
    place, offset = [0] * len(sizes), [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[i]
        fitting = some >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            bin_ = room[left].pop()
            if not room[left]:
                some ^= 1 << left
        else:
            left = min((n for n in lengths if n >= size), key=lambda n: costs[n] / min(n, remaining))
            bin_ = len(used)
            used.append(0)
            capacity.append(left)
        place[i], offset[i] = bin_, used[bin_]
        used[bin_] += size
        remaining -= size
        left -= size
        if left:
            room[left].append(bin_)
            some |= 1 << left
    shrunk = np.searchsorted(lengths, used)
    return place, offset, [lengths[k] for k in shrunk]


def pack(documents: DataFrame, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Place ``documents(doc_id, size)`` into sequences.

    One row per piece: doc_id, first_word and n_words of the piece, sequence_id,
    offset in the sequence, and sequence_length.
    """
    most = max(lengths)
    pieces = documents.where("size > 0").select(
        "doc_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(most).cast("long"))).alias("first_word"), "size"
    ).select("doc_id", "first_word", F.least(F.lit(most), F.col("size") - F.col("first_word")).cast("int").alias("n_words"))
    # Equal pieces, as of a document that is repeated many times, are counted and numbered.
    alike = pieces.groupBy("doc_id", "first_word", "n_words").agg(F.count("*").alias("n"))
    pieces = saved(alike.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "n"))).drop("n"))
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            for first, last in spans(table.column("cell").to_numpy()):
                own = table.slice(first, last - first).sort_by([("doc_id", "ascending"), ("first_word", "ascending")])
                bins, offsets, held = best_fit(own.column("n_words").to_pylist(), lengths)
                group = own.column("cell")[0].as_py()
                yield pa.RecordBatch.from_arrays(
                    [*(own.column(c).combine_chunks() for c in ("doc_id", "first_word", "n_words")),
                     pa.array([(group << 32) + b for b in bins], pa.int64()), pa.array(offsets, pa.int32()),
                     pa.array([held[b] for b in bins], pa.int32())],
                    ["doc_id", "first_word", "n_words", "sequence_id", "offset", "sequence_length"],
                )

    # Pieces of one long document spread over the groups as well.
    cell = F.pmod(F.xxhash64("doc_id", "first_word", "copy"), F.lit(groups)).alias("cell")
    return by_cell(pieces.select("doc_id", "first_word", "n_words", cell)).mapInArrow(
        place, "doc_id long, first_word long, n_words int, sequence_id long, offset int, sequence_length int"
    )


def cut(text: Column, words: int = max(LENGTHS)) -> Column:
    """The texts of a document's pieces, each of so many words but the last."""

    @F.arrow_udf("array<string>")
    def pieces(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"])):
            found = Words(part.column(0))
            for first, stop in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist()):
                out.append([
                    found.raw[found.starts[at] : found.ends[min(at + words, stop) - 1]].tobytes().decode()
                    for at in range(first, stop, words)
                ])
        return pa.array(out, pa.list_(pa.string()))

    return pieces(text.cast("string"))


def sized(docs: DataFrame) -> DataFrame:
    """doc_id and number of words of ``docs(doc_id, text)``, counted once."""
    return saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), word_count(F.col("text").cast("string")).alias("size")))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 512 to 4,096 words."""
    return pack(sized(read_table(spark, root, "documents")))
