"""Toxicity scores by logistic regression over hashed word n-grams and word beginnings.

A text is the set of its words, neighbouring word pairs, pairs with one word
between them, and beginnings of longer words, hashed into a fixed number of
buckets. In languages that inflect or compound, each form of a toxic word is
rare but they begin alike; how often a beginning occurs tells such a text from
one with a chance hit, so its first few repeats are features too. FTRL-proximal learns one
weight per bucket with a rate of its own; its L1 term keeps weights at exactly
zero until a feature has shown enough evidence, so the model is a short list
that every task can hold.

Training takes a bounded sample of labelled rows, chosen by a hash of their id;
scoring reads every whole text. Defined results: a null or empty text gets the
score of the intercept alone; labels other than 0 and 1 are ignored; of texts
that repeat a sampled id, the first in code point order is learnt from; without
labelled rows every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from verst.llm.shingles import ALPHANUMERIC, BASE, Words, mix, slices
from verst.sources.tables import read_table

BUCKET_BITS = 20
#: Lengths in bytes of the word beginnings, and how many of their occurrences in a text count.
BEGINNINGS = range(4, 9)
OCCURRENCES = 3
#: At most so many labelled rows are used to fit the model.
TRAINING_ROWS = 8192


class Model(NamedTuple):
    """Sorted buckets with a weight other than 0, their weights, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


class Rates(NamedTuple):
    """FTRL-proximal settings: step size, its smoothing, L1 and L2 strength, passes over the sample.

    L1 exceeds twice the passes, so a feature of two texts alone never gets a weight.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.5
    l2: float = 1.0
    passes: int = 2


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text position and bucket of every feature, some more than once."""
    words = Words(texts, ALPHANUMERIC)
    text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    owner, hashed = [text], [words.hashes]
    for gap in (1, 2):
        same = np.flatnonzero(text[gap:] == text[:-gap])
        owner.append(text[same])
        hashed.append(mix(words.hashes[same] * np.uint64(BASE) + words.hashes[same + gap] + np.uint64(gap)))
    buckets = [_bucket(np.concatenate(hashed))]
    for size in BEGINNINGS:
        longer, begun = words.beginnings(size)
        keys = np.sort((text[longer] << BUCKET_BITS) | _bucket(begun))
        for before in range(OCCURRENCES):
            again = keys[before:][keys[before:] == keys[: max(0, len(keys) - before)]]
            owner.append(again >> BUCKET_BITS)
            buckets.append((again + before * (BASE >> 44)) & ((1 << BUCKET_BITS) - 1))
    return np.concatenate(owner), np.concatenate(buckets)


def _distinct(texts: pa.Array) -> Iterator[np.ndarray]:
    owner, bucket = features(texts)
    keys = np.unique((owner << BUCKET_BITS) | bucket)
    cuts = np.searchsorted(keys, np.arange(len(texts) + 1) << BUCKET_BITS)
    for first, last in zip(cuts[:-1], cuts[1:]):
        yield keys[first:last] & ((1 << BUCKET_BITS) - 1)


def fit_ftrl(examples: list[tuple[np.ndarray, int]], rates: Rates) -> Model:
    """Follow the regularised leader over the examples, in their order."""
    size = 1 << BUCKET_BITS
    z, n = np.zeros(size), np.zeros(size)
    z0 = n0 = 0.0

    def weigh(z, n, l1):
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((rates.beta + np.sqrt(n)) / rates.alpha + rates.l2)

    for _ in range(rates.passes):
        for active, label in examples:
            w, w0 = weigh(z[active], n[active], rates.l1), float(weigh(z0, n0, 0.0))
            error = 1 / (1 + np.exp(-np.clip(w0 + w.sum(), -35, 35))) - label
            square = error * error
            z[active] += error - (np.sqrt(n[active] + square) - np.sqrt(n[active])) / rates.alpha * w
            n[active] += square
            z0 += error - (np.sqrt(n0 + square) - np.sqrt(n0)) / rates.alpha * w0
            n0 += square
    weights = weigh(z, n, rates.l1)
    kept = np.flatnonzero(weights)
    return Model(kept, weights[kept], float(weigh(z0, n0, 0.0)))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, rates: Rates = Rates()) -> Model | None:
    """Fit on ``docs(doc_id, text)`` with ``labels(doc_id, toxic)``; None without labelled rows.

    One task holds the features of the ``rows`` sampled texts at most.
    """

    def prepare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("toxic"), part.column("turn"),
                     pa.array([a.astype(np.int32).tobytes() for a in _distinct(part.column("text"))], pa.binary())],
                    ["toxic", "turn", "active"],
                )

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [
            (np.frombuffer(active, np.int32), label)
            for batch in batches
            for label, active in zip(batch.column("toxic").to_pylist(), batch.column("active").to_pylist())
        ]
        if examples:
            model = fit_ftrl(examples, rates)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x]) for x in (model.buckets.tobytes(), model.weights.tobytes(), model.intercept)],
                ["buckets", "weights", "intercept"],
            )

    turn = F.xxhash64("doc_id")
    sample = (
        labels.where("toxic in (0, 1) and doc_id is not null")
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"), turn.alias("turn")).distinct()
        .orderBy("turn", "doc_id", "toxic").limit(rows)
    )
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    found = (
        texts.join(F.broadcast(sample), "doc_id").groupBy("doc_id", "toxic", "turn").agg(F.min("text").alias("text"))
        .select("toxic", "turn", "text")
        .mapInArrow(prepare, "toxic int, turn long, active binary")
        .repartition(1).sortWithinPartitions("turn", "toxic", "active")
        .mapInArrow(fit, "buckets binary, weights binary, intercept double").first()
    )
    return found and Model(np.frombuffer(found[0], np.int64), np.frombuffer(found[1]), found[2])


def toxicity(text: Column, model: Model | None) -> Column:
    """Score of a text column, from 0 to 1."""
    if model is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        table = np.zeros(1 << BUCKET_BITS, np.float32)
        table[model.buckets] = model.weights
        out = []
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"])):
            owner, bucket = features(part.column(0))
            weighty = np.flatnonzero(table[bucket])
            keys = np.unique((owner[weighty] << BUCKET_BITS) | bucket[weighty])
            total = np.bincount(
                keys >> BUCKET_BITS, table[keys & ((1 << BUCKET_BITS) - 1)], minlength=part.num_rows
            )
            out.append(1 / (1 + np.exp(-np.clip(total + model.intercept, -35, 35))))
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return score(text.cast("string"))


def held_out() -> Column:
    """Whether a document is kept from training: a fifth of all ids."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of the ids not held out."""
    docs = read_table(spark, root, "documents", "doc_id", "text")
    model = train(docs, read_table(spark, root, "labels").where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), toxicity(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
