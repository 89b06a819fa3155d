"""Periodic runs: stretches of text that repeat the same words over and over.

A run is a stretch of words with a smallest period q, at least ``repeats``
periods and ``min_words`` words long, that no neighbouring word extends. All
runs of a text are found from its suffix array with LCP values. Two suffixes d
words apart that agree in exactly d words start a square, two equal halves,
that cannot move to the right. They lie on different sides of a split of an LCP
interval of depth d, so for the smaller side of every split each suffix i looks
up whether i + d or i - d ranks on the other side. Intervals are ranges of the
array; no suffix tree is built. Squares are then moved to the left as far as
they go, and those that cover the same stretch are one run.

Suffixes are ordered by prefix doubling, many texts at a time, each with an
alphabet of its own. A run holds two equal passages of ``min_words * (repeats -
1) / repeats`` words, so texts without such a pair have no runs and skip the
array. Each text is handled where it lies, without a shuffle.

Defined results: words are runs of characters other than ASCII white space; a
null or empty text has no words and no runs; rows keep their ids, also repeated
or missing ones. A text is handled whole, at some 200 bytes of memory a word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from verst.llm.shingles import BASE, Words, byte_classes, mix, slices

MIN_WORDS = 24
REPEATS = 3
#: So many suffixes are looked up at once.
LOOKUPS = 1 << 21
CASED = byte_classes(b"\x20\x09\x0a\x0b\x0c\x0d", lower=False)
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def passage_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """For k = 0, 1, ...: the rank of the 2**k symbols at each place, equal for equal passages.

    The last ranks are all different and order the suffixes. The last symbol,
    and one in every passage that must not match, occur only once.
    """
    order = np.argsort(symbols, kind="stable")
    heads = np.concatenate([[True], np.diff(symbols[order]) != 0])
    rank = np.empty(len(symbols), np.int64)
    rank[order] = np.maximum.accumulate(np.where(heads, np.arange(len(order)), 0))
    levels, length = [rank.astype(np.int32)], 1
    alone = np.concatenate([heads, [True]])
    tied = order[~(alone[:-1] & alone[1:])]
    while len(tied):
        following = rank[tied + length]
        order = np.lexsort((following, rank[tied]))
        tied, following = tied[order], following[order]
        own = rank[tied]
        classes = np.concatenate([[True], np.diff(own) != 0])
        heads = classes | np.concatenate([[True], np.diff(following) != 0])
        at = np.arange(len(tied))
        rank[tied] = own + np.maximum.accumulate(np.where(heads, at, 0)) - np.maximum.accumulate(np.where(classes, at, 0))
        levels.append(rank.astype(np.int32))
        alone = np.concatenate([heads, [True]])
        tied = tied[~(alone[:-1] & alone[1:])]
        length *= 2
    return levels


def common_length(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols the suffixes at a and b share."""
    shared = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        shared += (levels[k][a + shared] == levels[k][b + shared]) * (1 << k)
    return shared


def common_length_before(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols before a, which lies before b, equal those before b."""
    shared = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        at = a - shared - (1 << k)
        shared += ((at >= 0) & (levels[k][np.maximum(at, 0)] == levels[k][b - a + np.maximum(at, 0)])) * (1 << k)
    return shared


def interval_splits(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place p of the LCP values: the first suffix of the interval left of
    the split at p, and the one after the last right of it."""
    values = lcp.tolist()
    first, last, open_splits = [0] * len(values), [len(values)] * len(values), [0]
    for p in range(1, len(values)):
        while values[open_splits[-1]] > values[p]:
            last[open_splits.pop()] = p
        first[p] = open_splits[-1]
        open_splits.append(p)
    return np.array(first), np.array(last)


def branching_squares(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of every square that the next symbol ends."""
    place = levels[-1].astype(np.int64)
    suffixes = np.empty(len(place), np.int64)
    suffixes[place] = np.arange(len(place))
    lcp = np.concatenate([[-1], common_length(levels, suffixes[:-1], suffixes[1:])])
    first, last = interval_splits(lcp)
    split = np.flatnonzero(lcp > 0)
    first, last, depth = first[split], last[split], lcp[split]
    small_left = split - first <= last - split
    low, high = np.where(small_left, first, split), np.where(small_left, split, last)
    other_low, other_high = np.where(small_left, split, first), np.where(small_left, last, split)
    ends = np.cumsum(high - low)
    starts, halves, at = [], [], 0
    while at < len(split):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + LOOKUPS, side="right")))
        size = high[at:to] - low[at:to]
        which = np.repeat(np.arange(at, to), size)
        i = suffixes[np.arange(size.sum()) + np.repeat(low[at:to] - (np.cumsum(size) - size), size)]
        d = depth[which]
        for begin, partner in ((i, i + d), (i - d, i - d)):
            rank = np.where(partner >= 0, place[partner], -1)
            hit = (rank >= other_low[which]) & (rank < other_high[which])
            starts.append(begin[hit])
            halves.append(d[hit])
        at = to
    return (np.concatenate(starts), np.concatenate(halves)) if starts else (suffixes[:0], suffixes[:0])


def find_runs(symbols: np.ndarray, min_words: int = MIN_WORDS, repeats: int = REPEATS) -> np.ndarray:
    """Rows of start, length and smallest period, by start, then period."""
    levels = passage_ranks(symbols)
    begin, period = branching_squares(levels)
    end = begin + 2 * period
    start = begin - common_length_before(levels, begin, begin + period)
    long = end - start >= np.maximum(min_words, repeats * period)
    found = np.stack([start, end - start, period], axis=1)[long]
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    fresh = np.ones(len(found), bool)  # the same stretch also has multiples of its period
    fresh[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[fresh]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def with_equal_passages(words: Words, size: int) -> np.ndarray:
    """Numbers of the texts in which some ``size`` words occur twice, and perhaps a few others."""
    joined, length = words.hashes, 1
    while 2 * length <= size:
        joined, length = mix(joined[: max(0, len(joined) - length)] * np.uint64(BASE) + joined[length:]), 2 * length
    rest = size - length
    joined = mix(joined[: max(0, len(joined) - rest)] * np.uint64(BASE) + joined[rest:])
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    inside = text[: len(joined)] == text[size - 1 : size - 1 + len(joined)]
    keys = np.sort(text[: len(joined)][inside].astype(np.uint64) << np.uint64(40) | joined[inside] >> np.uint64(24))
    return np.unique(keys[1:][keys[1:] == keys[:-1]] >> np.uint64(40)).astype(np.int64)


def runs_of_texts(texts: pa.Array, min_words: int, repeats: int) -> dict[int, np.ndarray]:
    """The runs of each text that has any, by its number."""
    words = Words(texts, CASED)
    chosen = with_equal_passages(words, max(1, -(-min_words * (repeats - 1) // repeats)))
    if not len(chosen):
        return {}
    sizes = words.bounds[chosen + 1] - words.bounds[chosen]
    offsets = np.concatenate([[0], np.cumsum(sizes + 1)])  # each text is followed by an end mark of its own
    owner = np.repeat(np.arange(len(chosen)), sizes)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    own = mix(words.hashes[np.repeat(words.bounds[chosen], sizes) + at] + mix((owner + 1).astype(np.uint64) * np.uint64(BASE)))
    names, ids = np.unique(own, return_inverse=True)
    symbols = np.empty(offsets[-1], np.int64)
    symbols[offsets[owner] + at] = ids
    symbols[offsets[1:] - 1] = len(names) + np.arange(len(chosen))
    found = find_runs(symbols, min_words, repeats)
    holder = np.searchsorted(offsets, found[:, 0], side="right") - 1
    found[:, 0] -= offsets[holder]
    cuts = np.searchsorted(holder, np.arange(len(chosen) + 1))
    return {int(c): found[a:b] for c, a, b in zip(chosen, cuts[:-1], cuts[1:]) if b > a}


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, repeats: int = REPEATS) -> DataFrame:
    """``docs(doc_id, text)`` to doc_id, runs (start and length in words, period)
    and text: the words, one blank between them, each run cut to its first period."""

    def collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text")
                found = runs_of_texts(texts, min_words, repeats)
                kept = []
                for number, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
                    words = (text or b"").split()
                    if number in found:
                        starts, lengths, periods = found[number].T
                        change = np.zeros(len(words) + 1, np.int64)
                        np.add.at(change, starts + periods, 1)
                        np.add.at(change, starts + lengths, -1)
                        words = compress(words, (np.cumsum(change) == 0).tolist())
                    kept.append(b" ".join(words))
                sizes = np.array([len(found.get(n, ())) for n in range(len(texts))], np.int32)
                all_runs = np.concatenate([*found.values(), np.zeros((0, 3), np.int64)])
                runs = pa.StructArray.from_arrays([pa.array(c) for c in all_runs.T], fields=list(RUN))
                ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(ends, runs), pa.array(kept, pa.string())],
                    ["doc_id", "runs", "text"],
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(
        collapse, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"
    )


def summarise_runs(docs: DataFrame, min_words: int = MIN_WORDS, repeats: int = REPEATS) -> DataFrame:
    """Per document: the number of runs, the run with most periods (ties: the
    first, then the shorter period), and digests of all runs and of the collapsed text."""
    strongest = F.expr(
        "array_max(transform(runs, r -> struct(r.length / r.period as exponent, -r.start as start,"
        " -r.period as period, r.length as length)))"
    )
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return collapse_runs(docs, min_words, repeats).withColumn("top", strongest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"), F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"),
        F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
