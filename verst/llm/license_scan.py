"""License texts inside documents.

Known license texts and notices are cut into short word runs, and winnowing
keeps the least hash of every few neighbouring ones in an inverted index. A
document whose runs hit the index becomes a candidate for the templates behind
the hits, near the places where they would start. A banded local alignment then matches
template and document word by word and reports how much of the template is
there, and where.

Words are compared in lower case without punctuation. Positions count
characters from 0, ends are exclusive. Defined results: null and empty texts
and texts without a license give no rows; the templates are a fixed list, so
tasks hold the whole index. Of matches that overlap, the one with more matched
words stays.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from verst.llm.shingles import ALPHANUMERIC, Words, join_hashes, slices
from verst.sources.tables import read_table

RUN_WORDS = 3
#: The least hash of so many neighbouring runs stays, so any five words in common hit the index.
WINDOW = 3
BAND = 12
LEAST_COVERAGE = 0.7
GAP, DIFFERENT = 1, 1


class Template(NamedTuple):
    license: str
    words: np.ndarray


def read_templates(text: str | None = None) -> list[Template]:
    """Templates from a text in which each starts with a line ``== name``."""
    text = files("verst.llm").joinpath("licenses.txt").read_text("utf-8") if text is None else text
    parts = [p.partition("\n") for p in ("\n" + text).split("\n== ")[1:]]
    return [Template(name.strip(), Words(pa.array([body]), ALPHANUMERIC).hashes) for name, _, body in parts]


def winnow(runs: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Positions of the least run of every window, the last of equal ones."""
    if len(runs) <= window:
        return np.array([len(runs) - 1 - np.argmin(runs[::-1])] if len(runs) else [], int)
    seen = np.lib.stride_tricks.sliding_window_view(runs, window)[:, ::-1]
    return np.unique(np.arange(len(seen)) + window - 1 - np.argmin(seen, axis=1))


class Index:
    """Run hash to the templates and positions that hold it."""

    def __init__(self, templates: list[Template]):
        self.templates = templates
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for t, template in enumerate(templates):
            runs = join_hashes(template.words, RUN_WORDS)
            for at in winnow(runs).tolist():
                self.places[int(runs[at])].append((t, at))
        self.hashes = np.array(sorted(self.places), np.uint64)

    def hits(self, runs: np.ndarray) -> np.ndarray:
        """Positions of runs that are in the index."""
        at = np.minimum(np.searchsorted(self.hashes, runs), len(self.hashes) - 1)
        return np.flatnonzero(self.hashes[at] == runs)


def align(template: np.ndarray, words: np.ndarray, shift: int, band: int = BAND) -> tuple[int, int, int]:
    """Best local alignment of ``template[i]`` with ``words[j]`` where j - i is
    within ``band`` of ``shift``: matched words, first and last word, exclusive."""
    empty = (0, 0, -1)  # score, matched words, first word
    above = [empty] * (2 * band + 3)
    best, where = (0, 0, -1), 0
    for i, word in enumerate(template.tolist()):
        row = [empty] * (2 * band + 3)
        for k in range(1, 2 * band + 2):
            j = i + shift + k - 1 - band
            if not 0 <= j < len(words):
                continue
            score, matched, first = above[k]
            if words[j] == word:
                cell = (score + 1, matched + 1, first if score else j)
            else:
                cell = (score - DIFFERENT, matched, first)
            for other in (above[k + 1], row[k - 1]):
                cell = max(cell, (other[0] - GAP, other[1], other[2]))
            row[k] = cell if cell[0] > 0 else empty
            if row[k][0] > best[0]:
                best, where = row[k], j + 1
        above = row
    return best[1], best[2], where


def scan(words: np.ndarray, runs: np.ndarray, hits: np.ndarray, index: Index) -> list[tuple[int, int, int, int]]:
    """Template, matched words, first and last word of every match in one document."""
    starts, places = defaultdict(set), defaultdict(list)
    for at in hits.tolist():
        for t, place in index.places[int(runs[at])]:
            starts[t].add(at - place)
            places[t].append(at)
    found = []

    def hit(t: int, low: int, high: int) -> bool:
        """Whether a run of the template that is in the index lies between two words."""
        at = bisect_left(places[t], low)
        return at < len(places[t]) and places[t][at] + RUN_WORDS <= high

    for t, shifts in starts.items():
        template, done = index.templates[t].words, None
        needed = LEAST_COVERAGE * len(template)
        for shift in sorted(shifts):
            if done is not None and shift - done <= BAND // 2:
                continue  # well inside the last band
            done = shift + BAND // 2
            parts = [(max(0, shift - BAND), min(len(words), shift + len(template) + 2 * BAND + 1))]
            while parts:  # a band may hold several matches: what lies before and after each is searched again
                low, high = parts.pop()
                if not hit(t, low, high) or np.isin(words[low:high], template).sum() < needed:
                    continue
                matched, first, last = align(template, words[low:high].tolist(), done - low)
                if matched >= needed and hit(t, low + first, low + last):
                    found.append((matched, -t, low + first, low + last))
                if matched:
                    parts += [(low, low + first), (low + last, high)]
    chosen: list[tuple[int, int, int, int]] = []
    taken: list[tuple[int, int]] = []
    for matched, t, first, last in sorted(set(found), reverse=True):
        at = bisect_left(taken, (first, last))
        if (not at or taken[at - 1][1] <= first) and (at == len(taken) or last <= taken[at][0]):
            taken.insert(at, (first, last))
            chosen.append((-t, matched, first, last))
    return sorted(chosen, key=lambda m: m[2])


def find_licenses(docs: DataFrame, templates: list[Template] | None = None) -> DataFrame:
    """doc_id, license, coverage (share of the template's words), matched_words,
    start and end for every license text in ``docs(doc_id, text)``."""
    index = Index(read_templates() if templates is None else templates)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                text = part.column("text")
                words = Words(text, ALPHANUMERIC)
                runs = join_hashes(words.hashes, RUN_WORDS)
                hits = index.hits(runs)
                owner = np.searchsorted(words.bounds, hits, side="right") - 1
                inside = hits + RUN_WORDS <= words.bounds[owner + 1]
                hits, owner = hits[inside], owner[inside]
                rows = []
                for doc in np.unique(owner).tolist():
                    base, stop = words.bounds[doc], words.bounds[doc + 1]
                    own = hits[owner == doc] - base
                    raw = text[doc].as_py().encode()
                    for t, matched, first, last in scan(words.hashes[base:stop], runs[base:stop], own, index):
                        begin, end = (
                            len(raw[: at - words.origins[doc]].decode())
                            for at in (words.starts[base + first], words.ends[base + last - 1])
                        )
                        template = index.templates[t]
                        rows.append((part.column("doc_id")[doc].as_py(), template.license, matched / len(template.words),
                                     matched, begin, end))
                columns = list(zip(*rows)) or [()] * 6
                kinds = (pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)],
                    ["doc_id", "license", "coverage", "matched_words", "start", "end"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        search, "doc_id long, license string, coverage double, matched_words int, start long, end long"
    )


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """License texts and notices in all documents."""
    return find_licenses(read_table(spark, root, "documents"))
