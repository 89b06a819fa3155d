"""Words and word shingles of Arrow string columns, hashed with NumPy.

Texts are handled in slices of half a megabyte, so a task's memory does not
depend on how many rows Spark puts into one Arrow batch; one longer text is
still taken whole. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: The arrays made from a slice take tens of times its size, and small ones are reused by the allocator and the cache.
SLICE_BYTES = 512 << 10
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def byte_classes(separators: bytes | None = None, lower: bool = True) -> np.ndarray:
    """Per byte value: 0 for a separator, else the byte plus one, lower-cased if asked for.

    Without ``separators``, everything but ASCII letters and digits and the
    bytes of non-ASCII characters separates words.
    """
    codes = np.arange(1, 257, dtype=np.uint64)
    codes[65:91] += 32 * lower
    if separators is None:
        kept = np.zeros(256, bool)
        kept[48:58] = kept[65:91] = kept[97:123] = kept[128:] = True
        codes[~kept] = 0
    else:
        codes[list(separators)] = 0
    return codes


#: Words are the longest runs without a space, tab, line break or form feed.
BLANK_SEPARATED = byte_classes(b"\x20\x09\x0a\x0b\x0c\x0d")
#: Words are the longest runs of letters and digits.
ALPHANUMERIC = byte_classes()


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows so that each slice holds about ``limit`` bytes of text."""
    if not batch.num_rows:
        return
    sizes = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary())
    ends = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset : sizes.offset + len(sizes) + 1]
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Words:
    """Hashes of all words of a column of texts.

    ``hashes[bounds[i]:bounds[i + 1]]`` are those of text i, in order; ``starts``
    and ``ends`` are the words' positions in the bytes ``raw``, ``origins`` the texts' own.
    """

    def __init__(self, texts: pa.Array, classes: np.ndarray = BLANK_SEPARATED):
        texts = texts.cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
        self.raw, self.origins = raw, offsets - offsets[0]
        codes = classes[raw]
        inside = np.zeros(len(raw) + 2, bool)
        np.not_equal(codes, 0, out=inside[1:-1])
        heads = np.zeros(len(raw) + 1, bool)
        heads[self.origins] = True
        self.starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | heads[:-1]))
        self.ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | heads[1:])) + 1
        total = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(codes * powers(BASE, len(raw)), out=total[1:])
        back = powers(pow(BASE, -1, 1 << 64), len(raw))
        self.hashes = mix((total[self.ends] - total[self.starts]) * back[self.starts])
        self.bounds = np.searchsorted(self.starts, self.origins)
        self._total, self._back = total, back

    def beginnings(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the words longer than ``size`` bytes, and hashes of their first ``size`` bytes."""
        longer = np.flatnonzero(self.ends - self.starts > size)
        starts = self.starts[longer]
        return longer, mix((self._total[starts + size] - self._total[starts]) * self._back[starts] + np.uint64(size))


def join_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` neighbouring words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, size):
        out = mix(out * np.uint64(BASE) + words[k : k + n])
    return out


def shingle_sets(texts: pa.Array, size: int, classes: np.ndarray = BLANK_SEPARATED) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text.

    A text with fewer than ``size`` words has its whole sequence as the only
    shingle; one without words has none.
    """
    words = Words(texts, classes)
    joined = join_hashes(words.hashes, size)
    for first, last in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if last - first >= size:
            yield np.unique(joined[first : last - size + 1])
        elif last > first:
            yield join_hashes(words.hashes[first:last], last - first)
        else:
            yield np.zeros(0, np.uint64)


class MinHash:
    """Minima of a set under ``count`` seeded universal hash functions."""

    def __init__(self, count: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.factors = rng.integers(0, 1 << 31, count, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
        self.shifts = rng.integers(0, 1 << 32, count, dtype=np.uint32)[:, None]

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        """The minima as 32-bit numbers; all ones for the empty set."""
        keys = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.factors), 0xFFFFFFFF, np.uint32)
        for at in range(0, len(keys), 1 << 14):
            part = self.factors * keys[at : at + (1 << 14)] + self.shifts
            np.minimum(least, part.min(axis=1), out=least)
        return least
