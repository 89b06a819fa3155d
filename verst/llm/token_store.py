"""A compressed store of token ids.

Documents are tokenised in ascending id order and grouped into segments of a few
million ids. A segment counts its own ids, scales the counts to one frequency
table and codes all of its blocks with it by a static range asymmetric numeral
system: 1,024 interleaved coders advance together, each on every 1,024th id.
A block starts from known coder states and ends with a checksum, so blocks can
be decoded in any order and in parallel, and damage is found where it is.

A segment is one row of a Parquet table, written by Spark's own committer, so a
lost executor leaves no partial file. Bytes of a segment, little-endian:

* magic ``VTS1``; counts of documents, distinct ids and blocks (3 x uint32)
* document ids (int64 each) and their numbers of token ids (int64 each)
* distinct ids (uint32 each) and their frequencies (uint32 each), sum 2**18
* per block: number of ids, number of 32-bit words, CRC-32 of the ids (3 x uint32)
* per block: 1,024 coder states (uint64 each), then the words (uint32 each)

Defined results: a null or empty text holds the end id only. A text of any
length stays in one segment. Rows without an id come first; the least int64
stands for their missing id in a segment.
"""

from __future__ import annotations

import os
import struct
import sys
import types
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from verst.llm.links import saved
from verst.llm.shingles import BASE, Words, byte_classes, slices
from verst.sources.tables import read_table

MAGIC = b"VTS1"
LANES = 1024
SCALE_BITS = 18
LOWEST = 1 << 31  # coder states stay in [LOWEST, LOWEST << 32)
BLOCK_IDS = 1 << 18
SEGMENT_IDS = 1 << 21
END_ID = 2
NO_ID = -(1 << 63)
#: Once a Python worker has seen so many words, it forgets those it last saw before them. About 50 bytes a word.
REMEMBERED = 600_000
#: Bytes of text encoded at once. A word that comes twice in them is looked up once.
SLICE_BYTES = 2 << 20


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale positive counts to integers of at least 1 that sum to 2**18."""
    total = 1 << SCALE_BITS
    scaled = np.maximum(1, counts * (total / counts.sum())).astype(np.int64)
    spare = total - int(scaled.sum())
    order = np.argsort(-scaled, kind="stable")
    if spare > 0:
        scaled[order[0]] += spare
    while spare < 0:  # take from the commonest, which lose least by it
        give = np.minimum(scaled[order] - 1, np.maximum(1, scaled[order] * -spare // total))
        give = np.where(np.cumsum(give) <= -spare, give, 0)
        scaled[order] -= give
        spare += int(give.sum())
    return scaled


def encode_block(symbols: np.ndarray, freq: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Final coder states and the emitted words, in decoding order."""
    start = np.cumsum(freq) - freq
    freq, start = freq.astype(np.uint64), start.astype(np.uint64)
    state, words = np.full(LANES, LOWEST, np.uint64), []
    limits = freq << np.uint64(63 - SCALE_BITS)
    for at in range((len(symbols) - 1) // LANES * LANES, -1, -LANES):
        s = symbols[at : at + LANES]
        x, f = state[: len(s)], freq[s]
        full = x >= limits[s]
        words.append((x[full] & np.uint64(0xFFFFFFFF)).astype(np.uint32))
        x = np.where(full, x >> np.uint64(32), x)
        high = x // f
        state[: len(s)] = (high << np.uint64(SCALE_BITS)) + (x - high * f) + start[s]
    return state, np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)


def decode_block(state: np.ndarray, words: np.ndarray, n: int, freq: np.ndarray, slots: np.ndarray) -> np.ndarray:
    start = (np.cumsum(freq) - freq).astype(np.uint64)
    freq, state = freq.astype(np.uint64), state.copy()
    out, used, mask = np.empty(n, np.int64), 0, np.uint64((1 << SCALE_BITS) - 1)
    for at in range(0, n, LANES):
        x = state[: min(LANES, n - at)]
        slot = x & mask
        s = slots[slot.astype(np.int64)]
        out[at : at + LANES] = s
        x = freq[s] * (x >> np.uint64(SCALE_BITS)) + slot - start[s]
        low = np.flatnonzero(x < LOWEST)
        x[low] = (x[low] << np.uint64(32)) | words[used : used + len(low)]
        used += len(low)
        state[: len(x)] = x
    return out


def write_segment(doc_ids: list[int], sizes: list[int], ids: np.ndarray) -> bytes:
    counts = np.bincount(ids)
    distinct = np.flatnonzero(counts)
    freq = frequencies(counts[distinct])
    symbols = (np.cumsum(counts > 0) - 1)[ids]
    heads, bodies = [], []
    for at in range(0, len(ids), BLOCK_IDS):
        state, words = encode_block(symbols[at : at + BLOCK_IDS], freq)
        block = ids[at : at + BLOCK_IDS].astype("<u4")
        heads.append(struct.pack("<3I", len(block), len(words), zlib.crc32(block)))
        bodies += [state.astype("<u8").tobytes(), words.astype("<u4").tobytes()]
    return b"".join(
        [MAGIC, struct.pack("<3I", len(doc_ids), len(distinct), len(heads)), np.array(doc_ids, "<i8").tobytes(),
         np.array(sizes, "<i8").tobytes(), distinct.astype("<u4").tobytes(), freq.astype("<u4").tobytes(), *heads, *bodies]
    )


def read_segment(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, their numbers of token ids, and all token ids."""
    if data[:4] != MAGIC:
        raise ValueError("not a token segment")
    docs, distinct, blocks = struct.unpack_from("<3I", data, 4)
    at = 16

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        values = np.frombuffer(data, kind, n, at)
        at += values.nbytes
        return values

    doc_ids, sizes = take("<i8", docs), take("<i8", docs)
    names, freq = take("<u4", distinct), take("<u4", distinct).astype(np.int64)
    slots, out = np.repeat(np.arange(distinct), freq), []
    for n, used, checksum in take("<u4", 3 * blocks).reshape(-1, 3).tolist():
        state = take("<u8", LANES)
        ids = names[decode_block(state, take("<u4", used), n, freq, slots)]
        if zlib.crc32(ids) != checksum:
            raise ValueError("a block of token ids is damaged")
        out.append(ids)
    return doc_ids, sizes, np.concatenate(out) if out else np.zeros(0, "<u4")


class Encoder:
    """Byte-level BPE ids of many texts.

    This kind of tokenizer never joins characters across a single blank between
    two words, or a letter with a comma or full stop after it. So each distinct
    word goes through the tokenizer once, and texts are put together from the
    known ids. Texts with white space at an end or twice in a row, or with one
    of the tokenizer's added tokens, are encoded as they are.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        #: Known words by a hash, in order; ``ids[place:place + size]`` are a word's, ``recent`` tells if it was seen lately.
        self.keys, self.recent = np.zeros(0, np.uint64), np.zeros(0, bool)
        self.place, self.size, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)
        self.line, self.comma, self.stop = (self.plain([c])[0] for c in "\n,.")

    @classmethod
    def of(cls, path: str) -> "Encoder":
        """The worker process's encoder for a file, kept from task to task."""
        shared = sys.modules.setdefault("_verst_encoders", types.ModuleType("_verst_encoders"))
        if path not in vars(shared):
            setattr(shared, path, cls(path))
        return getattr(shared, path)

    def plain(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, np.uint32).tobytes() for e in found]

    def learn(self, words: list[str]) -> list[bytes]:
        """Ids of new words, many to one call with a line break between them: as after a
        space, or with the line break that a word begins with."""
        ends = {",": self.comma, ".": self.stop}
        marked = {w for w in words if w[-1] in ends and w[-2:-1].isalpha()}
        todo, known = list({w[:-1] if w in marked else w for w in words}), {}
        for at in range(0, len(todo), 512):
            part = todo[at : at + 512]
            asked = [w[1:] if w[0] == "\n" else " " + w for w in part]
            ids = self.plain(["\n".join(asked)])[0]
            cuts = np.flatnonzero(np.frombuffer(ids, np.uint32) == np.frombuffer(self.line, np.uint32)) * 4
            found = [ids[a:b] for a, b in zip([0, *(cuts + 4).tolist()], [*cuts.tolist(), len(ids)])]
            if len(found) != len(part):
                found = self.plain(asked)
            known.update((w, self.line + i if w[0] == "\n" else i) for w, i in zip(part, found))
        return [known[w[:-1]] + ends[w[-1]] if w in marked else known[w] for w in words]

    def forget(self) -> None:
        """Keep only the words seen lately, which from now on count as seen before."""
        kept = np.flatnonzero(self.recent)
        size = self.size[kept]
        place = np.cumsum(size) - size
        self.ids = self.ids[np.repeat(self.place[kept] - place, size) + np.arange(size.sum())]
        self.keys, self.place, self.size, self.recent = self.keys[kept], place, size, np.zeros(len(kept), bool)

    def add(self, keys: np.ndarray, coded: list[bytes]) -> None:
        """Remember the ids of new words, given in the order of their keys."""
        size = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        at = np.searchsorted(self.keys, keys)
        self.keys, self.recent = np.insert(self.keys, at, keys), np.insert(self.recent, at, True)
        self.place = np.insert(self.place, at, len(self.ids) + np.cumsum(size) - size)
        self.size = np.insert(self.size, at, size)
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(coded), np.uint32)])

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        words = Words(texts, UNCHANGED)
        data = words.raw.tobytes()
        whole = np.union1d(oddly_spaced(words.raw, words.origins), with_any(self.added, data, words.origins)).tolist()
        starts, ends = words.starts, words.ends
        # Words at the start of a text count as words after a line break; the break's id is dropped below.
        after_line = np.ones(len(starts), bool)
        after_line[starts > 0] = words.raw[starts[starts > 0] - 1] == ord("\n")
        opening = words.bounds[:-1][np.diff(words.bounds) > 0]
        after_line[opening] = True
        keys, first, which = np.unique(words.hashes * np.uint64(2) + after_line + (ends - starts).astype(np.uint64) * np.uint64(BASE),
                                       return_index=True, return_inverse=True)
        if np.count_nonzero(self.recent) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.keys, keys)
        unknown = np.ones(len(keys), bool)
        inside = at < len(self.keys)
        unknown[inside] = self.keys[at[inside]] != keys[inside]
        places = first[unknown]
        new = [("\n" if line else "") + data[a:b].decode()
               for line, a, b in zip(after_line[places].tolist(), starts[places].tolist(), ends[places].tolist())]
        self.add(keys[unknown], self.learn(new))
        at = np.searchsorted(self.keys, keys)
        self.recent[at] = True
        size, place = self.size[at][which], self.place[at][which]
        size[opening] -= 1
        place[opening] += 1
        stops = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(place - stops[:-1], size) + np.arange(stops[-1])]
        cuts = stops[words.bounds].tolist()
        out = [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        for i, found in zip(whole, self.plain([texts[i].as_py() or "" for i in whole])):
            out[i] = np.frombuffer(found, np.uint32)
        return out


UNCHANGED = byte_classes(b" \n", lower=False)
#: Of ASCII, what counts as white space for a tokenizer or for Python.
SPACE = np.isin(np.arange(256), [*range(9, 14), *range(28, 33)])
#: First bytes of characters among which there is other white space.
WIDE_SPACE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


def oddly_spaced(raw: np.ndarray, origins: np.ndarray) -> np.ndarray:
    """Texts with white space at an end or twice in a row, or with characters that may be wide spaces."""
    space = SPACE[raw]
    at = np.flatnonzero((space[1:] & space[:-1]) | WIDE_SPACE[raw[1:]])
    found = np.searchsorted(origins, at + 1, side="right") - 1
    filled = np.flatnonzero(np.diff(origins))
    first, last = origins[filled], origins[filled + 1] - 1
    return np.union1d(found, filled[space[first] | space[last] | WIDE_SPACE[raw[first]]])


def with_any(strings: list[bytes], data: bytes, origins: np.ndarray) -> np.ndarray:
    """Numbers of the texts, joined in ``data``, that hold one of the strings; perhaps a few others."""
    at = []
    for string in strings:
        place = data.find(string)
        while place >= 0:
            at.append(place)
            place = data.find(string, place + 1)
    return np.searchsorted(origins, np.array(at, int), side="right") - 1


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Tokenise ``docs(doc_id, text)`` in id order and write segments; returns
    the table read back, as ``(range, place, n_ids, segment)``: segments follow
    each other by range of document ids, and by place within it."""

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = Encoder.of(tokenizer), np.array([end_id], np.uint32)
        doc_ids: list[int] = []
        coded: list[np.ndarray] = []
        held = written = 0

        def segment() -> pa.RecordBatch:
            ids = np.concatenate(coded)
            data = write_segment(doc_ids, [len(c) + 1 for c in coded[::2]], ids)
            return pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([written], pa.int32()),
                 pa.array([len(ids)], pa.int64()), pa.array([data], pa.binary())],
                ["range", "place", "n_ids", "segment"],
            )

        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encode(part.column("text"))):
                    doc_ids.append(doc_id)
                    coded += [ids, end]
                    held += len(ids) + 1
                    if held >= SEGMENT_IDS:
                        yield segment()
                        doc_ids, coded, held, written = [], [], 0, written + 1
        if doc_ids:
            yield segment()

    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    whole = docs.select(doc_id.alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ordered = whole.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return saved(ordered.mapInArrow(build, "range int, place int, n_ids long, segment binary"))


def read_tokens(segments: DataFrame) -> DataFrame:
    """doc_id, start (ids before the document in the whole store), n_tokens and
    token_ids (little-endian uint32) of every document."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for base, data in zip(batch.column("start").to_pylist(), batch.column("segment")):
                doc_ids, sizes, ids = read_segment(data.as_py())
                ends = np.cumsum(sizes)
                for at in range(0, len(sizes), 256):
                    own = slice(at, at + 256)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids[own], mask=doc_ids[own] == NO_ID), pa.array(base + ends[own] - sizes[own]), pa.array(sizes[own]),
                         pa.array([ids[e - n : e].tobytes() for e, n in zip(ends[own].tolist(), sizes[own].tolist())], pa.binary())],
                        ["doc_id", "start", "n_tokens", "token_ids"],
                    )

    before = Window.orderBy("range", "place").rowsBetween(Window.unboundedPreceding, -1)
    starts = segments.select("range", "place", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    return segments.join(starts, ["range", "place"]).select("start", "segment").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, token_ids binary"
    )


def store_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token ids, read the store back and give each document's place and checksum.

    ``tokenizer`` defaults to the byte-level vocabulary in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    stored = read_tokens(write_tokens(read_table(spark, root, "documents"), path))
    return stored.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
