"""A Spark data source for folders of PCM WAV recordings.

Recordings are cut by byte range: a long one is read by several tasks, and many
short ones share a task. A task reads the header of each file it has a part of
and then only its own range, a bounded number of samples at a time.
"""

from __future__ import annotations

import wave
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

#: A task reads about so many bytes.
SPLIT_BYTES = 32 << 20
#: Samples decoded at once.
BATCH_SAMPLES = 1 << 16


def decode_pcm(raw: bytes, width: int, channels: int) -> np.ndarray:
    """Amplitudes from -1 to 1 of little-endian samples of ``width`` bytes, averaged over channels."""
    if width == 1:
        values = np.frombuffer(raw, np.uint8).astype(float) - 128.0
    elif width == 3:
        low, middle, high = np.frombuffer(raw, np.uint8).reshape(-1, 3).T.astype(np.int32)
        values = (low | middle << 8 | (high.astype(np.int8).astype(np.int32) << 16)).astype(float)
    elif width in (2, 4):
        values = np.frombuffer(raw, f"<i{width}").astype(float)
    else:
        raise ValueError(f"unsupported sample width {width}")
    return (values / 2.0 ** (8 * width - 1)).reshape(-1, channels).mean(axis=1)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(path)


@dataclass
class FileRanges(InputPartition):
    """Parts of files for one task: path, first byte of the samples and the one after the last (None: all)."""

    parts: list[tuple[str, int, int | None]]


def deal(files: list[tuple[str, int]], split_bytes: int) -> list[FileRanges]:
    """Cut files of the given sizes into ranges and give each task about ``split_bytes``."""
    tasks, held = [FileRanges([])], 0
    for path, size in files:
        starts = range(0, max(size, 1), split_bytes)
        for start in starts:
            if held >= split_bytes:
                tasks.append(FileRanges([]))
                held = 0
            tasks[-1].parts.append((path, start, None if start == starts[-1] else start + split_bytes))
            held += min(split_bytes, size - start)
    return tasks


class WavReader(DataSourceReader):
    def __init__(self, path: str, split_bytes: int):
        self.path, self.split_bytes = path, split_bytes

    def partitions(self) -> list[FileRanges]:
        system, path = file_system(self.path)
        found = system.get_file_info(path)
        if found.type == fs.FileType.NotFound:
            raise FileNotFoundError(self.path)
        listed = system.get_file_info(fs.FileSelector(path)) if found.type == fs.FileType.Directory else [found]
        return deal(sorted((f.path, f.size) for f in listed if f.is_file and f.extension.lower() == "wav"), self.split_bytes)

    def read(self, partition: FileRanges) -> Iterator[pa.RecordBatch]:
        system, _ = file_system(self.path)
        for path, start, end in partition.parts:
            with system.open_input_file(path) as file, wave.open(file) as recording:
                width, channels, rate = recording.getsampwidth(), recording.getnchannels(), recording.getframerate()
                size, total = width * channels, recording.getnframes()
                at = min(total, -(-start // size))
                last = total if end is None else min(total, -(-end // size))
                recording.setpos(at)
                while at < last:
                    raw = recording.readframes(min(BATCH_SAMPLES, last - at))
                    amp = decode_pcm(raw[: len(raw) // size * size], width, channels)
                    if not len(amp):
                        break  # the file ends before its header says so
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path] * len(amp)), pa.array(np.arange(at, at + len(amp))), pa.array(amp),
                         pa.array(np.full(len(amp), rate, np.int32))],
                        ["path", "idx", "amp", "sr"],
                    )
                    at += len(amp)


class WavSamples(DataSource):
    """``spark.read.format("wav_samples").load(folder)``: one row per sample."""

    @classmethod
    def name(cls) -> str:
        return "wav_samples"

    def schema(self) -> str:
        return "path string, idx long, amp double, sr int"

    def reader(self, schema) -> WavReader:
        return WavReader(self.options["path"], int(self.options.get("splitBytes", SPLIT_BYTES)))
