from __future__ import annotations

import os
import random
import wave

import numpy as np
import pytest

from verst.operators import signals
from verst.plans.signals import find_speech_in_files
from verst.sources import files, wav


def write_wav(path: str, values: np.ndarray, width: int, rate: int = 8000, channels: int = 1) -> None:
    with wave.open(path, "wb") as out:
        out.setnchannels(channels)
        out.setsampwidth(width)
        out.setframerate(rate)
        out.writeframes(values.astype("<i4").view(np.uint8).reshape(-1, 4)[:, :width].tobytes())


@pytest.mark.parametrize("width, channels", [(2, 1), (3, 2), (4, 1)])
def test_a_long_recording_is_read_by_several_tasks(spark, scratch, monkeypatch, width, channels):
    monkeypatch.setattr(wav, "BATCH_SAMPLES", 700)
    values = np.random.default_rng(1).integers(-(2 ** (8 * width - 1)), 2 ** (8 * width - 1), 5003 * channels)
    write_wav(os.path.join(scratch, "long.wav"), values, width, channels=channels)
    write_wav(os.path.join(scratch, "short.WAV"), np.arange(3 * channels), width, channels=channels)
    write_wav(os.path.join(scratch, "empty.wav"), np.zeros(0), width, channels=channels)
    open(os.path.join(scratch, "notes.txt"), "w").close()
    spark.dataSource.register(wav.WavSamples)
    samples = spark.read.format("wav_samples").option("splitBytes", 1001).load(f"file://{scratch}")
    assert samples.rdd.getNumPartitions() > 8
    rows = samples.filter("path like '%long.wav'").orderBy("idx").collect()
    assert [r.idx for r in rows] == list(range(5003))
    expected = (values / 2 ** (8 * width - 1)).reshape(-1, channels).mean(axis=1)
    assert [r.amp for r in rows] == pytest.approx(expected.tolist())
    assert samples.count() == 5006


def test_no_recordings_and_no_folder(spark, scratch):
    assert files.read_samples(spark, scratch).count() == 0
    with pytest.raises(Exception, match="nowhere"):
        files.read_samples(spark, f"{scratch}/nowhere").count()


def test_runs_of_frames_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(signals, "RUN_CHUNK", 5)
    rng = random.Random(2)
    frames = {(s, f) for s in (1, 2, 3) for f in range(200) if rng.random() < (0.3, 0.8, 0.97)[s - 1]}
    frames |= {(4, f) for f in range(40)}
    found = signals.merge_frames(spark.createDataFrame(sorted(frames), "signal_id long, frame long")).collect()
    covered = sorted((s, f) for s, first, last in found for f in range(first, last + 1))
    assert covered == sorted(frames)
    assert not [r for r in found if (r.signal_id, r.first - 1) in frames or (r.signal_id, r.last + 1) in frames]


def test_speech_is_found_in_a_folder(spark, scratch):
    loud, quiet = np.full(240, 2**22), np.full(240, 3)
    write_wav(os.path.join(scratch, "12.wav"), np.concatenate([quiet, loud, loud, quiet, loud, loud[:100]]), 3)
    write_wav(os.path.join(scratch, "13.wav"), np.concatenate([quiet] * 5), 2)
    rows = sorted(map(tuple, find_speech_in_files(spark, scratch).collect()))
    assert rows == [(12, 240, 720, 0.03, 0.09), (12, 960, 1200, 0.12, 0.15)]
