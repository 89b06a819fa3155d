from __future__ import annotations

import os
import struct
import wave

import numpy as np
import pytest

from verst.operators import checks, cleaning, matrix, pixels, stats
from verst.sources import files, generators


def _bmp(path: str, rgb: np.ndarray) -> None:
    """Write a 24-bit BMP (rows bottom-up, B G R, padded to 4 bytes)."""
    h, w, _ = rgb.shape
    row = w * 3 + (-(w * 3)) % 4
    data = bytearray()
    for y in range(h - 1, -1, -1):
        line = bytearray()
        for x in range(w):
            r, g, b = (int(v) for v in rgb[y, x])
            line += bytes((b, g, r))
        data += line + bytes(row - len(line))
    header = b"BM" + struct.pack("<IHHI", 54 + len(data), 0, 0, 54)
    info = struct.pack("<IiiHHIIiiII", 40, w, h, 1, 24, 0, len(data), 2835, 2835, 0, 0)
    with open(path, "wb") as f:
        f.write(header + info + bytes(data))


def test_corpus_and_word_list_readers(spark, scratch):
    # Texts made up for the test.
    with open(os.path.join(scratch, "a.txt"), "w", newline="") as f:
        f.write("First line.\r\nSecond line!\r\n")
    with open(os.path.join(scratch, "stop.lst"), "w", newline="") as f:
        f.write("﻿and\n the \nThe\n\nthe\r\n")
    docs = files.read_corpus(spark, os.path.join(scratch, "a.txt")).collect()
    assert len(docs) == 1 and docs[0].text == "First line.\nSecond line!\n"
    words = sorted(r.word for r in files.read_word_list(spark, os.path.join(scratch, "stop.lst")).collect())
    assert words == ["The", "the", "﻿and"]


def test_image_folder_round_trip(spark, scratch):
    rng = np.random.default_rng(1)
    rgb = rng.integers(0, 256, size=(5, 7, 3), dtype=np.uint8)
    folder = os.path.join(scratch, "imgs")
    os.makedirs(folder)
    _bmp(os.path.join(folder, "one.bmp"), rgb)
    px = pixels.decode_pixels(files.read_images(spark, folder)).collect()
    assert len(px) == 35
    assert all((p.r, p.g, p.b) == tuple(int(v) for v in rgb[p.y, p.x]) for p in px)


def test_wav_round_trip(spark, scratch):
    folder = os.path.join(scratch, "wav")
    os.makedirs(folder)
    amps = np.array([0, 16384, -16384, 32767, -32768, 100], dtype="<i2")
    with wave.open(os.path.join(folder, "one.wav"), "wb") as w:
        w.setnchannels(1)
        w.setsampwidth(2)
        w.setframerate(8000)
        w.writeframes(amps.tobytes())
    got = sorted((r.idx, r.amp, r.sr) for r in files.read_samples(spark, folder).collect())
    assert [g[0] for g in got] == list(range(6))
    assert [g[1] for g in got] == pytest.approx((amps / 32768.0).tolist())
    assert {g[2] for g in got} == {8000}


def test_random_matrix_is_uniform_and_partition_free(spark):
    a = generators.random_matrix(spark, 20, seed=3)
    b = generators.random_matrix(spark, 20, seed=3).repartition(7)
    va = {(r.i, r.j): r.v for r in a.collect()}
    assert va == {(r.i, r.j): r.v for r in b.collect()}
    assert len(va) == 400 and all(0 <= v < 1 for v in va.values())


def test_linear_dataset_recovers_the_line(spark):
    pts = generators.linear_dataset(spark, n=2000, seed=42)
    line = stats.fit_line(stats.moments(pts)).first()
    assert line.w1 == pytest.approx(2.0, abs=0.05) and line.w0 == pytest.approx(1.0, abs=0.2)
    xs = sorted(r.x for r in pts.collect())
    assert xs[0] == 0.0 and xs[-1] == pytest.approx(10.0)


def test_matmul_matches_numpy(spark):
    rng = np.random.default_rng(2)
    a, b = rng.normal(size=(4, 3)), rng.normal(size=(3, 5))

    def cells(m):
        return spark.createDataFrame(
            [(1, i, j, float(m[i, j])) for i in range(m.shape[0]) for j in range(m.shape[1])],
            "matrix_id long, i long, j int, v double",
        )

    got = {(r.i, r.j): r.v for r in matrix.matmul(cells(a), cells(b)).collect()}
    c = a @ b
    assert all(abs(got[(i, j)] - c[i, j]) < 1e-12 for i in range(4) for j in range(5))


def test_compare_cells_reports_missing_and_different(spark):
    schema = "g long, i int, v int"
    actual = spark.createDataFrame([(1, 0, 5), (1, 1, 6), (1, 2, None)], schema)
    expected = spark.createDataFrame([(1, 0, 5), (1, 1, 7), (1, 3, 1), (1, 2, None)], schema)
    got = {r.i: r.equal for r in checks.compare_cells(actual, expected, ["g", "i"]).collect()}
    assert got == {0: True, 1: False, 2: True, 3: False}


def test_strict_integer_cast(spark):
    ok = spark.createDataFrame([(" 12 ",), ("-3",)], "t string")
    assert [r.t for r in cleaning.to_integer(ok, "t").collect()] == [12, -3]
    bad = spark.createDataFrame([("12",), ("1.5",)], "t string")
    assert [r.t for r in cleaning.to_integer(bad, "t", strict=False).collect()] == [12, None]
    with pytest.raises(Exception):
        cleaning.to_integer(bad, "t").collect()


def test_24_bit_recordings_keep_sign_and_scale(spark, scratch):
    values = [0, 1, -1, 8388607, -8388608, 4194304]
    with wave.open(os.path.join(scratch, "deep.wav"), "wb") as w:
        w.setnchannels(1)
        w.setsampwidth(3)
        w.setframerate(8000)
        w.writeframes(b"".join(v.to_bytes(3, "little", signed=True) for v in values))
    got = files.read_samples(spark, scratch).orderBy("idx").collect()
    assert [r.amp for r in got] == [v / 8388608 for v in values]


@pytest.mark.parametrize("after, valid", [("", True), (" \n", True), ("]", False), ("] junk", False), ("][1]", False), ("}", False), (", 1", False), (',"y":1', False)])
def test_a_payload_with_text_after_its_object_is_invalid(spark, after, valid):
    payload = '{"puzzle": "%s", "solution": "%s"}' % ("0" * 81, "1" * 81)
    df = spark.createDataFrame([(1, payload + after)], "grid_id long, payload string")
    assert [r.valid for r in checks.parse_payloads(df).collect()] == [valid]
