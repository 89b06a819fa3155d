"""Secrets against plain searches. All credentials here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from verst.llm import secrets

PATTERNS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    ("access", r"AKIA[A-Z0-9]+"),
    ("hex", r"[0-9a-f]+"),
]


def base_spans(text: str) -> list[tuple[int, int, int]]:
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            long_enough = {"assign": lambda: len(m[2]) >= 6, "access": lambda: len(m[0]) >= 20, "hex": lambda: len(m[0]) >= 24}
            if long_enough[kind]():
                found.append((m.start(), order, m.end()))
    return sorted(found)


def test_base_columns_equal_a_plain_search(spark, scratch):
    rng = random.Random(4)
    parts = ["password", "Token", "API_KEY", "apikey", '"', "'", " ", ": ", "=", " = ", "abc", "hunter2x", "AKIA", "A1B2C3D4E5F6G7H8",
             "0123456789abcdef", "deadbeef", "é", "😀", "\n", "secret:", "x.y-z/"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(400)] + [None, "", "token=" + "a" * 5, "token=" + "a" * 6]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in secrets.scan_documents(spark, scratch).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        spans = base_spans(text or "")
        named = ",".join(f"{PATTERNS[order][0]}:{start}:{end}" for start, order, end in spans)
        counts = [sum(order == kind for _, order, _ in spans) for kind in range(3)]
        assert [got[i].n_assign, got[i].n_access, got[i].n_hex] == counts, text
        assert got[i].base_sha256 == hashlib.sha256(named.encode()).hexdigest()


def test_evidence_adds_up_over_strings_of_any_length(spark):
    rng = random.Random(6)
    model = bytes(rng.randint(1, 127) for _ in range(128 * 128))
    values = ["".join(rng.choices(secrets.KEY_CHARACTERS, k=n)) for n in (2, 20, 21, 500, 500_000)]
    rows = spark.createDataFrame(list(enumerate(values)), "i int, value string").repartition(2)
    got = {r.i: r.e for r in rows.select("i", secrets.evidence(F.col("value"), model).alias("e")).collect()}
    for i, value in enumerate(values):
        assert got[i] == pytest.approx(sum(model[128 * ord(a) + ord(b)] - 64 for a, b in zip(value, value[1:])) / 8)
