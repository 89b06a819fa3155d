from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from verst.llm.repeats import collapse_runs, find_runs, summarise_runs


def all_runs(words: list, min_words: int, repeats: int) -> list[tuple[int, int, int]]:
    """Every run by trying each period at each place."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_words, repeats * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def repetitive(rng: random.Random) -> list[int]:
    words: list[int] = []
    while len(words) < rng.randrange(1, 160):
        piece = [rng.randrange(rng.choice([1, 2, 3, 30])) for _ in range(rng.randrange(1, 12))]
        words += piece * rng.choice([1, 1, 2, 3, 5, 9])
    return words


@pytest.mark.parametrize("min_words, repeats", [(24, 3), (6, 2), (4, 4)])
def test_runs_equal_a_search_of_every_period(min_words, repeats):
    rng = random.Random(min_words)
    for _ in range(300):
        words = repetitive(rng)
        symbols = np.array([*words, 1000])
        assert [tuple(r) for r in find_runs(symbols, min_words, repeats).tolist()] == all_runs(words, min_words, repeats)


def test_collapsed_texts_keep_the_first_period(spark):
    rng = random.Random(5)
    texts = {i: " ".join(f"w{w}" for w in repetitive(rng)) for i in range(200)}
    texts |= {200: None, 201: "", 202: " \n\t ", 203: "Ab ab  Ab\nab " * 20, 204: "no break " * 30, 205: "again and " * 40_000}
    rows = [(i, t, "x") for i, t in texts.items()] + [(None, "a b " * 20, "x"), (7, texts[7], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = collapse_runs(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        words = ("a b " * 20 if row.doc_id is None else texts[row.doc_id] or "").encode().split()
        expected = all_runs(words, 24, 3) if row.doc_id != 205 else [(0, 80_000, 2)]
        assert [tuple(r) for r in row.runs] == expected
        dropped = {i for s, n, p in expected for i in range(s + p, s + n)}
        assert row.text.encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)


def test_summary_names_the_run_with_most_periods(spark):
    text = "a b c d " * 8 + "x " + "e f g " * 9 + "y " + "h i j " * 9
    docs = spark.createDataFrame([(1, text), (2, "nothing here")], "doc_id long, text string")
    one, two = summarise_runs(docs).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (3, 33, 27, 3, 9000)
    assert one.runs_sha256 == hashlib.sha256(b"0,32,4\n33,27,3\n61,27,3\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"a b c d x e f g y h i j").hexdigest()
    assert tuple(two)[1:6] == (0, None, None, None, None)
    assert two.runs_sha256 == hashlib.sha256(b"").hexdigest()


def test_empty_table(spark):
    assert summarise_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
