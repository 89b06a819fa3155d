from __future__ import annotations

import random

import pytest

from verst.operators.spelling import correct_queries, nearest_words
from verst.plans import text as jobs


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def nearest(word: str, df: dict[str, int]) -> str | None:
    most = 1 if len(word) <= 5 else 2
    found = [(d, -df[w], w) for w in df if abs(len(w) - len(word)) <= most and (d := edits(word, w)) <= most]
    return min(found)[2] if found else None


def test_nearest_words_equal_a_comparison_with_all(spark):
    rng = random.Random(7)
    df = {"".join(rng.choices("abё", k=rng.randint(1, 9))): rng.randint(1, 3) for _ in range(1500)}
    asked = {"".join(rng.choices("abёz", k=rng.randint(1, 11))) for _ in range(400)} - df.keys()
    words = spark.createDataFrame([(w,) for w in asked], "word string")
    found = dict(map(tuple, nearest_words(words, spark.createDataFrame(list(df.items()), "word string, df long")).collect()))
    assert found == {w: n for w in asked if (n := nearest(w, df))}


def test_lists_keep_order_and_repeats(spark):
    rows = [(1, [" Pease", "war", None, "the", "pease", "", "zzzzzz"]), (2, None), (3, []), (4, ["the"])]
    queries = spark.createDataFrame(rows, "query_id long, words array<string>")
    dictionary = spark.createDataFrame([("peace", 4), ("war", 9), ("please", 5)], "word string, df long")
    stop = spark.createDataFrame([("the",)], "word string")
    once = correct_queries(queries, dictionary, stop)
    expected = {1: (["please", "war", "please", "zzzzzz"], 1), 2: ([], 0), 3: ([], 0), 4: ([], 0)}
    assert {r.query_id: (r.words, r.unknown) for r in once.collect()} == expected
    assert sorted(correct_queries(once, dictionary, stop).collect()) == sorted(once.collect())


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_word_queries_equal_a_comparison_with_all(spark, data_dir, size):
    root = f"{data_dir}/{size}"
    df = dict(jobs.word_idf(spark, root).select("word", "df").collect())
    stop = {r.word for r in jobs.read_stop_words(spark, root).collect()}
    known: dict[str, str | None] = {}
    found = {r.query_id: (r.words, r.unknown) for r in jobs.correct_word_queries(spark, root).collect()}
    queries = spark.read.parquet(f"{root}/word_queries.parquet").collect()
    assert found.keys() == {r.query_id for r in queries}
    for r in queries[:400]:
        words = [w.strip().lower() for w in r.words or [] if w is not None]
        fixed = []
        for w in (w for w in words if w and w not in stop):
            if w not in known:
                known[w] = w if w in df else nearest(w, df)
            fixed.append((known[w] or w, known[w] is None))
        assert found[r.query_id] == ([w for w, _ in fixed], sum(u for _, u in fixed))
