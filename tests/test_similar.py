from __future__ import annotations

import math
import random

import pytest

from sqlcheck import assert_matches_sql
from verst.operators import similar
from verst.plans import text as jobs
from verst.plans.text_sql import FIND_SIMILAR_BOOKS_SQL


def by_all_pairs(weights: list[tuple[int, str, float]], k: int) -> dict[int, list[tuple[int, float]]]:
    vectors: dict[int, dict[str, float]] = {}
    for unit, word, w in weights:
        vectors.setdefault(unit, {})[word] = w
    length = {u: math.sqrt(sum(w * w for w in v.values())) for u, v in vectors.items()}
    out = {}
    for a, v in vectors.items():
        scores = {
            b: sum(w * other.get(word, 0.0) for word, w in v.items()) / (length[a] * length[b])
            for b, other in vectors.items() if a != b and length[a] and length[b]
        }
        ranked = sorted((-round(s, 9), b) for b, s in scores.items() if s > 0)
        if ranked:
            out[a] = [(b, -s) for s, b in ranked[:k]]
    return out


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("small", [False, True])
def test_matches_equal_a_comparison_of_all_pairs(spark, monkeypatch, seed, small):
    if small:  # few first matches leave loose bounds, and lists are sliced
        for name in ("HEAVY_WORDS", "CHAMPIONS", "SLICE_UNITS"):
            monkeypatch.setattr(similar, name, 2)
    rng = random.Random(seed)
    value = {f"w{i}": rng.choice([-0.1, 0.0, 0.5, 1.0, 3.0]) for i in range(60)}
    texts = {u: {f"w{int(60 * rng.random() ** 3)}" for _ in range(rng.randrange(1, 25))} for u in range(120)}
    texts |= {200 + u: texts[3] for u in range(12)}  # equal units: ties go to the smaller id
    texts |= {300: {"alone"}, 301: {"void"}}
    value |= {"alone": 1.0, "void": 0.0}
    weights = [(u, w, value[w] * (1 + (u * len(w)) % 3)) for u, words in texts.items() for w in sorted(words)]
    df = spark.createDataFrame(weights, "book_id long, word string, tfidf double")
    found: dict[int, list] = {}
    for r in sorted(similar.most_similar(df, "book_id", 5).collect()):
        found.setdefault(r.book_id, []).append((r.similar_id, round(r.similarity, 9)))
        assert r.rank == len(found[r.book_id])
    expected = by_all_pairs(weights, 5)
    assert found.keys() == expected.keys()
    for unit, matches in expected.items():
        assert [b for b, _ in found[unit]] == [b for b, _ in matches]
        assert [s for _, s in found[unit]] == pytest.approx([s for _, s in matches], abs=2e-9)


def test_common_words_do_not_pair_all_their_units(spark):
    """400 units in 40 topics share twenty common words; few pairs need a full score."""
    rng = random.Random(4)
    rows = [(u, f"t{u % 40}_{i}", 1.0 + rng.random()) for u in range(400) for i in range(10)]
    rows += [(u, f"c{i}", 0.1) for u in range(400) for i in range(20)]
    vectors = similar.unit_weights(spark.createDataFrame(rows, "id long, word string, tfidf double"), "id").cache()
    least = vectors.select("unit").distinct().selectExpr("unit", "0.8D as least")
    assert similar.candidate_pairs(vectors, least).count() == 400 * 9


def test_equal_units_do_not_bring_all_their_pairs(spark):
    """Of 300 equal units each has 299 others of the same score; k of them are enough."""
    rows = [(u, f"w{i}", 1.0 + i) for u in range(300) for i in range(5)]
    vectors = similar.unit_weights(spark.createDataFrame(rows, "id long, word string, tfidf double"), "id").cache()
    least = vectors.select("unit").distinct().selectExpr("unit", "0.5D as least")
    found = similar.candidate_pairs(vectors, least, 3).collect()
    assert len(found) == 300 * 3
    assert {r.other for r in found if r.unit == 7} == {0, 1, 2}


@pytest.mark.parametrize("size", ["odd", "sf0.001", "sf0.1"])
def test_similar_books_match_sql(spark, data_dir, size):
    root = f"{data_dir}/{size}"
    assert_matches_sql(jobs.find_similar_books(spark, root), root, FIND_SIMILAR_BOOKS_SQL)
