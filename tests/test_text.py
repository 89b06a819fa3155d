from __future__ import annotations

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_matches_sql, assert_same_rows, rows_of_spark
from verst.functions.strings import tokens
from verst.operators import search, text
from verst.plans import text as jobs
from verst.plans.text_sql import TEXT_SQL

T0 = dt.datetime(2026, 1, 1)


def _books(spark, rows):
    return spark.createDataFrame(rows, "book_id long, loaded_at timestamp, body string")


def _stop(spark, words):
    return spark.createDataFrame([(w,) for w in words], "word string")


def _pipeline(spark, body, stop_words):
    books = text.latest_versions(_books(spark, [(1, T0, body)]), "book_id", "loaded_at", ["body"])
    sentences = text.split_sentences(books)
    clean = text.remove_stopwords(text.tokenize(sentences), text.clean_word_list(_stop(spark, stop_words)))
    return books, sentences, clean


def test_small_corpus_tokens_and_index(spark):
    _, sentences, clean = _pipeline(spark, "War and peace. Peace, peace now! The. Кто-то saw WAR?", ["and", "the"])
    got = {(r.sent_pos, tuple(r.tokens)) for r in clean.collect()}
    assert got == {
        (0, ("war", "peace")),
        (1, ("peace", "peace", "now")),
        (2, ()),
        (3, ("кто", "то", "saw", "war")),
    }
    numbered = text.number_sentences(clean).orderBy("sent_id").collect()
    assert [(r.sent_id, r.sent_pos) for r in numbered] == [(0, 0), (1, 1), (2, 3)]
    postings = search.build_postings(clean)
    assert search.vocabulary_size(postings).first().n_words == 6
    assert text.longest_sentence(clean).first().n_tokens == 4


def test_search_rules(spark):
    _, _, clean = _pipeline(spark, "War and peace. Peace, peace now! The. Кто-то saw WAR?", ["and", "the"])
    postings = search.build_postings(clean)
    queries = spark.createDataFrame(
        [(1, ["war"]), (2, ["war", "peace"]), (3, ["War"]), (4, ["the"]), (5, []), (6, None),
         (7, ["war", None]), (8, ["war", "war"]), (9, ["war", "absent"])],
        "query_id long, words array<string>",
    )
    got = sorted((r.query_id, r.sent_pos) for r in search.search_all(postings, queries).collect())
    assert got == [(1, 0), (1, 3), (2, 0), (8, 0), (8, 3)]


def test_idf_and_tfidf_values(spark):
    _, _, clean = _pipeline(spark, "War and peace. Peace, peace now! The. Кто-то saw WAR?", ["and", "the"])
    postings = search.build_postings(clean)
    idf = {r.word: r.idf for r in search.inverse_document_frequency(postings).collect()}
    assert idf["war"] == pytest.approx(0.0)
    assert idf["now"] == pytest.approx(math.log(3 / 2))
    w = {(r.sent_pos, r.word): r.tfidf for r in search.tfidf(postings).collect()}
    assert w[(1, "now")] == pytest.approx(math.log(1.5) / 3)
    one = search.build_postings(_pipeline(spark, "Word", [])[2])
    assert search.inverse_document_frequency(one).first().idf == pytest.approx(-math.log(2))


def test_strip_and_stop_list_rules(spark):
    # Entries made up for the test: BOM prefix, no-break spaces, CR, repeats.
    stop = text.clean_word_list(_stop(spark, ["﻿и", "", " так ", "но\r", "\xa0то\xa0", "The", "the", "the", None]))
    assert sorted(r.word for r in stop.collect()) == sorted(["﻿и", "так", "но", "то", "The", "the"])


def test_split_keeps_positions_and_inner_text(spark):
    books = _books(spark, [(1, T0, "﻿A...b?! c… d\r\n.  "), (2, T0, None), (3, T0, "  ")])
    rows = sorted((r.book_id, r.sent_pos, r.sentence) for r in text.split_sentences(books).collect())
    assert rows == [(1, 0, "﻿A"), (1, 3, "b"), (1, 5, "c… d")]


def test_latest_version_wins_even_if_null(spark):
    books = _books(spark, [(1, T0, "Old text."), (1, T0 + dt.timedelta(days=1), None), (2, T0, "x"), (2, T0, "x")])
    cur = {r.book_id: r.body for r in text.latest_versions(books, "book_id", "loaded_at", ["body"]).collect()}
    assert cur == {1: None, 2: "x"}


def test_tokens_split_on_marks_digits_and_foreign_letters(spark):
    df = spark.createDataFrame([("café don't кто-то у́дача İx 12abc",)], "s string")
    toks = df.select(tokens(F.col("s")).alias("t")).first().t
    assert toks == ["caf", "don", "t", "кто", "то", "у", "дача", "x", "abc"]


def test_segmentation_rules(spark):
    body = "Он пришёл, т. е. ушёл. Потом А. С. Пушкин сказал: «Да!» Mr. Smith left... Then? yes. End"
    books = _books(spark, [(1, T0, body), (2, T0, None)])
    got = [r.sentence for r in text.segment_sentences(books).orderBy("sent_pos").collect()]
    assert got == [
        "Он пришёл, т. е. ушёл.",
        "Потом А. С. Пушкин сказал: «Да!»",
        "Mr. Smith left...",
        "Then? yes.",
        "End",
    ]


@pytest.mark.parametrize("others", [0, 12_000])
def test_remove_stopwords_with_short_and_long_lists(spark, others):
    stop_words = ["and", "the", *[f"other{i}" for i in range(others)]]
    _, _, clean = _pipeline(spark, "War and peace. Peace, peace now! The. Кто-то saw WAR?", stop_words)
    got = {(r.sent_pos, tuple(r.tokens)) for r in clean.collect()}
    assert got == {(0, ("war", "peace")), (1, ("peace", "peace", "now")), (2, ()), (3, ("кто", "то", "saw", "war"))}


def test_number_sentences_is_dense_across_many_ranges(spark):
    rows = [(b, p, ["w"] if (b + p) % 3 else []) for b in range(40) for p in range(7)]
    clean = spark.createDataFrame(rows, "book_id long, sent_pos int, tokens array<string>")
    got = text.number_sentences(clean, ranges=5).orderBy("sent_id").collect()
    expected = [(b, p) for b, p, t in sorted(rows) if t]
    assert [(r.book_id, r.sent_pos) for r in got] == expected
    assert [r.sent_id for r in got] == list(range(len(expected)))


@pytest.mark.parametrize("name", sorted(TEXT_SQL))
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_jobs_match_reference_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(getattr(jobs, name)(spark, root), root, TEXT_SQL[name])


def test_saved_index_round_trip_and_rebuild(spark, small_root):
    first = jobs.build_sentence_index(spark, small_root)
    n = first.count()
    again = jobs.build_sentence_index(spark, small_root)
    assert again.count() == n
    assert again.columns == ["word", "book_id", "sent_pos", "n"]


def test_approx_vocabulary_within_two_percent(spark, small_root):
    exact = jobs.vocabulary_size(spark, small_root).first().n_words
    est = jobs.approx_vocabulary_size(spark, small_root).first().n_words_est
    assert abs(est - exact) <= 0.02 * exact


def test_tf_sums_to_one(spark, small_root):
    w = jobs.sentence_tfidf_weights(spark, small_root)
    sums = w.groupBy("book_id", "sent_pos").agg(F.sum("tf").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in sums)


def test_term_weight_lookup(spark, small_root):
    weights = jobs.sentence_tfidf_weights(spark, small_root)
    some = weights.orderBy("book_id", "sent_pos", "word").first()
    requests = spark.createDataFrame(
        [(some.book_id, some.sent_pos, some.word), (some.book_id, some.sent_pos, some.word),
         (some.book_id, some.sent_pos, None), (some.book_id, some.sent_pos, "notaword"), (-1, 0, None)],
        "book_id long, sent_pos int, word string",
    )
    got = jobs.term_weight_lookup(spark, small_root, requests).collect()
    expected = weights.filter((F.col("book_id") == some.book_id) & (F.col("sent_pos") == some.sent_pos)).count()
    assert len(got) == expected


def test_two_round_top_k_equals_one_window(spark):
    from pyspark.sql import Window

    rows = [(g, i, float((i * 7919) % 13)) for g in range(3) for i in range(500)]
    df = spark.createDataFrame(rows, "g long, i long, s double")
    order = [F.col("s").desc(), F.col("i").asc()]
    got = search.top_k_per_group(df, ["g"], order, 10, ["i"], spread=8)
    ref = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).filter("rank <= 10")
    assert sorted((r.g, r.rank, r.i) for r in got.collect()) == sorted((r.g, r.rank, r.i) for r in ref.collect())


def _segment_reference(body: str) -> list[str]:
    """Character-scanning statement of the segmentation rules."""
    import unicodedata

    marks, quotes = set(".?!…"), set("»”\"")
    abbreviations = ("т. е", "т. к", "и т. д", "г", "см", "др", "Mr", "Dr", "e.g", "i.e", "etc", "St")

    def is_letter(ch):
        return unicodedata.category(ch).startswith("L")

    def is_space(ch):
        return ch.isspace()

    def whole_word_before(start, word):
        if not body[:start].endswith(word):
            return False
        k = start - len(word)
        return k == 0 or not is_letter(body[k - 1])

    cuts, n, i = [], len(body), 0
    while i < n:
        if body[i] in marks and (i == 0 or body[i - 1] not in marks):
            start, end = i, i
            while end < n and body[end] in marks:
                end += 1
            after = end + 1 if end < n and body[end] in quotes else end
            options = [after, end] if after != end else [end]
            blocked = any(whole_word_before(start, a) for a in abbreviations) or (
                start >= 1 and unicodedata.category(body[start - 1]) == "Lu"
                and (start == 1 or not is_letter(body[start - 2]))
            )
            for e in options:
                k = e
                while k < n and is_space(body[k]):
                    k += 1
                if not blocked and k > e and k < n and unicodedata.category(body[k]) == "Lu":
                    cuts.append(e)
                    break
            i = end
        else:
            i += 1
    pieces, prev = [], 0
    for c in cuts + [n]:
        pieces.append(body[prev:c])
        prev = c
    return [p.strip() for p in pieces if p.strip()]


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_segmentation_matches_reference_rules(spark, request, which):
    root = request.getfixturevalue(which)
    books = {r.book_id: r.body for r in jobs.current_books(spark, root).collect()}
    got = {}
    for r in jobs.segment_sentences(spark, root).collect():
        got.setdefault(r.book_id, {})[r.sent_pos] = r.sentence
    for book_id, body in books.items():
        expected = _segment_reference(body) if body else []
        mine = [got.get(book_id, {})[k] for k in sorted(got.get(book_id, {}))]
        assert mine == expected, book_id


def test_popular_query_and_common_word_find_all_sentences(spark):
    # 300 sentences hold both words; 200 queries ask for them.
    postings = spark.createDataFrame(
        [(w, 1, i, 1) for i in range(300) for w in ("sea", "war")] + [("war", 2, i, 1) for i in range(50)],
        "word string, book_id long, sent_pos int, n long",
    )
    queries = spark.createDataFrame([(q, ["war", "sea"]) for q in range(200)] + [(200, ["war"])], "query_id long, words array<string>")
    found = search.search_all(postings, queries)
    assert found.count() == found.distinct().count() == 200 * 300 + 350


def test_second_search_reuses_the_saved_index(spark, odd_root):
    jobs.search_sentence_index(spark, odd_root).count()
    first = jobs.sentence_postings(spark, odd_root).inputFiles()
    jobs.search_sentence_index(spark, odd_root).count()
    assert jobs.sentence_postings(spark, odd_root).inputFiles() == first


def test_wanted_sentences_get_the_weights_of_the_whole_corpus(spark, odd_root):
    postings = jobs.sentence_postings(spark, odd_root)
    wanted = postings.where("sent_pos % 7 = 0").select("book_id", "sent_pos")
    got = search.tfidf(postings, wanted=wanted)
    assert got.count() > 0
    assert_same_rows(rows_of_spark(got), rows_of_spark(search.tfidf(postings).where("sent_pos % 7 = 0")), rel=1e-12)


def broadcasts_of_copies(df) -> list[str]:
    """Broadcasts, in the plan that ran, of rows copied to every slice of a join."""
    df.count()
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    found = []
    for n, line in enumerate(lines):
        depth = line.find("BroadcastExchange")
        for below in lines[n + 1:] if depth >= 0 else []:
            if len(below) - len(below.lstrip(" :+-*")) <= depth - 3:
                break
            if "explode" in below and "_slice" in below:
                found.append(line)
    return found


def test_copies_for_a_sliced_join_are_not_broadcast(spark):
    many = spark.range(100).selectExpr("id % 3 as k", "id as unit")
    few = spark.createDataFrame([(0, "a"), (1, "b")], "k long, v string")
    joined = search.join_sliced(many, few, "k", ["unit"])
    assert joined.count() == 67
    assert broadcasts_of_copies(joined) == []


def test_only_lists_of_words_are_broadcast(spark, small_root):
    """Saved tables look small by their files, so what grows with units and queries must be shuffled."""
    postings = jobs.book_postings(spark, small_root)
    queries = spark.read.parquet(f"{small_root}/word_queries.parquet")
    requests = postings.select("book_id", "word").limit(50)
    for found in (
        search.search_all(postings, queries, jobs.BOOK),
        search.ranked_search(postings, queries, unit=jobs.BOOK),
        search.term_weights(search.tfidf(postings, jobs.BOOK, wanted=requests), requests, jobs.BOOK),
    ):
        assert found.count() > 0
        plan = found._jdf.queryExecution().executedPlan().toString()
        keys = re.findall(r"HashedRelationBroadcastMode\(List\((.*?)\),", plan)
        assert all(re.fullmatch(r"input\[\d+, string, \w+\]", key) for key in keys), keys
