"""Inverted index, conjunctive word search and tf-idf weights.

The index is kept as rows ``(word, <unit key>, n)`` -- never as one array per
word -- so a very common word spreads over many tasks like any other data.
``unit`` is the key of the searchable unit: ``(book_id, sent_pos)`` for
sentences, ``(book_id,)`` for whole books.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verst.functions.strings import SENTENCE_CUT, WORD_LETTERS
from verst.storage import materialize

SENTENCE = ("book_id", "sent_pos")


def build_postings(
    clean: DataFrame, unit: Sequence[str] = SENTENCE, col: str = "tokens"
) -> DataFrame:
    """One row per distinct (word, unit) with ``n``, the word's occurrences
    among the unit's tokens. Units without tokens add nothing."""
    # explode_outer plus a null filter: a plain explode makes the optimizer
    # add a non-empty check that would evaluate the token expression twice.
    return (
        clean.select(*unit, F.explode_outer(col).alias("word"))
        .filter(F.col("word").isNotNull())
        .groupBy("word", *unit)
        .agg(F.count("*").alias("n"))
        .select("word", *unit, "n")
    )


def postings_from_text(
    docs: DataFrame,
    stop_words: DataFrame,
    key: Sequence[str] = ("book_id",),
    text: str = "body",
) -> DataFrame:
    """Postings straight from document text: cut at every ``.``, ``?``, ``!``
    (the piece position is ``sent_pos``), words as lower-cased letter runs,
    stop entries removed, counted per (word, sentence).

    Rows all the way: tokens are exploded and lower-cased by generated code,
    and stop words leave through an anti-join (a broadcast hash join when the
    list is small), so no per-token lambda runs. White space never forms a
    word, so pieces need no stripping here.
    """
    pieces = docs.select(
        *key, F.posexplode_outer(F.split(F.col(text), SENTENCE_CUT, -1)).alias("sent_pos", "_piece")
    ).filter(F.col("_piece").isNotNull())
    raw = pieces.select(
        *key, "sent_pos", F.explode_outer(F.regexp_extract_all("_piece", F.lit(WORD_LETTERS), 0)).alias("_w")
    ).filter(F.col("_w").isNotNull())
    words = raw.select(*key, "sent_pos", F.lower("_w").alias("word"))
    kept = words.join(stop_words.select("word"), "word", "left_anti")
    unit = [*key, "sent_pos"]
    return kept.groupBy("word", *unit).agg(F.count("*").alias("n")).select("word", *unit, "n")


def coarsen_postings(postings: DataFrame, unit: Sequence[str]) -> DataFrame:
    """Roll postings up to a coarser unit (for instance sentences to books)."""
    return postings.groupBy("word", *unit).agg(F.sum("n").alias("n")).select("word", *unit, "n")


def posting_lists(postings: DataFrame, unit: Sequence[str] = SENTENCE) -> DataFrame:
    """List view of the index: each word with its ascending, repeat-free list
    of units and the list length ``df``. Postings hold each (word, unit) once,
    so the list needs no deduplication, only sorting."""
    units = F.sort_array(F.collect_list(F.struct(*unit)))
    return postings.groupBy("word").agg(units.alias("sentences")).select(
        "word", F.size("sentences").cast("bigint").alias("df"), "sentences"
    )


def vocabulary_size(postings: DataFrame) -> DataFrame:
    return postings.agg(F.count_distinct("word").alias("n_words"))


def approx_vocabulary_size(postings: DataFrame, lg_k: int = 18) -> DataFrame:
    """HyperLogLog sketch estimate of the vocabulary. Sketches merge by
    register maximum, so the estimate does not depend on partitioning or
    order. With ``2^18`` registers the relative standard error is about 0.2%,
    so a 2% bound holds with a wide margin; each task keeps one sketch of
    at most 256 KB."""
    sketch = F.hll_sketch_agg("word", lg_k)
    return postings.agg(F.hll_sketch_estimate(sketch).cast("double").alias("n_words_est"))


def _query_sets(queries: DataFrame, qid: str, words: str) -> DataFrame:
    """Distinct word sets of answerable queries, each with a set id.

    A null or empty list, or a list with a null element, can match nothing.
    Many queries share one popular set; each set is solved once.
    """
    qs = queries.select(qid, F.array_sort(F.array_distinct(F.col(words))).alias("_set")).filter(
        F.col("_set").isNotNull()
        & (F.size("_set") > 0)
        & F.forall("_set", lambda w: w.isNotNull())
    )
    # The sorted set itself is the set's id: exact, with no hash collisions.
    return qs.withColumn("_set_id", F.col("_set"))


def join_sliced(many: DataFrame, few: DataFrame, on: str, spread: Sequence[str], slices: int = 16) -> DataFrame:
    """Join on ``on`` when one of its values may hold much of ``many``: the
    rows of each value are dealt over slices by the columns ``spread``, and
    ``few`` is copied to every slice, so no task gets all rows of a value.

    Both sides are shuffled: Spark judges ``few`` by its size before it is
    copied and would otherwise send all copies through the driver."""
    dealt = many.withColumn("_slice", F.pmod(F.xxhash64(*spread), F.lit(slices)).cast("int"))
    copied = few.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    return dealt.join(copied.hint("merge"), [on, "_slice"]).drop("_slice")


def search_all(
    postings: DataFrame,
    queries: DataFrame,
    unit: Sequence[str] = SENTENCE,
    qid: str = "query_id",
    words: str = "words",
) -> DataFrame:
    """Units that contain every distinct word of each query.

    Plan: queries collapse to distinct word sets. For each set the rarest word
    (smallest document frequency) proposes candidate units; every candidate
    is then checked against all words of its set with an equi-join on the full
    posting key ``(word, unit)``, which no common word can skew. That join is
    always a shuffle: a saved index takes many times its file size in memory,
    so Spark would broadcast it for looking small. A set with a
    word missing from the index has no rarest word and yields nothing. Joins
    on a word or a set alone are sliced by unit, so neither a common word nor
    a popular set of words ends up in one task.
    """
    queries, hits = _set_hits(postings, queries, unit, qid, words)
    return join_sliced(hits, queries.select(qid, "_set_id"), "_set_id", unit).select(qid, *unit)


def _set_hits(
    postings: DataFrame, queries: DataFrame, unit: Sequence[str], qid: str, words: str
) -> tuple[DataFrame, DataFrame]:
    """Queries with their set id, and the units matching each distinct set."""
    queries = _query_sets(queries, qid, words)
    sets = queries.select("_set_id", "_set").dropDuplicates(["_set_id"])
    set_words = sets.select("_set_id", F.size("_set").alias("_k"), F.explode("_set").alias("word"))
    # Only postings of words some query asks for take part; the semi-join
    # is broadcast when the query vocabulary is small, so the rest of the
    # index is read once and never shuffled.
    postings = postings.select("word", *unit).join(set_words.select("word").distinct(), "word", "left_semi")
    doc_freq = postings.groupBy("word").agg(F.count("*").alias("_df"))
    scored = set_words.join(doc_freq, "word", "left")
    per_set = scored.groupBy("_set_id", "_k").agg(
        F.count("_df").alias("_found"), F.min_by("word", F.col("_df")).alias("_rarest")
    )
    # Sets with every word indexed, and the word that proposes candidates.
    seeds = per_set.filter(F.col("_found") == F.col("_k")).select(
        "_set_id", "_k", F.col("_rarest").alias("word")
    )
    candidates = join_sliced(postings, seeds, "word", unit).drop("word")
    checks = join_sliced(candidates, set_words.drop("_k"), "_set_id", unit)
    hits = (
        checks.join(postings.hint("merge"), ["word", *unit], "left_semi")
        .groupBy("_set_id", *unit)
        .agg(F.count("*").alias("_hits"), F.first("_k").alias("_k"))
        .filter(F.col("_hits") == F.col("_k"))
        .select("_set_id", *unit)
    )
    return queries, hits


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence, k: int, tie_key: Sequence[str], spread: int = 64
) -> DataFrame:
    """The first ``k`` rows of every group under ``order``, with a rank.

    Two rounds, so no group is sorted whole in one task: rows are first
    ranked within ``spread`` hash slices of their group (by ``tie_key``),
    keeping k per slice; the at most ``spread * k`` survivors per group are
    then ranked together.
    """
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*tie_key), F.lit(spread)))
    first = sliced.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*group, "_slice").orderBy(*order))
    ).filter(F.col("_r") <= k)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.filter(F.col("rank") <= k).drop("_slice", "_r").withColumn("rank", F.col("rank").cast("int"))


def ranked_search(
    postings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    unit: Sequence[str] = SENTENCE,
    qid: str = "query_id",
    words: str = "words",
) -> DataFrame:
    """The ``k`` best units containing all words of each query, scored by
    the summed tf-idf weight of the query's distinct words in the unit; ties
    go to the smaller unit key. Each distinct word set is scored and ranked
    once, then handed to every query that asked for it; only matching units
    are weighed."""
    queries, hits = _set_hits(postings, queries, unit, qid, words)
    hits = materialize(hits)
    weights = tfidf(postings, unit, wanted=hits)
    set_words = queries.select("_set_id", F.explode("_set").alias("word")).dropDuplicates(["_set_id", "word"])
    scored = (
        join_sliced(hits, set_words, "_set_id", unit)
        .join(weights.select(*unit, "word", "tfidf").hint("merge"), [*unit, "word"])
        .groupBy("_set_id", *unit)
        .agg(F.sum("tfidf").alias("score"))
    )
    order = [F.col("score").desc(), *[F.col(c).asc() for c in unit]]
    best = top_k_per_group(scored, ["_set_id"], order, k, list(unit))
    return join_sliced(queries.select(qid, "_set_id"), best, "_set_id", [qid]).select(qid, "rank", *unit, "score")


def unit_count(postings: DataFrame, unit: Sequence[str] = SENTENCE) -> DataFrame:
    """One row: ``N``, the number of indexed units."""
    return postings.select(*unit).distinct().agg(F.count("*").alias("N"))


def inverse_document_frequency(
    postings: DataFrame, unit: Sequence[str] = SENTENCE, smooth: bool = True
) -> DataFrame:
    """``df`` per word and ``idf = ln(N / (1 + df))`` (or ``ln(N / df)`` with
    ``smooth=False``). ``N`` is computed once, as a scalar subquery."""
    df = postings.groupBy("word").agg(F.count("*").alias("df"))
    n = unit_count(postings, unit).scalar()
    denominator = F.col("df") + 1 if smooth else F.col("df")
    return df.select("word", "df", F.ln(n / denominator).alias("idf"))


def term_frequency(postings: DataFrame, unit: Sequence[str] = SENTENCE) -> DataFrame:
    """``tf = n / tokens of the unit``; the window spans one unit only."""
    per_unit = Window.partitionBy(*unit)
    return postings.withColumn("tf", F.col("n") / F.sum("n").over(per_unit))


def tfidf(postings: DataFrame, unit: Sequence[str] = SENTENCE, wanted: DataFrame | None = None) -> DataFrame:
    """tf x idf for every posting, with no normalisation. With ``wanted``,
    only its units are weighed; document frequencies still count them all."""
    idf = inverse_document_frequency(postings, unit).select("word", "idf")
    weighed = postings
    if wanted is not None:  # shuffled by unit, as the term frequencies need it anyway
        weighed = postings.join(wanted.select(*unit).distinct().hint("merge"), list(unit), "left_semi")
    return (
        term_frequency(weighed, unit)
        .join(idf, "word")
        .select(*unit, "word", "tf", "idf", (F.col("tf") * F.col("idf")).alias("tfidf"))
    )


def lowest_idf(idf: DataFrame, k: int = 5) -> DataFrame:
    """The k commonest words: idf ascending, ties by word (code-point order)."""
    top = idf.orderBy(F.col("idf").asc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("idf").asc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "idf")


def term_weights(
    weights: DataFrame, requests: DataFrame, unit: Sequence[str] = SENTENCE
) -> DataFrame:
    """Look up weights by ``(unit, word)``; a null word asks for every word
    of the unit. Missing entries give no row; overlapping requests give each
    found row once."""
    by_word = requests.filter(F.col("word").isNotNull()).select(*unit, "word").distinct()
    whole = requests.filter(F.col("word").isNull()).select(*unit).distinct()
    one = weights.join(by_word.hint("merge"), [*unit, "word"], "left_semi")
    every = weights.join(whole.hint("merge"), list(unit), "left_semi")
    return one.unionByName(every).select(*unit, "word", "tfidf").distinct()
