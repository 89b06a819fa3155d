"""Nearest words of a dictionary for words it lacks.

A word within two edits of another keeps at least one of its three parts
unchanged, moved by two characters at most. Dictionary words are therefore found
by their parts: three rows for each, joined with the pieces of the misspelt word
that could be such a part. Only words that share a part are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verst.functions.strings import strip
from verst.storage import materialize

PARTS = 3
MOST_EDITS = PARTS - 1
#: Words of up to so many characters may differ by one edit only.
SHORT_WORD = 5


def _with_parts(words: DataFrame, size: Column) -> DataFrame:
    """Each row once for every part of a word of length ``size``, with the part's start and length."""

    def cut(i: Column) -> Column:
        return F.floor(i * F.col("_size") / PARTS).cast("int")

    numbered = words.withColumn("_size", size).withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return numbered.withColumn("_at", cut(F.col("_part"))).withColumn("_len", cut(F.col("_part") + 1) - F.col("_at"))


def nearest_words(unknown: DataFrame, dictionary: DataFrame) -> DataFrame:
    """For each distinct ``word`` of ``unknown`` the word of ``dictionary(word,
    df)`` reached by the fewest edits, as ``(word, nearest)``: the commonest, then
    the first in code-point order. Words without one give no row."""
    parts = _with_parts(dictionary.select(F.col("word").alias("near"), "df"), F.length("near")).withColumn(
        "_text", F.substring("near", F.col("_at") + 1, F.col("_len"))
    )
    length = F.length("word")
    sizes = F.sequence(F.greatest(length - MOST_EDITS, F.lit(1)), length + MOST_EDITS)
    moves = F.explode(F.sequence(F.lit(-MOST_EDITS), F.lit(MOST_EDITS)))
    sized = unknown.select("word").distinct().withColumn("_other", F.explode(sizes))
    pieces = _with_parts(sized, F.col("_other")).withColumn("_move", moves).withColumn("_from", F.col("_at") + F.col("_move"))
    pieces = pieces.filter((F.col("_from") >= 0) & (F.col("_from") + F.col("_len") <= length)).select(
        "word", "_size", "_part", F.substring("word", F.col("_from") + 1, F.col("_len")).alias("_text")
    )
    met = pieces.distinct().join(parts.select("near", "df", "_size", "_part", "_text"), ["_size", "_part", "_text"])
    edits = F.levenshtein("word", "near")
    allowed = F.when(length <= SHORT_WORD, 1).otherwise(MOST_EDITS)
    best = F.min(F.struct(edits.alias("edits"), (-F.col("df")).alias("df"), F.col("near").alias("near")))
    return met.filter(edits <= allowed).groupBy("word").agg(best.alias("_b")).select("word", F.col("_b.near").alias("nearest"))


def correct_queries(
    queries: DataFrame, dictionary: DataFrame, stop_words: DataFrame, qid: str = "query_id", words: str = "words"
) -> DataFrame:
    """Word lists with every word that ``dictionary`` lacks replaced by its nearest
    one: ``(qid, words, unknown)``. Words are stripped and lower-cased; nulls, empty
    words and stop words are dropped. ``unknown`` counts words that have no near
    one and stay as they are."""
    asked = queries.select(qid, F.posexplode_outer(words).alias("_pos", "_w")).filter(F.col("_w").isNotNull())
    asked = asked.select(qid, "_pos", F.lower(strip("_w")).alias("word")).filter("word <> ''")
    asked = asked.join(stop_words.select("word"), "word", "left_anti")
    distinct = asked.select("word").distinct()
    lacking = materialize(distinct.join(dictionary, "word", "left_anti"))
    fixes = lacking.join(nearest_words(lacking, dictionary), "word", "left").withColumn("_lacking", F.lit(1))
    fixed = asked.join(fixes, "word", "left").select(
        qid, F.struct("_pos", F.coalesce("nearest", "word").alias("word")).alias("_word"),
        (F.col("_lacking").isNotNull() & F.col("nearest").isNull()).alias("_unknown"),
    )
    lists = fixed.groupBy(qid).agg(F.array_sort(F.collect_list("_word")).alias("_words"), F.count_if("_unknown").alias("unknown"))
    return queries.select(qid).join(lists, qid, "left").select(
        qid, F.coalesce(F.col("_words.word"), F.array().cast("array<string>")).alias("words"),
        F.coalesce("unknown", F.lit(0)).cast("bigint").alias("unknown"),
    )
