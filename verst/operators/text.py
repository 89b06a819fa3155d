"""Text preparation: current versions, sentence cutting, tokens, stop words.

Every operator keeps a key of ``(book_id, sent_pos)`` (or whatever key the
caller names) instead of relying on row order, so the work spreads over any
number of partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verst.functions.strings import (
    SENTENCE_CUT,
    WHITESPACE_CLASS,
    strip,
    tokens,
)
from verst.storage import materialize

# Abbreviations after which a full stop does not end a sentence, as written
# (case sensitive, each as a whole word).
ABBREVIATIONS = ("т. е", "т. к", "и т. д", "г", "см", "др", "Mr", "Dr", "e.g", "i.e", "etc", "St")

# Closing quotes that may follow the end-of-sentence punctuation.
CLOSING_QUOTES = "»”\""

# Marks that can end a sentence in rule-based segmentation.
SENTENCE_END_MARKS = ".?!…"

_SEGMENT_MARK = "\u0000\u0001\u0000"


def latest_versions(
    df: DataFrame, key: str, version: str, columns: Sequence[str]
) -> DataFrame:
    """One row per ``key``: the values of ``columns`` from the row with the
    greatest ``version``.

    Rows equal in key and version are copies, so the pick is deterministic.
    ``max_by`` aggregates partially before the shuffle, so a key loaded many
    times costs one row per map task, not one per load.
    """
    picked = F.max_by(F.struct(F.col(version), *[F.col(c) for c in columns]), F.col(version))
    return df.groupBy(key).agg(picked.alias("_v")).select(
        key, F.col(f"_v.{version}").alias(version), *[F.col(f"_v.{c}").alias(c) for c in columns]
    )


def split_sentences(
    docs: DataFrame, key: Sequence[str] = ("book_id",), text: str = "body"
) -> DataFrame:
    """Cut text at every ``.``, ``?`` and ``!``; strip each piece and drop the
    empty ones. ``sent_pos`` is the piece's position before dropping, so
    numbers are never reused.
    """
    parts = docs.select(
        *key, F.posexplode_outer(F.split(F.col(text), SENTENCE_CUT, -1)).alias("sent_pos", "_piece")
    ).filter(F.col("_piece").isNotNull())
    return parts.select(*key, "sent_pos", strip(F.col("_piece")).alias("sentence")).filter(
        F.col("sentence") != ""
    )


def _segment_boundary_pattern() -> str:
    abbrevs = "|".join(a.replace(".", r"\.") for a in ABBREVIATIONS)
    marks = "[" + SENTENCE_END_MARKS.replace(".", r"\.").replace("?", r"\?") + "]"
    not_after_abbreviation = rf"(?<!(?:^|[^\p{{L}}])(?:{abbrevs}|\p{{Lu}}))"
    run_start = rf"(?<!{marks})"
    return (
        rf"{not_after_abbreviation}{run_start}({marks}++[{CLOSING_QUOTES}]?)"
        rf"{WHITESPACE_CLASS}+(?=\p{{Lu}})"
    )


SEGMENT_BOUNDARY = _segment_boundary_pattern()


def segment_sentences(
    docs: DataFrame, key: Sequence[str] = ("book_id",), text: str = "body"
) -> DataFrame:
    """Rule-based segmentation that keeps punctuation.

    A boundary follows a run of ``. ? ! …`` and at most one closing quote when
    white space and then an upper-case letter follow, unless the run comes
    right after a listed abbreviation or a one-letter initial. Kept sentences
    are numbered densely from 0 in text order.
    """
    marked = F.regexp_replace(F.col(text), SEGMENT_BOUNDARY, "$1" + _SEGMENT_MARK)
    pieces = F.filter(F.transform(F.split(marked, _SEGMENT_MARK, -1), strip), lambda s: s != "")
    return docs.select(*key, F.posexplode(pieces).alias("sent_pos", "sentence"))


def tokenize(sentences: DataFrame, text: str = "sentence", out: str = "tokens") -> DataFrame:
    """Replace ``text`` with its ordered, lower-cased word list."""
    return sentences.withColumn(out, tokens(F.col(text))).drop(text)


def clean_word_list(lines: DataFrame, col: str = "word") -> DataFrame:
    """Strip every line, drop the empty ones and keep each entry once.

    Entries are not case-folded, and a byte-order mark is not white space, so
    it stays on the entry it prefixes.
    """
    return (
        lines.select(strip(F.col(col)).alias("word"))
        .filter(F.col("word").isNotNull() & (F.col("word") != ""))
        .distinct()
    )


def remove_stopwords(
    sentences: DataFrame,
    stop_words: DataFrame,
    key: Sequence[str] = ("book_id", "sent_pos"),
    col: str = "tokens",
) -> DataFrame:
    """Drop tokens equal to a stop entry, keeping order and repeats.

    Tokens meet the stop list as rows, whatever its length, and go back into
    their sentence in order. A sentence of stop words only keeps an empty list.
    """
    others = [c for c in sentences.columns if c not in (*key, col)]
    stop = stop_words.select(F.col("word").alias("_w")).distinct().withColumn("_stop", F.lit(True))
    kept = F.when(F.col("_stop").isNull() & F.col("_w").isNotNull(), F.struct("_p", "_w"))
    return (
        sentences.select(*key, *others, F.posexplode_outer(col).alias("_p", "_w"))
        .join(stop, "_w", "left")
        .groupBy(*key)
        .agg(F.sort_array(F.collect_list(kept)).alias("_kept"), *[F.first(c).alias(c) for c in others])
        .withColumn(col, F.transform("_kept", lambda t: t["_w"]))
        .select(sentences.columns)
    )


def number_sentences(
    clean: DataFrame,
    doc: str = "book_id",
    pos: str = "sent_pos",
    col: str = "tokens",
    id_col: str = "sent_id",
    ranges: int | None = None,
) -> DataFrame:
    """Drop sentences without tokens and number the rest 0, 1, 2, ... in
    ``(doc, pos)`` order across all documents.

    Sentences are dealt over ranges of ``(doc, pos)``, so a very long document
    is numbered by several tasks. Each range numbers its own sentences, and the
    small table of range totals gives each range its offset. The token lists
    are built once, before the ranges are drawn.
    """
    spark = clean.sparkSession
    n_ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    kept = materialize(clean.select(doc, pos, col).filter(F.size(col) > 0))
    # A range id is the partition a row lands in, saved so that both uses below see the same.
    ranged = materialize(kept.repartitionByRange(n_ranges, doc, pos).withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: the number of ranges bounds its size.
    offsets = ranged.groupBy("_range").agg(F.count("*").alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    place = F.row_number().over(Window.partitionBy("_range").orderBy(doc, pos))
    return ranged.withColumn("_place", place).join(F.broadcast(offsets), "_range").select(
        (F.col("_offset") + F.col("_place") - 1).cast("bigint").alias(id_col), doc, pos, col
    )


def sentence_counts(docs: DataFrame, clean: DataFrame, doc: str = "book_id", col: str = "tokens") -> DataFrame:
    """Sentences per document before and after cleaning, both from the cleaned
    token lists, of which those without tokens count only before. Documents
    without any sentence report 0 and 0."""
    counts = clean.groupBy(doc).agg(F.count("*").alias("n_sentences"), F.count_if(F.size(col) > 0).alias("n_clean"))
    return docs.select(doc).join(counts, doc, "left").select(
        doc, *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("n_sentences", "n_clean")]
    )


def longest_sentence(
    clean: DataFrame, key: Sequence[str] = ("book_id", "sent_pos"), col: str = "tokens"
) -> DataFrame:
    """The sentence with the most tokens; the smallest key wins a tie.

    A top-1 over a total order: each partition keeps its own best row and
    only those meet, so nothing is sorted globally.
    """
    return (
        clean.filter(F.size(col) > 0)
        .orderBy(F.size(col).desc(), *[F.col(k).asc() for k in key])
        .limit(1)
        .select(
            *key,
            F.size(col).cast("bigint").alias("n_tokens"),
            F.array_join(col, " ").alias("text"),
        )
    )
