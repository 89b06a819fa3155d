"""Abbreviations learnt from the texts themselves.

A word that is nearly always followed by a full stop is more likely an
abbreviation than a word that happens to end sentences. A likelihood ratio
compares both explanations; short words and those with inner full stops gain,
and every occurrence without the full stop counts against a word, the more the
longer it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A word from its first letter on, with marks and full stops: ``т.е.``, ``Mr.``, ``end``.
DOTTED_WORD = r"\p{L}[\p{L}\p{M}.]*"
#: Share of an abbreviation's occurrences that have a full stop.
DOTTED_SHARE = 0.99
LEAST_SCORE = 0.3


def dotted_words(docs: DataFrame, text: str = "body") -> DataFrame:
    """How often each lower-cased word occurs, and how often before exactly one full stop:
    ``(word, n, n_dot)``."""
    found = docs.select(F.explode_outer(F.regexp_extract_all(text, F.lit(DOTTED_WORD), 0)).alias("_t"))
    tokens = found.filter(F.col("_t").isNotNull()).select(F.lower("_t").alias("_t"))
    word = F.regexp_replace("_t", r"\.+$", "")
    dotted = F.length("_t") - F.length(word) == 1
    return tokens.groupBy(word.alias("word")).agg(F.count("*").alias("n"), F.count_if(dotted).alias("n_dot"))


def learn_abbreviations(docs: DataFrame, text: str = "body", least_score: float = LEAST_SCORE) -> DataFrame:
    """Words that the texts of ``docs`` use as abbreviations: ``(word, n, n_dot, score)``."""
    counts = dotted_words(docs, text)
    share = counts.agg(F.sum("n_dot") / F.sum("n")).scalar()
    scored = counts.filter("n_dot > 0").withColumn("_p", share).withColumn("_k", F.col("n") - F.col("n_dot"))
    inner = F.length("word") - F.length(F.replace("word", F.lit(".")))
    letters = F.length("word") - inner
    plain = F.when(F.col("_k") > 0, F.col("_k") * F.ln((1 - DOTTED_SHARE) / (1 - F.col("_p")))).otherwise(0.0)
    ratio = 2 * (F.col("n_dot") * F.ln(DOTTED_SHARE / F.col("_p")) + plain)
    score = ratio * (inner + 1) / (F.exp(letters) * F.pow(letters.cast("double"), F.col("_k")))
    return scored.select("word", "n", "n_dot", score.alias("score")).filter(F.col("score") >= least_score)
