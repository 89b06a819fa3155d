"""String column helpers shared by the text and survey operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation (the array ones as interpreted lambdas, still on the JVM).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when stripping text: Unicode
# White_Space (tab, LF, VT, FF, CR, space, NEL, no-break space, ogham space
# mark, en quad..hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space, ideographic space) plus the information
# separators U+001C..U+001F. The byte-order mark U+FEFF is not white space.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Sentence cut characters for the plain splitter: full stop, question mark,
# exclamation mark. Each one is a cut of its own.
SENTENCE_CUT = r"[.?!]"

# Letters that make up a word: the Russian alphabet in both cases with yo,
# and the basic Latin alphabet. Everything else separates words.
WORD_LETTERS = r"[а-яА-ЯёЁa-zA-Z]+"

# Cell texts that mean "no value" when a survey table is read, so they become
# null: the empty string and the usual not-available spellings.
MISSING_MARKERS = (
    "", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null",
    "None", "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND",
    "1.#QNAN", "-1.#QNAN",
)

# An integer written in base 10 with an optional sign.
INTEGER_TEXT = r"^[+-]?[0-9]+$"

# Any Unicode decimal digit (general category Nd), not only ASCII 0-9.
UNICODE_DIGIT = r"\p{Nd}"


def strip(col: Column) -> Column:
    """Remove leading and trailing white space (see ``WHITESPACE_CLASS``)."""
    return F.regexp_replace(col, rf"\A{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z", "")


def tokens(col: Column) -> Column:
    """Maximal runs of ``WORD_LETTERS`` in order, lower-cased after extraction.

    Extraction comes first so that lower-casing can never create a letter
    (for instance the dotted capital I lower-cases to ``i`` plus a mark).
    """
    return F.transform(F.regexp_extract_all(col, F.lit(WORD_LETTERS), 0), F.lower)


def null_if_missing(col: Column) -> Column:
    """Null for a missing-value marker, else the text unchanged."""
    return F.when(col.isin(*MISSING_MARKERS), F.lit(None).cast("string")).otherwise(col)


def normalize_answer(col: Column) -> Column:
    """Lower-case first, then strip; null stays null."""
    return strip(F.lower(col))


def has_unicode_digit(col: Column) -> Column:
    return col.rlike(UNICODE_DIGIT)


def parse_integer(col: Column) -> Column:
    """Strip, then read an optionally signed base-10 integer; null when the
    text is anything else (decimals, units, markers) or overflows."""
    s = strip(col)
    return F.when(s.rlike(INTEGER_TEXT), s.try_cast("bigint"))
