"""Survey-table cleaning and profiling.

Tables are wide, all-string and keyed by ``row_id`` (the respondent's
position in the source file). Row 0 carries the question text of every column.
Scalars such as fences are one-row DataFrames applied as scalar subqueries or
joined by group key; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verst.functions.strings import has_unicode_digit, normalize_answer, null_if_missing, parse_integer
from verst.operators.quantiles import exact_percentiles

QUESTION_ROW = 0


def shape(df: DataFrame, id_col: str | None = "row_id") -> DataFrame:
    """One row: ``n_rows`` and ``n_columns`` (not counting ``id_col``)."""
    n_columns = len([c for c in df.columns if c != id_col])
    return df.agg(F.count("*").alias("n_rows")).select("n_rows", F.lit(n_columns).alias("n_columns"))


def blank_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Missing-value markers in ``columns`` become null."""
    return df.select(*[null_if_missing(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])


def common_columns(a: DataFrame, b: DataFrame, exclude: Sequence[str] = ("row_id",)) -> list[str]:
    """Column names present in both tables (exact spelling), in ``a``'s order."""
    other = set(b.columns)
    return [c for c in a.columns if c in other and c not in exclude]


def update(base: DataFrame, patch: DataFrame, on: str = "row_id") -> DataFrame:
    """Overwrite base cells with the patch's non-null cells of the same key
    and column. Patch rows without a base row and patch-only columns are
    ignored; the key must be unique in the patch. Applying twice equals
    applying once."""
    shared = common_columns(base, patch, exclude=(on,))
    p = patch.select(on, *[F.col(c).alias(f"_p_{c}") for c in shared])
    joined = base.join(p, on, "left")
    return joined.select(
        *[F.coalesce(F.col(f"_p_{c}"), F.col(c)).alias(c) if c in shared else F.col(c) for c in base.columns]
    )


def question_dictionary(df: DataFrame, id_col: str = "row_id") -> DataFrame:
    """``(column, question)`` from the question row, one row per column."""
    columns = [c for c in df.columns if c != id_col]
    return (
        df.filter(F.col(id_col) == QUESTION_ROW)
        .select(*[F.col(c).cast("string") for c in columns])
        .unpivot([], columns, "column", "question")
    )


def drop_question_row(df: DataFrame, id_col: str = "row_id") -> DataFrame:
    return df.filter(F.col(id_col) != QUESTION_ROW)


def validate_integers(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out`` (the integer, null when the text does not cast) and
    ``valid``; the raw text stays in ``col``."""
    return df.withColumn(out, parse_integer(F.col(col))).withColumn("valid", F.col(out).isNotNull())


def to_integer(df: DataFrame, col: str, strict: bool = True) -> DataFrame:
    """Cast text to a whole number. Strict: a missing or malformed value
    fails the job with an error naming the column; otherwise it becomes null."""
    value = parse_integer(F.col(col))
    if strict:
        value = F.when(value.isNull(), F.raise_error(F.lit(f"value of {col} is not an integer"))).otherwise(value)
    return df.withColumn(col, value.cast("bigint"))


def value_counts(df: DataFrame, col: str, dropna: bool = False) -> DataFrame:
    """Frequency of each value (``value``, ``n``); nulls form one bucket unless
    ``dropna``. Partial aggregation runs before the shuffle, so a dominant
    value costs one row per task."""
    src = df.filter(F.col(col).isNotNull()) if dropna else df
    return src.groupBy(F.col(col).alias("value")).agg(F.count("*").alias("n"))


def distinct_count(df: DataFrame, col: str) -> DataFrame:
    """Distinct values, all nulls together counting as one value."""
    return df.agg(
        (F.count_distinct(col) + F.coalesce(F.max(F.col(col).isNull().cast("int")), F.lit(0))).cast("bigint").alias("n_distinct")
    )


def iqr_fences(df: DataFrame, col: str, by: Sequence[str] = (), k: float = 1.5) -> DataFrame:
    """Exact Q1, Q3, IQR and the ``k``-IQR fences, per group of ``by``."""
    found = exact_percentiles(df, col, (0.25, 0.75), by)
    q1, q3 = F.col("percentiles")[0], F.col("percentiles")[1]
    return found.select(
        *by,
        q1.alias("q1"),
        q3.alias("q3"),
        (q3 - q1).alias("iqr"),
        (q1 - F.lit(k) * (q3 - q1)).alias("lower"),
        (q3 + F.lit(k) * (q3 - q1)).alias("upper"),
    )


def _internal_groups(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Rename group columns to names no statistic can clash with."""
    keys = [f"_group{i}" for i in range(len(by))]
    return df.withColumnsRenamed(dict(zip(by, keys))), keys


def _join_on_groups(df: DataFrame, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join per-group statistics back to the rows; a null group key matches
    the null group. The statistics have one row per group."""
    if not by:
        packed = stats.select(F.struct(*stats.columns)).scalar()
        return df.withColumn("_stats", packed).select(
            *[F.col(c) for c in df.columns], *[F.col("_stats")[c].alias(c) for c in stats.columns]
        )
    cond = None
    for c in by:
        eq = df[c].eqNullSafe(stats[c])
        cond = eq if cond is None else cond & eq
    return df.join(stats, cond, "inner").select(df["*"], *[stats[c] for c in stats.columns if c not in by])


def filter_outliers(
    df: DataFrame, col: str, floor: float | None = 120, by: Sequence[str] = (), k: float = 1.5
) -> DataFrame:
    """Keep rows with ``floor < v < upper fence`` (both strict); with
    ``floor=None`` the lower fence is the bound. Fences come from all rows
    with a value, before any filtering."""
    df, keys = _internal_groups(df, by)
    fences = iqr_fences(df.filter(F.col(col).isNotNull()), col, keys, k).select(*keys, "lower", "upper")
    joined = _join_on_groups(df, fences, keys)
    low = F.col("lower") if floor is None else F.lit(floor)
    kept = joined.filter((F.col(col) > low) & (F.col(col) < F.col("upper"))).drop("lower", "upper")
    return kept.withColumnsRenamed(dict(zip(keys, by)))


def box_summary(df: DataFrame, col: str, by: Sequence[str] = (), k: float = 1.5) -> DataFrame:
    """Box-plot numbers per group: n, quartiles and median, fences, whiskers
    (extreme values within the fences) and the number of outliers."""
    df, original, by = df, list(by), _internal_groups(df, by)[1]
    df = df.withColumnsRenamed(dict(zip(original, by)))
    values = df.filter(F.col(col).isNotNull())
    stats = exact_percentiles(values, col, (0.25, 0.5, 0.75), by)
    q1, med, q3 = (F.col("percentiles")[i] for i in range(3))
    stats = stats.select(
        *by, "n", q1.alias("q1"), med.alias("median"), q3.alias("q3"),
        (q1 - F.lit(k) * (q3 - q1)).alias("lower"), (q3 + F.lit(k) * (q3 - q1)).alias("upper"),
    )
    v = F.col(col)
    whiskers = _join_on_groups(values, stats.select(*by, "lower", "upper"), by).groupBy(*by).agg(
        F.min(F.when(v >= F.col("lower"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("upper"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("lower")) | (v > F.col("upper"))).alias("n_outliers"),
    )
    return _join_on_groups(stats, whiskers, by).select(
        *[F.col(k).alias(o) for k, o in zip(by, original)],
        "n", "q1", "median", "q3", "lower", "upper", "lower_whisker", "upper_whisker", "n_outliers",
    )


def approx_quartiles(df: DataFrame, col: str, accuracy: int = 10_000) -> DataFrame:
    """Q1 and Q3 estimates from a mergeable quantile sketch; each estimate is
    one of the values and its rank error is at most ``1 / accuracy``."""
    q = F.percentile_approx(F.col(col).cast("double"), [0.25, 0.75], accuracy)
    return df.filter(F.col(col).isNotNull()).agg(q.alias("_q")).select(
        F.col("_q")[0].alias("q1_est"), F.col("_q")[1].alias("q3_est")
    )


def answer_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Normalised answer frequencies per column (``column``, ``value``, ``n``):
    lower-cased then stripped, nulls not counted, answers with any Unicode
    decimal digit dropped. Columns are counted separately."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), normalize_answer(F.col(c)).alias("value")) for c in columns])).alias("_a")
    ).select("_a.column", "_a.value")
    kept = long.filter(F.col("value").isNotNull() & ~has_unicode_digit(F.col("value")))
    return kept.groupBy("column", "value").agg(F.count("*").alias("n"))


def top_values(counts: DataFrame, k: int | None = 6, merge: bool = True) -> DataFrame:
    """Rank answers by frequency, ties by value in code-point order. With
    ``merge`` the columns' counts are summed per value first."""
    if merge:
        counts = counts.groupBy("value").agg(F.sum("n").alias("n"))
    order = [F.col("n").desc(), F.col("value").asc()] + ([] if merge else [F.col("column").asc()])
    ranked = counts.orderBy(*order)
    if k is not None:
        ranked = ranked.limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    cols = ["value", "n"] if merge else ["column", "value", "n"]
    return ranked.select(rank.alias("rank"), *cols)


def profile_columns(df: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Frequency of every value of every column but ``id_col``; nulls form a
    bucket per column."""
    columns = [c for c in df.columns if c != id_col]
    long = df.select(*[F.col(c).cast("string") for c in columns]).unpivot([], columns, "column", "value")
    return long.groupBy("column", "value").agg(F.count("*").alias("n"))
