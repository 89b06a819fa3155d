"""Data-quality report of repeated and conflicting natural keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_report(df: DataFrame, key: Sequence[str], name: str) -> DataFrame:
    """One row: rows, distinct keys, extra rows beyond one per key, and keys
    whose rows differ in some column.

    Rows per key are counted from the key columns alone. Only rows of keys
    that occur more than once are compared whole: they are picked with a
    semi-join (broadcast when few keys repeat, so wide rows of unique keys
    never move) and grouped by every column, nulls with nulls and NaN with
    NaN, which counts each key's distinct variants without comparing pairs.
    """
    per_key = df.groupBy(*key).agg(F.count("*").alias("_rows"))
    totals = per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count("*").cast("bigint").alias("n_keys"),
    )
    repeated = per_key.filter(F.col("_rows") > 1).select(*key)
    variants = df.join(repeated, list(key), "left_semi").groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    conflicts = variants.groupBy(*key).agg(F.count("*").alias("_variants")).agg(
        F.count_if(F.col("_variants") > 1).cast("bigint").alias("n_conflicts")
    )
    packed = conflicts.select(F.struct("n_conflicts")).scalar()
    return totals.select(
        F.lit(name).alias("table_name"),
        "n_rows",
        "n_keys",
        (F.col("n_rows") - F.col("n_keys")).alias("n_extra"),
        F.coalesce(packed["n_conflicts"], F.lit(0)).cast("bigint").alias("n_conflicts"),
    )
