"""Moments and one-variable least squares, optionally per group.

All moments come from one pass of Spark's streaming (Welford-style)
aggregates, which stay accurate when values are large and close together
(for instance x near 1e9), unlike E[X^2] - E[X]^2.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_pairs(df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Rows where both x and y are present and not NaN."""
    return df.filter(
        F.col(x).isNotNull() & F.col(y).isNotNull() & ~F.isnan(F.col(x)) & ~F.isnan(F.col(y))
    )


def moments(df: DataFrame, x: str = "x", y: str = "y", by: Sequence[str] = ()) -> DataFrame:
    """Count, means, population variances and population covariance.

    Each group is first shifted by its own smallest x and y, so the moments
    are computed on small differences (exact when values lie close
    together, as x near 1e9 with a spread of a few units does) and do not
    depend on the order partial aggregates are merged in. The per-group
    shift is a small aggregate joined back by group.
    """
    pts = usable_pairs(df, x, y)
    ref = pts.groupBy(*by).agg(F.min(x).alias("_x0"), F.min(y).alias("_y0"))
    shifted = pts.join(ref, list(by)) if by else pts.withColumn(
        "_ref", ref.select(F.struct("_x0", "_y0")).scalar()
    ).select("*", F.col("_ref._x0").alias("_x0"), F.col("_ref._y0").alias("_y0"))
    dx, dy = F.col(x) - F.col("_x0"), F.col(y) - F.col("_y0")
    return shifted.groupBy(*by).agg(
        F.count("*").alias("n"),
        (F.first("_x0") + F.avg(dx)).alias("mean_x"),
        (F.first("_y0") + F.avg(dy)).alias("mean_y"),
        F.var_pop(dx).alias("var_x"),
        F.var_pop(dy).alias("var_y"),
        F.covar_pop(dx, dy).alias("cov_xy"),
    )


def fit_line(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``w1 = cov / var_x`` and ``w0 = mean_y - w1 * mean_x`` from moments;
    both null when x does not vary."""
    w1 = F.when(F.col("var_x") > 0, F.col("cov_xy") / F.col("var_x"))
    return stats.select(*by, "n", (F.col("mean_y") - w1 * F.col("mean_x")).alias("w0"), w1.alias("w1"))


def predict(df: DataFrame, lines: DataFrame, x: str = "x", by: Sequence[str] = ()) -> DataFrame:
    """``y_hat = w1 * x + w0`` for every row, using its group's line."""
    joined = df.join(lines.select(*by, "w0", "w1"), list(by)) if by else df.join(lines.select("w0", "w1"))
    return joined.withColumn("y_hat", F.col("w1") * F.col(x) + F.col("w0"))


def even_grid(df: DataFrame, x: str = "x", by: Sequence[str] = (), points: int = 100) -> DataFrame:
    """``points`` evenly spaced x values from each group's smallest to largest
    x: ``x_min + k * (x_max - x_min) / (points - 1)``, k = 0..points-1."""
    span = df.groupBy(*by).agg(F.min(x).alias("_lo"), F.max(x).alias("_hi"))
    k = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k")
    grid = span.select(*by, "_lo", "_hi", k)
    return grid.select(
        *by,
        "k",
        (F.col("_lo") + F.col("k") * (F.col("_hi") - F.col("_lo")) / F.lit(points - 1)).alias(x),
    )
