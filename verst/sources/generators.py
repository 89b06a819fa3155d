"""Seeded synthetic tables, generated by Spark itself.

Values are hashed from ``(seed, coordinates)`` rather than drawn from a
per-partition random stream, so the same seed gives the same table however
it is partitioned, and the formula can be repeated in SQL.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def hashed_uniform(*parts: Column) -> Column:
    """A uniform value in [0, 1) from the first 8 hex digits of the MD5 of
    the parts joined by ':'."""
    text = F.concat_ws(":", *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / float(2**32)


def random_matrix(spark: SparkSession, n: int, seed: int = 0, matrix_id: int = 0) -> DataFrame:
    """An ``n x n`` matrix of uniform values in [0, 1) as cells
    ``(matrix_id, i, j, v)``."""
    cells = spark.range(n * n)
    i = F.floor(F.col("id") / n).cast("long")
    j = (F.col("id") % n).cast("int")
    return cells.select(F.lit(matrix_id).cast("long").alias("matrix_id"), i.alias("i"), j.alias("j")).withColumn(
        "v", hashed_uniform(F.lit(seed), F.col("i"), F.col("j"))
    )


def linear_dataset(spark: SparkSession, n: int = 100, seed: int = 42, slope: float = 2.0, intercept: float = 1.0) -> DataFrame:
    """``n`` points with x evenly spaced over [0, 10] and
    ``y = slope * x + intercept + N(0, 1)`` (Box-Muller on two hashed
    uniforms): ``(point_id, x, y)``."""
    pts = spark.range(n).withColumnRenamed("id", "point_id")
    x = F.col("point_id") * 10.0 / max(n - 1, 1)
    u1 = 1.0 - hashed_uniform(F.lit(seed), F.col("point_id"), F.lit(1))
    u2 = hashed_uniform(F.lit(seed), F.col("point_id"), F.lit(2))
    noise = F.sqrt(-2.0 * F.ln(u1)) * F.cos(2.0 * math.pi * u2)
    return pts.select("point_id", x.alias("x"), (x * slope + intercept + noise).alias("y"))
