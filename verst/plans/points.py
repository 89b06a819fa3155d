"""Line-fit jobs over ``xy_points`` (measurements grouped into series).

Rows repeated under the same ``point_id`` are one point; a point counts only
when x and y are both present and not NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verst.operators import quantiles, stats
from verst.sources.tables import read_table

SERIES = ("series",)


def points(spark: SparkSession, root: str) -> DataFrame:
    """Distinct usable points of every series."""
    raw = read_table(spark, root, "xy_points", "point_id", "series", "x", "y")
    return stats.usable_pairs(raw.dropDuplicates(["point_id"]))


def series_moments(spark: SparkSession, root: str) -> DataFrame:
    return stats.moments(points(spark, root), by=SERIES)


def fit_line_per_series(spark: SparkSession, root: str) -> DataFrame:
    return stats.fit_line(series_moments(spark, root), by=SERIES)


def predict_series_grid(spark: SparkSession, root: str) -> DataFrame:
    """Each fitted line evaluated on 100 even x values over its series' range."""
    pts = points(spark, root)
    lines = stats.fit_line(stats.moments(pts, by=SERIES), by=SERIES).filter(F.col("w1").isNotNull())
    grid = stats.even_grid(pts, by=SERIES, points=100)
    return stats.predict(grid, lines, by=SERIES).select(
        "series", F.col("k").cast("int").alias("k"), "x", "y_hat"
    )


def series_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartiles of the measured y per series, with its number of points."""
    found = quantiles.exact_percentiles(points(spark, root), "y", (0.25, 0.5, 0.75), by=SERIES)
    return found.select("series", "n", *[F.col("percentiles")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))])
