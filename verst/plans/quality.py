"""Repeated and conflicting natural keys in the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verst.operators.quality import key_report
from verst.sources.tables import read_table

# Each table with its natural key.
NATURAL_KEYS = {
    "books": ("book_id", "loaded_at"),
    "signal_samples": ("signal_id", "idx"),
    "face_boxes": ("box_id",),
    "sudoku_payloads": ("grid_id",),
    "xy_points": ("point_id",),
}


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, keys, extra rows and conflicting keys per table."""
    reports = [key_report(read_table(spark, root, name), key, name) for name, key in NATURAL_KEYS.items()]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
