"""Reading the Parquet input tables.

Every job reads ``<root>/<name>.parquet``. Selecting columns here lets the
scan prune everything else before any work starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Read one input table, optionally only the named columns."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df
