from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F


def _write_parts(df, folder: str, parts: int, start: int = 0, stop: int | None = None) -> None:
    """Write rows as separate files, one after another, so the stream sees
    them in that order."""
    keyed = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for k in range(start, parts if stop is None else stop):
        keyed.filter(F.col("_part") == k).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def _stage(spark, src_root, scratch, name, parts, stop=None):
    staged = os.path.join(scratch, "in")
    _write_parts(spark.read.parquet(f"{src_root}/{name}.parquet"), os.path.join(staged, f"{name}.parquet"), parts, 0, stop)
    return staged


def test_max_by_skips_null_ordering(spark):
    df = spark.createDataFrame([(1, "a", 0), (1, None, 1)], "k long, v string, e long")
    got = df.groupBy("k").agg(F.max_by("v", F.when(F.col("v").isNotNull(), F.col("e"))).alias("v")).first().v
    assert got == "a"
