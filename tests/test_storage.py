from __future__ import annotations

import os

from verst.storage import materialize, read_current, write_version


def test_rebuild_does_not_break_a_reader_of_the_previous_version(spark, scratch):
    path = os.path.join(scratch, "table")
    first = spark.read.parquet(write_version(spark.range(5), path))
    write_version(spark.range(7), path)
    assert first.count() == 5
    assert read_current(spark, path).count() == 7


def test_materialize_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(10).selectExpr("id", "id * 2 AS twice")
    cut = materialize(df)
    assert sorted(tuple(r) for r in cut.collect()) == [(i, 2 * i) for i in range(10)]
