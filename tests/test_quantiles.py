from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_matches_sql
from verst.operators import quantiles
from verst.plans import points
from verst.plans.points_sql import SERIES_QUARTILES_SQL

SHARES = [0.0, 0.013, 0.25, 0.5, 0.75, 0.999, 1.0]


@pytest.mark.parametrize("few", [quantiles.FEW_VALUES, 50])
def test_equal_to_percentile(spark, monkeypatch, few):
    monkeypatch.setattr(quantiles, "FEW_VALUES", few)
    rng = random.Random(6)
    rows = [("never", rng.gauss(0, 1e6)) for _ in range(20_000)]  # no value repeats
    rows += [("often", float(rng.choice([1, 1, 1, 1, 2, 3]))) for _ in range(5_000)]
    rows += [("edge", 7.0)] * 250 + [("edge", 8.0 + i) for i in range(750)]  # the first quartile lies at an edge
    rows += [("one", 4.0), ("two", 1.0), ("two", 2.0), (None, 5.0), (None, 7.0), ("none", None), ("nan", float("nan")), ("nan", 1.0)]
    df = spark.createDataFrame(rows, "n string, v double")
    expected = {r.n: r.p for r in df.filter("v is not null").groupBy("n").agg(F.percentile("v", SHARES).alias("p")).collect()}
    found = {r[0]: r.percentiles for r in quantiles.exact_percentiles(df.withColumnRenamed("n", "name"), "v", SHARES, ["name"]).collect()}
    assert found.keys() == expected.keys()
    for name, values in expected.items():
        assert found[name] == pytest.approx(values, rel=1e-12, nan_ok=True), name


def test_without_groups_and_without_rows(spark):
    df = spark.range(5).selectExpr("cast(id as double) v")
    assert quantiles.exact_percentiles(df, "v", [0.25]).first().percentiles == [1.0]
    assert quantiles.exact_percentiles(df.limit(0), "v", [0.25]).collect() == [(0, None)]


@pytest.mark.parametrize("size", ["odd", "sf0.001", "sf0.1"])
def test_series_quartiles_match_sql(spark, data_dir, size):
    root = f"{data_dir}/{size}"
    assert_matches_sql(points.series_quartiles(spark, root), root, SERIES_QUARTILES_SQL)
