from __future__ import annotations

import pytest

from sqlcheck import assert_matches_sql
from verst.operators import stats
from verst.plans import points as jobs
from verst.plans.points_sql import POINTS_SQL


def test_moments_and_line_small_case(spark):
    df = spark.createDataFrame([(0.0, 1.0), (1.0, 3.0), (2.0, 5.0), (3.0, 7.0), (None, 2.0), (float("nan"), 1.0)], "x double, y double")
    m = stats.moments(df).first()
    assert (m.n, m.mean_x, m.var_x, m.cov_xy) == (4, 1.5, 1.25, 2.5)
    line = stats.fit_line(stats.moments(df)).first()
    assert (line.w0, line.w1) == pytest.approx((1.0, 2.0))


def test_large_x_keeps_precision(spark):
    rows = [(1e9 + i, 2.0 * i) for i in range(10)]
    m = stats.moments(spark.createDataFrame(rows, "x double, y double")).first()
    assert m.var_x == pytest.approx(8.25, rel=1e-9)


def test_constant_x_gives_null_line(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0), ("a", 1.0, 3.0), ("b", 5.0, 1.0)], "series string, x double, y double")
    lines = {r.series: (r.w0, r.w1) for r in stats.fit_line(stats.moments(df, by=["series"]), by=["series"]).collect()}
    assert lines == {"a": (None, None), "b": (None, None)}


def test_refit_on_fitted_values_returns_line(spark, small_root):
    pts = jobs.points(spark, small_root)
    lines = stats.fit_line(stats.moments(pts, by=["series"]), by=["series"])
    fitted = stats.predict(pts, lines.filter("w1 is not null"), by=["series"]).selectExpr("series", "x", "y_hat as y")
    again = {r.series: (r.w0, r.w1) for r in stats.fit_line(stats.moments(fitted, by=["series"]), by=["series"]).collect()}
    for r in lines.filter("w1 is not null").collect():
        assert again[r.series] == pytest.approx((r.w0, r.w1), rel=1e-6, abs=1e-6)


@pytest.mark.parametrize("name", sorted(POINTS_SQL))
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_jobs_match_reference_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(getattr(jobs, name)(spark, root), root, POINTS_SQL[name], rel=1e-6, abs_=1e-6)
