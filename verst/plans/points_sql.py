"""Reference SQL (DuckDB dialect) for the line-fit jobs over ``xy_points``."""

from __future__ import annotations

_POINTS = """
pts AS (
    SELECT series, x, y FROM (
        SELECT * FROM xy_points QUALIFY row_number() OVER (PARTITION BY point_id) = 1
    )
    WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)
),
r AS (SELECT series, min(x) AS x0, min(y) AS y0 FROM pts GROUP BY series),
m AS (
    SELECT p.series, count(*) AS n,
           any_value(r.x0) + avg(p.x - r.x0) AS mean_x, any_value(r.y0) + avg(p.y - r.y0) AS mean_y,
           var_pop(p.x - r.x0) AS var_x, var_pop(p.y - r.y0) AS var_y,
           covar_pop(p.x - r.x0, p.y - r.y0) AS cov_xy,
           min(p.x) AS lo, max(p.x) AS hi
    FROM pts p JOIN r USING (series) GROUP BY p.series
),
lines AS (
    SELECT series, n, lo, hi,
           CASE WHEN var_x > 0 THEN cov_xy / var_x END AS w1,
           mean_y - (CASE WHEN var_x > 0 THEN cov_xy / var_x END) * mean_x AS w0
    FROM m
)"""

SERIES_MOMENTS_SQL = "WITH" + _POINTS + """
SELECT series, n, mean_x, mean_y, var_x, var_y, cov_xy FROM m"""

FIT_LINE_PER_SERIES_SQL = "WITH" + _POINTS + "\nSELECT series, n, w0, w1 FROM lines"

PREDICT_SERIES_GRID_SQL = "WITH" + _POINTS + """,
grid AS (
    SELECT series, w0, w1, CAST(k AS INTEGER) AS k, lo + k * (hi - lo) / 99 AS x
    FROM lines, range(100) t(k) WHERE w1 IS NOT NULL
)
SELECT series, k, x, w1 * x + w0 AS y_hat FROM grid"""

SERIES_QUARTILES_SQL = "WITH" + _POINTS + """
SELECT series, count(*) AS n, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS median, quantile_cont(y, 0.75) AS q3
FROM pts GROUP BY series"""

# Each job name with the SQL that states its result.
POINTS_SQL = {
    "series_moments": SERIES_MOMENTS_SQL,
    "fit_line_per_series": FIT_LINE_PER_SERIES_SQL,
    "predict_series_grid": PREDICT_SERIES_GRID_SQL,
    "series_quartiles": SERIES_QUARTILES_SQL,
}
