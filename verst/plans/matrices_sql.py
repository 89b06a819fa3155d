"""Reference SQL (DuckDB dialect) for the matrix and grid jobs, over
``matrix_cells`` and ``life_cells`` registered under their own names."""

from __future__ import annotations

MATRIX_REDUCTIONS_SQL = """
SELECT matrix_id,
       count(DISTINCT i) AS n_rows,
       count(DISTINCT j) AS n_cols,
       avg(v) AS mean,
       coalesce(sum(v) FILTER (WHERE i = j), 0.0) AS trace,
       matrix_id IN (
           SELECT matrix_id FROM matrix_cells GROUP BY matrix_id, j HAVING bool_and(v = 0)
       ) AS has_zero_column
FROM matrix_cells GROUP BY matrix_id"""

ZERO_COLUMNS_SQL = """
SELECT matrix_id, j FROM matrix_cells GROUP BY matrix_id, j HAVING bool_and(v = 0)"""

FILL_MATRIX_COLUMN_SQL = """
WITH mid AS (SELECT matrix_id, count(DISTINCT j) // 2 AS j0 FROM matrix_cells GROUP BY matrix_id)
SELECT c.matrix_id, c.i, c.j, CASE WHEN c.j = m.j0 THEN 0.0 ELSE c.v END AS v
FROM matrix_cells c JOIN mid m USING (matrix_id)"""

MATRIX_GRAM_PRODUCT_SQL = """
SELECT a.matrix_id, a.j, b.j AS l, sum(a.v * b.v) AS g
FROM matrix_cells a JOIN matrix_cells b ON a.matrix_id = b.matrix_id AND a.i = b.i
GROUP BY a.matrix_id, a.j, b.j"""

_GRID_SHAPES = """
shapes AS (SELECT grid_id, count(DISTINCT i) AS r, count(DISTINCT j) AS c FROM life_cells GROUP BY grid_id)"""

CYCLIC_SHIFT_GRID_SQL = "WITH" + _GRID_SHAPES + """
SELECT l.grid_id, CAST(((l.i + 1) % s.r + s.r) % s.r AS INTEGER) AS i,
       CAST(((l.j - 1) % s.c + s.c) % s.c AS INTEGER) AS j, l.v
FROM life_cells l JOIN shapes s USING (grid_id)"""

LIFE_NEIGHBOUR_COUNTS_SQL = "WITH" + _GRID_SHAPES + """,
offsets AS (
    SELECT di, dj FROM (VALUES (-1), (0), (1)) a(di), (VALUES (-1), (0), (1)) b(dj)
    WHERE NOT (di = 0 AND dj = 0)
)
SELECT l.grid_id, l.i, l.j, CAST(sum(n.v) AS INTEGER) AS n
FROM life_cells l
JOIN shapes s USING (grid_id)
CROSS JOIN offsets o
JOIN life_cells n ON n.grid_id = l.grid_id
    AND n.i = ((l.i + o.di) % s.r + s.r) % s.r
    AND n.j = ((l.j + o.dj) % s.c + s.c) % s.c
GROUP BY l.grid_id, l.i, l.j"""

# Each job name with the SQL that states its result.
MATRIX_SQL = {
    "matrix_reductions": MATRIX_REDUCTIONS_SQL,
    "zero_columns": ZERO_COLUMNS_SQL,
    "fill_matrix_column": FILL_MATRIX_COLUMN_SQL,
    "matrix_gram_product": MATRIX_GRAM_PRODUCT_SQL,
    "cyclic_shift_grid": CYCLIC_SHIFT_GRID_SQL,
    "life_neighbour_counts": LIFE_NEIGHBOUR_COUNTS_SQL,
}
