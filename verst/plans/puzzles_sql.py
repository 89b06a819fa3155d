"""Reference SQL (DuckDB dialect) for the Sudoku payload jobs, the key
report and the eye-box conversion."""

from __future__ import annotations

_GRIDS = """
p AS (SELECT * FROM sudoku_payloads QUALIFY row_number() OVER (PARTITION BY grid_id) = 1),
parsed AS (
    SELECT grid_id,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                 AND json_type(payload, '$.puzzle') = 'VARCHAR' THEN json_extract_string(payload, '$.puzzle') END AS puzzle,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                 AND json_type(payload, '$.solution') = 'VARCHAR' THEN json_extract_string(payload, '$.solution') END AS solution
    FROM p
),
grids AS (
    SELECT grid_id, puzzle, solution FROM parsed
    WHERE regexp_full_match(puzzle, '[0-9]{81}') AND regexp_full_match(solution, '[0-9]{81}')
),
cells AS (
    SELECT grid_id, kind, CAST(n // 9 AS INTEGER) AS i, CAST(n % 9 AS INTEGER) AS j,
           CAST(substr(s, n + 1, 1) AS INTEGER) AS v
    FROM (
        SELECT grid_id, 'puzzle' AS kind, puzzle AS s FROM grids
        UNION ALL SELECT grid_id, 'solution', solution FROM grids
    ), range(81) t(n)
),
tagged AS (
    SELECT grid_id, kind, i, j, v, 'row' AS g, i AS k FROM cells
    UNION ALL SELECT grid_id, kind, i, j, v, 'col', j FROM cells
    UNION ALL SELECT grid_id, kind, i, j, v, 'box', (i // 3) * 3 + j // 3 FROM cells
),
clues AS (SELECT * FROM tagged WHERE kind = 'puzzle' AND v <> 0),
conflicts AS (
    SELECT grid_id, i, j, v, bool_or(n > 1) AS conflict FROM (
        SELECT grid_id, i, j, v, count(*) OVER (PARTITION BY grid_id, g, k, v) AS n FROM clues
    ) GROUP BY grid_id, i, j, v
)"""

DECODE_SUDOKU_GRIDS_SQL = "WITH" + _GRIDS + "\nSELECT grid_id, kind, i, j, v FROM cells"

FLAG_GRID_CONFLICTS_SQL = "WITH" + _GRIDS + "\nSELECT grid_id, i, j, v, conflict FROM conflicts"

COMPARE_GRID_CELLS_SQL = "WITH" + _GRIDS + """
SELECT p.grid_id, p.i, p.j, p.v AS puzzle_v, s.v AS solution_v
FROM cells p JOIN cells s ON p.grid_id = s.grid_id AND p.i = s.i AND p.j = s.j
WHERE p.kind = 'puzzle' AND s.kind = 'solution' AND p.v <> 0 AND p.v <> s.v"""

VALIDATE_SUDOKU_PAYLOADS_SQL = "WITH" + _GRIDS + """,
sol AS (
    SELECT grid_id, bool_and(nd = 9) AS solution_valid FROM (
        SELECT grid_id, g, k, count(DISTINCT v) AS nd FROM tagged WHERE kind = 'solution' GROUP BY grid_id, g, k
    ) GROUP BY grid_id
),
clash AS (SELECT grid_id, bool_or(conflict) AS puzzle_conflict FROM conflicts GROUP BY grid_id),
agree AS (
    SELECT p.grid_id, bool_and(p.v = 0 OR p.v = s.v) AS clues_match,
           CAST(count(*) FILTER (WHERE p.v <> 0) AS INTEGER) AS n_clues
    FROM cells p JOIN cells s ON p.grid_id = s.grid_id AND p.i = s.i AND p.j = s.j
    WHERE p.kind = 'puzzle' AND s.kind = 'solution'
    GROUP BY p.grid_id
)
SELECT a.grid_id, a.n_clues, s.solution_valid, coalesce(c.puzzle_conflict, false) AS puzzle_conflict, a.clues_match
FROM agree a JOIN sol s USING (grid_id) LEFT JOIN clash c USING (grid_id)"""


def _key_report(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, CAST(sum(rows) AS BIGINT) AS n_rows, count(*) AS n_keys,
       CAST(sum(rows) - count(*) AS BIGINT) AS n_extra, count(*) FILTER (WHERE variants > 1) AS n_conflicts
FROM (
    SELECT {key}, count(*) AS variants, sum(c) AS rows
    FROM (SELECT *, count(*) AS c FROM {table} GROUP BY ALL)
    GROUP BY {key}
)"""


DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    _key_report(t, k)
    for t, k in (
        ("books", "book_id, loaded_at"),
        ("signal_samples", "signal_id, idx"),
        ("face_boxes", "box_id"),
        ("sudoku_payloads", "grid_id"),
        ("xy_points", "point_id"),
    )
)

ABSOLUTE_EYE_BOXES_SQL = """
WITH b AS (SELECT * FROM face_boxes QUALIFY row_number() OVER (PARTITION BY box_id) = 1)
SELECT e.box_id, e.photo_id, e.parent_id, f.x + e.x AS x0, f.y + e.y AS y0,
       f.x + e.x + e.w AS x1, f.y + e.y + e.h AS y1
FROM b e JOIN b f ON e.parent_id = f.box_id AND e.photo_id = f.photo_id
WHERE e.kind = 'eye' AND f.kind = 'face'"""

# Each job name with the SQL that states its result.
PUZZLES_SQL = {
    "decode_sudoku_grids": DECODE_SUDOKU_GRIDS_SQL,
    "flag_grid_conflicts": FLAG_GRID_CONFLICTS_SQL,
    "compare_grid_cells": COMPARE_GRID_CELLS_SQL,
    "validate_sudoku_payloads": VALIDATE_SUDOKU_PAYLOADS_SQL,
}
QUALITY_SQL = {"duplicate_key_report": DUPLICATE_KEY_REPORT_SQL}
PHOTOS_SQL = {"absolute_eye_boxes": ABSOLUTE_EYE_BOXES_SQL}
