"""Constraint checks on keyed cell tables, with Sudoku payloads as the main
case.

A cell table ``(entity, i, j, v)`` is checked against groupings of its cells
(for Sudoku: rows, columns and 3 x 3 boxes). Each cell is tagged with the
group it belongs to in every grouping, and plain aggregations over
``(entity, grouping, group)`` answer the questions; every violation is found,
not only the first.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIDE = 9
BOX = 3
N_CELLS = SIDE * SIDE
# A grid as text: exactly 81 ASCII digits, row by row, 0 for blank.
GRID_TEXT = r"\A[0-9]{81}\z"


def sudoku_groupings() -> list[tuple[str, Column]]:
    """Rows, columns and boxes, as (name, group key) pairs."""
    box = F.floor(F.col("i") / BOX) * BOX + F.floor(F.col("j") / BOX)
    return [("row", F.col("i")), ("col", F.col("j")), ("box", box.cast("int"))]


def parse_payloads(payloads: DataFrame, key: str = "grid_id", col: str = "payload") -> DataFrame:
    """``(key, puzzle, solution, valid)`` per payload; valid when the payload
    is one JSON object, with nothing after it, whose ``puzzle`` and
    ``solution`` are both strings of 81 digits. Repeated rows under one key
    are one payload."""
    # Text after the object is a syntax error or a second element inside brackets,
    # unless it closes them itself; then it is a syntax error inside braces.
    parsed = payloads.dropDuplicates([key]).select(
        key, col,
        F.try_parse_json(F.concat(F.lit("["), F.col(col), F.lit("]"))).alias("_p"),
        F.try_parse_json(F.concat(F.lit('{"x":'), F.col(col), F.lit("}"))).isNotNull().alias("_closed"),
    )

    def member(name: str) -> Column:
        found = F.try_variant_get("_p", f"$[0].{name}", "variant")
        return F.when(F.schema_of_variant(found) == "STRING", found.cast("string"))

    puzzle, solution = member("puzzle"), member("solution")
    alone = F.try_variant_get("_p", "$[1]", "variant").isNull()
    valid = F.coalesce(F.col("_closed") & alone & puzzle.rlike(GRID_TEXT) & solution.rlike(GRID_TEXT), F.lit(False))
    return parsed.select(key, col, puzzle.alias("puzzle"), solution.alias("solution"), valid.alias("valid"))


def grid_cells(grids: DataFrame, text: str, key: str = "grid_id") -> DataFrame:
    """Row-major cells of an 81-character digit string: ``(key, i, j, v)``."""
    n = F.explode(F.sequence(F.lit(0), F.lit(N_CELLS - 1))).alias("_n")
    return grids.select(key, text, n).select(
        key,
        F.floor(F.col("_n") / SIDE).cast("int").alias("i"),
        (F.col("_n") % SIDE).cast("int").alias("j"),
        F.substring(F.col(text), F.col("_n") + 1, 1).cast("int").alias("v"),
    )


def _tag_groups(cells: DataFrame, groupings: Sequence[tuple[str, Column]]) -> DataFrame:
    tags = F.array(*[F.struct(F.lit(name).alias("grouping"), g.alias("group")) for name, g in groupings])
    return cells.withColumn("_g", F.explode(tags))


def check_distinct(
    cells: DataFrame,
    entity: str,
    groupings: Sequence[tuple[str, Column]],
    value: str = "v",
    expected: int = SIDE,
    domain: Sequence[int] | None = None,
) -> DataFrame:
    """Per entity: does every group of every grouping hold ``expected``
    distinct values (and, with ``domain``, only values from it)?"""
    tagged = _tag_groups(cells, groupings)
    ok = F.count_distinct(value) == expected
    if domain is not None:
        ok = ok & F.bool_and(F.col(value).isin(*domain))
    per_group = tagged.groupBy(entity, "_g").agg(ok.alias("_ok"))
    return per_group.groupBy(entity).agg(F.bool_and("_ok").alias("valid"))


def flag_conflicts(
    cells: DataFrame, entity: str, groupings: Sequence[tuple[str, Column]], value: str = "v", blank: int = 0
) -> DataFrame:
    """Every non-blank cell with ``conflict``: its value repeats in at least
    one of its groups. All cells of all entities at once."""
    filled = cells.filter(F.col(value) != blank)
    conflict = None
    for name, g in groupings:
        w = Window.partitionBy(entity, g, F.col(value))
        repeated = F.count(F.lit(1)).over(w) > 1
        conflict = repeated if conflict is None else conflict | repeated
    return filled.withColumn("conflict", conflict)


def mismatched_cells(grids: DataFrame, key: str = "grid_id") -> DataFrame:
    """Clue cells (non-zero puzzle digits) that differ from the solution."""
    n = F.explode(F.sequence(F.lit(0), F.lit(N_CELLS - 1))).alias("_n")
    pos = F.col("_n") + 1
    return (
        grids.select(key, "puzzle", "solution", n)
        .select(
            key,
            F.floor(F.col("_n") / SIDE).cast("int").alias("i"),
            (F.col("_n") % SIDE).cast("int").alias("j"),
            F.substring("puzzle", pos, 1).cast("int").alias("puzzle_v"),
            F.substring("solution", pos, 1).cast("int").alias("solution_v"),
        )
        .filter((F.col("puzzle_v") != 0) & (F.col("puzzle_v") != F.col("solution_v")))
    )


def compare_cells(actual: DataFrame, expected: DataFrame, on: Sequence[str], value: str = "v") -> DataFrame:
    """Cell-by-cell comparison of two keyed tables: every key present on
    either side with both values and ``equal`` (null-safe). A key missing
    from one side is a mismatch."""
    a = actual.select(*on, F.col(value).alias("actual"), F.lit(True).alias("_in_a"))
    e = expected.select(*on, F.col(value).alias("expected"), F.lit(True).alias("_in_e"))
    joined = a.join(e, list(on), "full_outer")
    present = F.col("_in_a").isNotNull() & F.col("_in_e").isNotNull()
    return joined.select(
        *on, "actual", "expected", (present & F.col("actual").eqNullSafe(F.col("expected"))).alias("equal")
    )


def clues_match(puzzle: Column, solution: Column) -> Column:
    """Every non-zero puzzle digit equals the solution digit at its place."""
    def same(n):
        p = F.substring(puzzle, n + 1, 1)
        return (p == F.lit("0")) | (p == F.substring(solution, n + 1, 1))

    return F.forall(F.sequence(F.lit(0), F.lit(N_CELLS - 1)), same)


def solve_text(puzzle: str) -> str | None:
    """A completion of an 81-digit puzzle, or None when there is none
    (including puzzles whose clues already clash). Depth-first search that
    always fills the cell with the fewest candidates first."""
    cells = [ord(ch) - 48 for ch in puzzle]
    rows, cols, boxes = [0] * SIDE, [0] * SIDE, [0] * SIDE
    where = [(n // SIDE, n % SIDE, (n // SIDE // BOX) * BOX + (n % SIDE) // BOX) for n in range(N_CELLS)]
    for n, v in enumerate(cells):
        if v:
            r, c, b = where[n]
            bit = 1 << v
            if (rows[r] | cols[c] | boxes[b]) & bit:
                return None
            rows[r] |= bit
            cols[c] |= bit
            boxes[b] |= bit
    empty = [n for n in range(N_CELLS) if not cells[n]]
    all_digits = 0b1111111110

    def search(left: int) -> bool:
        if left == 0:
            return True
        best, best_options, best_count = -1, 0, 10
        for n in empty:
            if cells[n]:
                continue
            r, c, b = where[n]
            options = all_digits & ~(rows[r] | cols[c] | boxes[b])
            count = bin(options).count("1")
            if count < best_count:
                best, best_options, best_count = n, options, count
                if count <= 1:
                    break
        if best_count == 0:
            return False
        r, c, b = where[best]
        options = best_options
        while options:
            bit = options & -options
            options ^= bit
            cells[best] = bit.bit_length() - 1
            rows[r] |= bit
            cols[c] |= bit
            boxes[b] |= bit
            if search(left - 1):
                return True
            rows[r] ^= bit
            cols[c] ^= bit
            boxes[b] ^= bit
        cells[best] = 0
        return False

    return "".join(map(str, cells)) if search(len(empty)) else None


def _solve_batches(batches):
    for pdf in batches:
        solved = [solve_text(p) for p in pdf["puzzle"]]
        yield pd.DataFrame(
            {"grid_id": pdf["grid_id"], "solvable": [s is not None for s in solved], "solved": solved}
        )


def solve(grids: DataFrame, key: str = "grid_id") -> DataFrame:
    """``(key, solvable, solved)`` for every puzzle; each puzzle is solved
    on its own inside the task that holds it."""
    return grids.select(F.col(key).alias("grid_id"), "puzzle").mapInPandas(
        _solve_batches, "grid_id long, solvable boolean, solved string"
    ).withColumnRenamed("grid_id", key)
