"""Sudoku payload jobs over ``sudoku_payloads`` (fetched JSON payloads with
``puzzle`` and ``solution`` digit strings; some are broken or repeated)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verst.operators import checks
from verst.operators.dealing import deal
from verst.sources.tables import read_table
from verst.storage import job_path


def payloads(spark: SparkSession, root: str) -> DataFrame:
    """Parsed payloads, one per grid; invalid ones are written to a
    quarantine table with their grid_id and raw text.

    A grid stays in one task from here on: cells are compared within their
    grid, so the tasks are as many as the cells in all groups need."""
    fetched = read_table(spark, root, "sudoku_payloads", "grid_id", "payload")
    in_groups = checks.N_CELLS * len(checks.sudoku_groupings())
    parsed = checks.parse_payloads(deal(fetched, "grid_id", rows=fetched.count() * in_groups))
    parsed.filter(~F.col("valid")).select("grid_id", "payload").write.mode("overwrite").parquet(
        job_path(spark, root, "sudoku_quarantine")
    )
    return parsed.filter(F.col("valid")).select("grid_id", "puzzle", "solution")


def _cells(grids: DataFrame, kind: str) -> DataFrame:
    return checks.grid_cells(grids, kind).select("grid_id", F.lit(kind).alias("kind"), "i", "j", "v")


def decode_sudoku_grids(spark: SparkSession, root: str) -> DataFrame:
    """Puzzle and solution cells of every valid payload."""
    grids = payloads(spark, root)
    return _cells(grids, "puzzle").unionByName(_cells(grids, "solution"))


def flag_grid_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Every clue, flagged when its value repeats in its row, column or box."""
    puzzle = checks.grid_cells(payloads(spark, root), "puzzle")
    return checks.flag_conflicts(puzzle, "grid_id", checks.sudoku_groupings()).select(
        "grid_id", "i", "j", "v", "conflict"
    )


def compare_grid_cells(spark: SparkSession, root: str) -> DataFrame:
    """Clue cells where a puzzle disagrees with its own solution."""
    return checks.mismatched_cells(payloads(spark, root))


def validate_sudoku_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Per valid payload: clue count, whether the solution's rows, columns and
    boxes each hold nine distinct values, whether clues clash, and whether the
    clues agree with the solution."""
    grids = payloads(spark, root)
    groupings = checks.sudoku_groupings()
    solution_ok = checks.check_distinct(checks.grid_cells(grids, "solution"), "grid_id", groupings).withColumnRenamed(
        "valid", "solution_valid"
    )
    clashes = (
        checks.flag_conflicts(checks.grid_cells(grids, "puzzle"), "grid_id", groupings)
        .groupBy("grid_id")
        .agg(F.bool_or("conflict").alias("puzzle_conflict"))
    )
    base = grids.select(
        "grid_id",
        F.length(F.regexp_replace("puzzle", "0", "")).cast("int").alias("n_clues"),
        checks.clues_match(F.col("puzzle"), F.col("solution")).alias("clues_match"),
    )
    return (
        base.join(solution_ok, "grid_id", "left")
        .join(clashes, "grid_id", "left")
        .select(
            "grid_id", "n_clues", "solution_valid",
            F.coalesce("puzzle_conflict", F.lit(False)).alias("puzzle_conflict"),
            "clues_match",
        )
    )


def solve_sudoku_puzzles(spark: SparkSession, root: str) -> DataFrame:
    """A completion of every valid puzzle (its own solution is not used)."""
    return checks.solve(payloads(spark, root))
