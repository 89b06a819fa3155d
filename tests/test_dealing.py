from __future__ import annotations

import re

import pytest

from verst.operators import dealing
from verst.plans import matrices, puzzles, signals


def most_partitions(df) -> int:
    """The largest number of partitions that the plan deals rows to by key."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return max(int(n) for n in re.findall(r"hashpartitioning\([^)]*, (\d+)\), REPARTITION_BY_NUM", plan) or [0])


@pytest.mark.parametrize(
    "job, table",
    [
        (signals.voice_activity_detection, "signal_samples"),
        (signals.active_frame_share, "signal_samples"),
        (matrices.life_neighbour_counts, "life_cells"),
        (puzzles.validate_sudoku_payloads, "sudoku_payloads"),
    ],
)
def test_tasks_grow_in_number_not_in_size(spark, small_root, monkeypatch, job, table):
    rows = spark.read.parquet(f"{small_root}/{table}.parquet").count()
    expected = sorted(map(str, job(spark, small_root).collect()))
    monkeypatch.setattr(dealing, "TASK_ROWS", -(-rows // 40))
    dealt = job(spark, small_root)
    assert most_partitions(dealt) >= 39
    assert len(expected) == dealt.count()


def test_a_task_holds_few_of_millions_of_rows(spark):
    dealt = dealing.deal(spark.range(10), "id", rows=20_000_000)
    assert most_partitions(dealt) >= 40
