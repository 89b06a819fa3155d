"""Dealing rows to tasks of bounded size, however large a table gets."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task should hold at a time. Removing repeats takes about half a kilobyte a row.
TASK_ROWS = 500_000


def deal(df: DataFrame, *keys: str, rows: int) -> DataFrame:
    """Shuffle by ``keys`` so that a task gets about ``TASK_ROWS`` of the ``rows``
    that ``df`` has or leads to. The session's number of shuffle partitions
    stays as it is while it is enough."""
    needed = -(-rows // TASK_ROWS)
    if needed <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(max(needed, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *keys)
