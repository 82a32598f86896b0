"""Dealing rows out by a key, so that what one task holds is bounded by rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

FEW_ROWS = 200_000
MOST_ROWS = 5_000_000
# Up to this many targets Spark writes shuffled rows straight to files; beyond it a task gathers its rows in memory first.
DIRECT_TASKS = 200


def tasks_for(rows: int) -> int:
    """Tasks for so many rows: ``FEW_ROWS`` each up to ``DIRECT_TASKS`` tasks, then more rows each, up to ``MOST_ROWS``; two at least."""
    return max(2, min(-(-rows // FEW_ROWS), DIRECT_TASKS), -(-rows // MOST_ROWS))


def spread_by(df: DataFrame, key: str) -> DataFrame:
    """``df`` with all rows of a ``key`` in one task, and about equally many rows in every task.

    Adaptive execution joins small shuffle partitions by their compressed size.
    Neighbouring rows of a landed file are so alike that they take a few bytes each, and
    a task would get millions of them; a number of tasks taken from the row count is kept.
    """
    return df.repartition(tasks_for(df.count()), key)
