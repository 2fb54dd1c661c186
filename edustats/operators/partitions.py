"""Partitions that hold a bounded number of rows, however large the table."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: So many narrow rows are grouped and sorted in a few hundred MB.
ROWS_PER_TASK = 1_000_000


def dealt_by(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys``, with about ``ROWS_PER_TASK`` rows in a partition at most.

    Grouping or ordering by these keys and others then needs no further shuffle.
    Adaptive execution sizes partitions by compressed bytes, which for narrow
    rows lets a task hold many millions of them; a given number of partitions stays.
    """
    tasks = max(-(-df.count() // ROWS_PER_TASK), df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(tasks, *keys)
