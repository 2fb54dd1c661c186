"""Ordering operators: global top-k and per-group top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    ``orderBy(...).limit(k)`` plans as a take-ordered operator: every task
    keeps its own best ``k`` rows and only those reach the final merge, so
    no full sort or single-task shuffle of the input happens.
    """
    best = df.orderBy(*order).limit(k)
    # ``best`` has at most k rows, so numbering it in one partition is bounded.
    w = Window.orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group, numbered 1..k in ``order``.

    Spark filters the window with a per-task group limit before the shuffle,
    so a large group sends at most ``k`` rows per task to its reducer.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
