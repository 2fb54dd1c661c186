"""Completion scoring: how far a learner got through a course."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Completion tiers: (ratio strictly above, points), checked in order; 0 below.
DEFAULT_TIERS = ((0.9, 10.0), (0.5, 4.0), (0.25, 2.0))


def completion_points(ratio, tiers=DEFAULT_TIERS, otherwise: float = 0.0) -> Column:
    """Points for a completion ratio; every bound is strict."""
    ratio = F.col(ratio) if isinstance(ratio, str) else ratio
    expr = None
    for bound, points in tiers:
        cond = ratio > F.lit(bound)
        expr = F.when(cond, F.lit(points)) if expr is None else expr.when(cond, F.lit(points))
    return expr.otherwise(F.lit(otherwise))
