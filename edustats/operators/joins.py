"""Join helpers.

Small sides are broadcast only after their size is checked: the check
counts at most ``max_rows + 1`` rows, so it is cheap even when the side
turns out to be large, and a large side falls back to a shuffled join
(with adaptive execution splitting skewed keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a lookup side may be broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def is_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                         bounded: bool | None = None) -> DataFrame:
    """Return ``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    ``bounded`` passes a check already made on a table ``df`` derives from
    by filtering or grouping (which cannot add rows), saving a second count.
    """
    if bounded is None:
        bounded = is_bounded(df, max_rows)
    return F.broadcast(df) if bounded else df


def remove_listed(words: DataFrame, listed: DataFrame, column: str = "word",
                  max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Drop rows whose ``column`` equals a listed value exactly (anti join)."""
    keys = listed.select(column).where(F.col(column).isNotNull()).distinct()
    return words.join(broadcast_if_bounded(keys, max_rows), column, "left_anti")


def keep_listed(words: DataFrame, listed: DataFrame, column: str = "word",
                max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Keep rows whose ``column`` equals a listed value exactly (semi join)."""
    keys = listed.select(column).where(F.col(column).isNotNull()).distinct()
    return words.join(broadcast_if_bounded(keys, max_rows), column, "left_semi")
