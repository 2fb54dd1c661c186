"""Reading numbers that arrive as text.

Exam exports carry every field as text, with junk such as ``absent``,
``N/A``, ``-`` or ``20O7``. These helpers turn readable values into numbers
and everything else into NULL, without raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign and point, surrounded by optional spaces.
DECIMAL_TEXT = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+) *$"
# A whole number with optional sign, surrounded by optional spaces.
WHOLE_TEXT = r"^ *[+-]?[0-9]+ *$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_decimal(c) -> Column:
    """The value of a decimal text as DOUBLE (``'59.7'`` -> 59.7), else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast("double"))


def read_whole(c) -> Column:
    """The value of a whole-number text as INT, else NULL (also on overflow)."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_TEXT), F.trim(c).try_cast("int"))


def read_truncated(c) -> Column:
    """A decimal text truncated toward zero to INT (``'59.7'`` -> 59), else NULL."""
    return read_decimal(c).try_cast("int")
