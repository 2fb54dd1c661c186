"""Time helpers: lenient log timestamps and UTC calendar fields.

Calendar fields of view times are computed from the epoch value, so a
day or month is the UTC one whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# year-month-day with 1- or 2-digit month and day, optionally followed by a
# space or 'T' and hours:minutes:seconds (1 or 2 digits each, optional fraction).
LOG_TIME_PATTERN = (
    r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
    r"(?:[ T]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}(?:[.][0-9]+)?))?$"
)

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_time_parts(c) -> Column:
    """The separator-split fields of a log ``datetime`` text (see ``time_from_parts``)."""
    return F.split(_col(c), "[-: T]")


def time_from_parts(text, parts) -> Column:
    """TIMESTAMP_NTZ from a log ``datetime`` text and its ``log_time_parts``.

    Accepts ``2016-4-3 7:05:09``, ``2016-04-03T07:05:09.250`` and a bare
    date (midnight). Impossible dates (``2016-02-30``), impossible clock
    values, other text and NULL give NULL. One pattern match validates the
    text; the fields come from the single split.
    """
    text, parts = _col(text), _col(parts)

    def field(i: int) -> Column:
        return F.coalesce(F.get(parts, i), F.lit("0"))

    # Further digits are cut, not rounded: 59.9999999 is still within its minute.
    given = field(5)
    seconds = F.when(F.length(given) > 8, F.regexp_replace(given, "([.][0-9]{6})[0-9]+", "$1")).otherwise(given) \
        .cast("decimal(16,6)")
    made = F.try_make_timestamp_ntz(
        field(0).cast("int"), field(1).cast("int"), field(2).cast("int"),
        field(3).cast("int"), field(4).cast("int"), seconds)
    # make_timestamp rolls a 60th second into the next minute; a log time
    # with second 60 is impossible, so it is refused here.
    return F.when(text.rlike(LOG_TIME_PATTERN) & (seconds < 60), made)


def parse_log_time(c) -> Column:
    """Read a log ``datetime`` text as TIMESTAMP_NTZ (see ``time_from_parts``).

    As a single expression the split is repeated per field; jobs over large
    logs project ``log_time_parts`` first and call ``time_from_parts``.
    """
    return time_from_parts(c, log_time_parts(c))


def month_short_name(ts) -> Column:
    """English three-letter month name, ``Jan`` to ``Dec``."""
    return F.date_format(_col(ts), "MMM")


def month_full_name(ts) -> Column:
    """English month name, ``January`` to ``December``."""
    return F.date_format(_col(ts), "MMMM")


def utc_date(ts) -> Column:
    """UTC calendar date of a TIMESTAMP, independent of the session zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts) -> Column:
    """UTC calendar month of a TIMESTAMP as ``yyyy-MM``."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def utc_hour_start(ts) -> Column:
    """A TIMESTAMP truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def floor_seconds_between(later, earlier) -> Column:
    """Whole seconds from ``earlier`` to ``later``, floored."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(diff / F.lit(1_000_000)).cast("bigint")
