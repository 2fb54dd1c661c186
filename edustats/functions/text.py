"""Text rules for log lines and subtitles.

The rules are deliberately literal: a log field is a maximal run of
characters other than ``:``, words are split at single spaces only, and
normalising a subtitle keeps ASCII letters and white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token that is a number in the sense of a Java numeric literal: optional
# minus, hex, or decimal with optional fraction, exponent and type suffix.
NUMBER_PATTERN = (
    r"\A-?(?:0x[0-9a-fA-F]+|(?:[0-9]+\.?[0-9]*|\.[0-9]+)"
    r"(?:[lL]|(?:[eE][+-]?[0-9]+)?[dDfF]?))\z"
)
# Characters removed when normalising: all but ASCII letters and the white
# space characters space, tab, LF, VT, FF and CR.
NOT_LETTER_OR_SPACE = r"[^a-zA-Z \t\n\x0B\f\r]"
# A token is kept only when it has a character above U+0020.
VISIBLE_CHAR = r"[^\x00-\x20]"

# First, second and third maximal runs of non-colon characters.
_FIELD1 = r"^:*([^:]+)"
_FIELD2 = r"^:*[^:]+:+([^:]+)"
_FIELD3 = r"^:*[^:]+:+[^:]+:+([^:]+)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _field(c: Column, pattern: str) -> Column:
    # Fields are never empty, so an empty extract means "no such field".
    return F.nullif(F.regexp_extract(c, pattern, 1), F.lit(""))


def log_level(c) -> Column:
    """First colon-separated field of a log line, untrimmed, or NULL."""
    return _field(_col(c), _FIELD1)


def log_message(c) -> Column:
    """Second colon-separated field of a log line, untrimmed, or NULL."""
    return _field(_col(c), _FIELD2)


def log_third_field(c) -> Column:
    """Third colon-separated field of a log line, or NULL."""
    return _field(_col(c), _FIELD3)


def space_split(c) -> Column:
    """Split at every single space, keeping empty tokens (no trimming)."""
    return F.split(_col(c), " ", -1)


def normalize_words_text(c, pattern: str = NOT_LETTER_OR_SPACE) -> Column:
    """Delete characters matching ``pattern`` and lower-case the rest."""
    return F.lower(F.regexp_replace(_col(c), pattern, ""))


def is_visible(c) -> Column:
    """True when the text has some character above U+0020."""
    return _col(c).rlike(VISIBLE_CHAR)


def is_number_token(c) -> Column:
    """True when the token reads as a number literal (see NUMBER_PATTERN)."""
    return _col(c).rlike(NUMBER_PATTERN)


def report_sentence(key, count) -> Column:
    """``<key> has <count> instances``; a NULL key is written ``null``."""
    return F.format_string("%s has %d instances", F.coalesce(_col(key), F.lit("null")), _col(count))
