"""Parsing numbers out of raw export text.

A value counts only when the text, trimmed of surrounding white space, is a
plain decimal number: an optional sign, digits with an optional fraction or a
fraction alone, and an optional exponent.  Currency signs, thousands or
decimal commas, units, ``nan``, ``infinity`` and words are rejected rather than
guessed at, so a price either parses exactly or goes to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space (Java's \s class: space, \t, \n, \x0B, \f, \r).
EDGE_WHITESPACE = "^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$"
# Optional sign, digits with optional fraction or a fraction alone, optional exponent.
PLAIN_DECIMAL = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_whitespace(text: Column | str) -> Column:
    """The text without leading and trailing white space."""
    return F.regexp_replace(_col(text), EDGE_WHITESPACE, "")


def is_plain_decimal(text: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number that a DOUBLE can hold; false for NULL."""
    trimmed = trim_whitespace(text)
    finite = F.abs(trimmed.try_cast("double")) < F.lit(float("inf"))
    return F.coalesce(trimmed.rlike(PLAIN_DECIMAL) & finite, F.lit(False))


def parse_plain_decimal(text: Column | str) -> Column:
    """DOUBLE of a plain decimal number, NULL for anything else."""
    trimmed = trim_whitespace(text)
    return F.when(is_plain_decimal(text), trimmed.cast("double"))
