"""Text normalisation and word tokens for term weighting.

Normalisation runs in this order: every run of white space becomes one space;
every run of characters other than ASCII letters, digits, underscore and white
space is deleted; leading and trailing spaces are trimmed; the text is
lower-cased.  Tokens are the pieces between single spaces, so punctuation
surrounded by spaces (``'a - b'``) leaves an empty token ``''`` behind, and an
empty or blank text gives exactly one empty token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Java's \s defines it: space, tab, newline, vertical tab,
# form feed and carriage return.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"
WHITESPACE_RUN = WHITESPACE_CLASS + "+"
# Runs of anything that is not an ASCII word character or white space.
NON_WORD_RUN = "[^A-Za-z0-9_ \\t\\n\\x0B\\f\\r]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(text: Column | str) -> Column:
    """Collapse white space, delete non-word characters, trim and lower-case."""
    collapsed = F.regexp_replace(_col(text), WHITESPACE_RUN, " ")
    stripped = F.regexp_replace(collapsed, NON_WORD_RUN, "")
    return F.lower(F.trim(stripped))


def word_tokens(text: Column | str) -> Column:
    """ARRAY<STRING> of tokens of the normalised text; NULL text gives NULL."""
    return F.split(normalize_text(text), " ", -1)


def distinct_word_set(text: Column | str) -> Column:
    """Sorted distinct non-empty tokens: the word set used for set similarity."""
    tokens = word_tokens(text)
    return F.array_sort(F.array_distinct(F.filter(tokens, lambda t: t != F.lit(""))))
