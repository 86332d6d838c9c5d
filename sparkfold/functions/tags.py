"""Multi-valued tag strings such as ``'Rock; indie; rock'``.

A packed tag string is lower-cased (Unicode-aware), split at every occurrence
of the exact separator and stripped of empty pieces.  Pieces are not trimmed
and repeats are kept, so ``'rock '`` and ``'rock'`` are different tags and a
tag listed twice counts twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkfold.functions.regex import quote_literal

# The separator between tags inside one packed string: semicolon, space.
TAG_SEPARATOR = "; "


def tag_array(tags: Column | str, separator: str = TAG_SEPARATOR) -> Column:
    """ARRAY<STRING> of the non-empty, lower-cased pieces; NULL input gives NULL."""
    column = F.col(tags) if isinstance(tags, str) else tags
    pieces = F.split(F.lower(column), quote_literal(separator), -1)
    return F.filter(pieces, lambda piece: piece != F.lit(""))
