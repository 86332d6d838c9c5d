"""Helpers for Java regular expressions used by Spark's string functions."""

from __future__ import annotations


def quote_literal(text: str) -> str:
    """Escape every non-alphanumeric character so ``text`` matches literally.

    Spark's ``split`` and ``regexp_replace`` take Java patterns; a backslash
    before a non-alphabetic character always means that character itself.
    """
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in text)
