"""Text helpers: SQL LIKE patterns from user search terms, whitespace folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def like_escape(term: str) -> str:
    """Escape a stray backslash so it is matched literally.

    ``%`` and ``_`` stay wildcards, as in the portal's searches.
    """
    return term.replace("\\", "\\\\")


def contains_like(c: Column, term: str) -> Column:
    """Case-insensitive ``ILIKE '%term%'`` where ``%`` and ``_`` in the term are wildcards."""
    return c.ilike("%" + like_escape(term) + "%")


def contains_plain(c: Column, term: str) -> Column:
    """Case-insensitive plain substring test (no wildcards)."""
    return F.contains(F.lower(c), F.lit(term.lower()))
