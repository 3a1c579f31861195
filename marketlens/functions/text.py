"""Tokenising review text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word: a maximal run of Unicode letters, combining marks, digits or '_'.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}_]+"

#: The same pattern in RE2 syntax, for SQL engines that use it.
WORD_PATTERN_RE2 = r"[\p{L}\p{M}\p{N}_]+"


def words(text: Column | str) -> Column:
    """Array of the lower-cased words of ``text``; empty for NULL or blank text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(f"({WORD_PATTERN})"), 1),
                      F.array().cast("array<string>"))
