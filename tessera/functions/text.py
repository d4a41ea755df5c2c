"""Splitting text into words, kept as array expressions so Catalyst can fuse them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator patterns for the word rules the jobs use.
SPACE = " "            # single U+0020 spaces; tabs and punctuation stay inside words
SPACE_OR_COMMA = "[ ,]"
NOT_ASCII_LETTER = "[^A-Za-z]"


def words(col: Column | str, pattern: str = SPACE) -> Column:
    """Non-empty pieces of ``col`` between matches of ``pattern``, in order."""
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.split(c, pattern), lambda w: w != "")


def explode_words(col: Column | str, pattern: str = SPACE, alias: str = "word") -> Column:
    """One row per word occurrence."""
    return F.explode(words(col, pattern)).alias(alias)
