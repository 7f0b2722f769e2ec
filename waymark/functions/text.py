"""Tokenisers for raw text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white space characters that separate tokens: space, tab, LF, CR, FF
WHITESPACE_RUN = "[ \\t\\n\\r\\f]+"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def space_split(col: str | Column) -> Column:
    """Split on the single space character only.  Leading and inner empty tokens are
    kept, trailing ones dropped: a line of spaces gives no token, an empty line one
    empty token."""
    line = _c(col)
    stripped = F.regexp_replace(line, r" +\z", "")
    return F.when((line != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(stripped, " ", -1))


def whitespace_split(col: str | Column) -> Column:
    """Maximal runs of characters other than space, tab, LF, CR and FF; never empty."""
    return F.array_remove(F.split(_c(col), WHITESPACE_RUN, -1), "")


def count_equal(tokens: Column, token: str) -> Column:
    """Number of entries of ``tokens`` equal to ``token``."""
    return F.size(F.filter(tokens, lambda t: t == F.lit(token)))
