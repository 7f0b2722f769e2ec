"""Predicates and accessors over a ``tags`` column of type ``array<struct<k, v>>``.

Keys and values compare exactly (binary): case, surrounding spaces and Unicode form
all count.  A null tags array means "no tags".
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _tags(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def has_key(key: str, tags: str | Column = "tags") -> Column:
    """True when some tag entry has exactly this key (whatever its value)."""
    # array_contains on the extracted key array stays inside whole-stage codegen
    return F.coalesce(F.array_contains(_tags(tags).getField("k"), F.lit(key)), F.lit(False))


def has_tag(key: str, value: str, tags: str | Column = "tags") -> Column:
    """True when one tag entry has both this key and this value."""
    return F.coalesce(
        F.exists(_tags(tags), lambda t: (t["k"] == F.lit(key)) & (t["v"] == F.lit(value))),
        F.lit(False),
    )


def has_tag_in(key: str, values: Iterable[str], tags: str | Column = "tags") -> Column:
    """True when one tag entry has this key and a value from ``values``."""
    vals = [F.lit(v) for v in values]
    return F.coalesce(
        F.exists(_tags(tags), lambda t: (t["k"] == F.lit(key)) & t["v"].isin(*vals)),
        F.lit(False),
    )


def tag_value(key: str, tags: str | Column = "tags") -> Column:
    """Value of the first entry with this key in array order; null when there is none."""
    matches = F.filter(_tags(tags), lambda t: t["k"] == F.lit(key))
    return F.get(matches, 0).getField("v")


def key_count(key: str, tags: str | Column = "tags") -> Column:
    """Number of entries with this key (a repeated key counts each time)."""
    return F.coalesce(F.size(F.filter(_tags(tags), lambda t: t["k"] == F.lit(key))), F.lit(0))


def tag_count(tags: str | Column = "tags") -> Column:
    """Number of tag entries, 0 for a null array."""
    return F.coalesce(F.size(_tags(tags)), F.lit(0))
