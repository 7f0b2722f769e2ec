"""Column helpers over a way's ``node_refs`` array."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def node_count(refs: str | Column = "node_refs") -> Column:
    """Number of node references, repeats and unresolved ids included; 0 when none."""
    col = F.col(refs) if isinstance(refs, str) else refs
    return F.coalesce(F.size(col), F.lit(0)).cast("bigint")
