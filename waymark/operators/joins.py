"""Joins against a side whose size is checked before it is broadcast.

``bounded`` writes the candidate side as a Parquet table below the session's
checkpoint folder (cutting its lineage, so a lost executor does not recompute the
scan behind it) and counts its rows from the file footers.  Only a side proven to
be small is broadcast; a larger one takes the shuffled join path, so results never
depend on the check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.session import work_path

# Largest candidate side that is broadcast (rows).  Candidate sides are narrow
# (one or two columns), so this is a few tens of MB on the wire.
MAX_BROADCAST_ROWS = 2_000_000


def bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Materialise ``df`` and report whether it has at most ``max_rows`` rows."""
    spark = df.sparkSession
    path = work_path(spark, "side")
    df.write.parquet(path)
    saved = spark.read.schema(df.schema).parquet(path)
    return saved, saved.count() <= max_rows


def join_checked(big: DataFrame, small: DataFrame, on, how: str = "inner",
                 max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``big.join(small)``, broadcasting ``small`` only when its size is proven small."""
    small, is_small = bounded(small, max_rows)
    return big.join(F.broadcast(small) if is_small else small, on, how)
