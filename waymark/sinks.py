"""Writers for report-style text outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_value_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    """``key<TAB>value`` lines sorted by key in binary string order; a null key is
    written as an empty key.  Column ``line``."""
    k = F.coalesce(F.col(key).cast("string"), F.lit(""))
    return (df.select(k.alias("_k"), F.col(value).cast("string").alias("_v"))
            .orderBy(F.col("_k").asc(), F.col("_v").asc())
            .select(F.concat(F.col("_k"), F.lit("\t"), F.col("_v")).alias("line")))


def format_lines(df: DataFrame, *parts: Column | str) -> DataFrame:
    """One text line per row, concatenating literal strings and column values."""
    cols = [F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts]
    return df.select(F.concat(*cols).alias("line"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column string frame as plain, unquoted text lines.

    Part files are numbered in the frame's order.  Spark may read them back in another, so a
    caller who needs the order keeps the frame."""
    lines.write.text(path)
