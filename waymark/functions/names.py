"""Loose keys for matching place names written in different ways."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Pure-ASCII text, and the ASCII characters Python's str.strip() removes
# (space, tab, line feed, vertical tab, form feed, carriage return, and the four
# separators 0x1C-0x1F).
ASCII_ONLY = r"\A[\x00-\x7F]*\z"
ASCII_SPACE = "[ \\t\\n\\x0B\\f\\r\\x1C-\\x1F]"


def _key(value: str) -> str:
    return unicodedata.normalize("NFC", value).strip().lower()


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """NFC-normalised, stripped of surrounding white space, lower-cased.

    Spark has no built-in Unicode normalisation, so this is an Arrow-batched Pandas
    UDF.  Callers apply it to distinct values only, never per row of a big table."""
    return names.map(_key, na_action="ignore")


def ascii_name_key(col: str | Column) -> Column:
    """The name key of a pure-ASCII value, computed in the JVM: NFC leaves ASCII text
    unchanged, so the key is the value stripped of ASCII white space, lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, f"^{ASCII_SPACE}+|{ASCII_SPACE}+$", ""))


def with_name_key(df: DataFrame, col: str, out: str) -> DataFrame:
    """``df`` with the name key of ``col`` as column ``out``.

    Pure-ASCII values (and nulls) are keyed by built-in expressions inside whole-stage
    codegen; only the others go through the Pandas UDF.  The split is two filters
    over the same input, because a Python UDF inside a conditional would still be
    evaluated for every row."""
    plain = F.coalesce(F.col(col).rlike(ASCII_ONLY), F.lit(True))
    return (df.where(plain).withColumn(out, ascii_name_key(col))
            .unionByName(df.where(~plain).withColumn(out, name_key(F.col(col)))))
