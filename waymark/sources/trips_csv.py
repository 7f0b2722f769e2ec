"""Reader for trip exports as CSV files with a header line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waymark import schema as S


def read_trips_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Typed trips from CSV files whose header names the columns, in any order.

    Every field is read as a string (no inference pass) and each output column is
    then found by its header name and cast to its fixed type, so a file with its
    columns in another order still binds correctly.  Values are not trimmed; an
    empty unquoted field is null, an empty quoted one is empty text.  ``multi_line`` allows quoted line breaks but makes
    each file a single task, so it is off by default."""
    raw = (spark.read.option("header", "true").option("inferSchema", "false")
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .option("escape", '"')  # a quote inside a quoted field is doubled
           .option("nullValue", "\x00")  # else a quoted empty field would be null, too
           .option("multiLine", "true" if multi_line else "false")
           .option("mode", "FAILFAST").csv(path))
    missing = [c for c in S.TRIP_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"trip files lack columns: {missing}")
    def typed(f: T.StructField) -> Column:
        value = F.col(f"`{f.name}`")
        return (value if f.dataType == T.StringType() else F.nullif(value, F.lit("")).cast(f.dataType)).alias(f.name)

    return raw.select(*map(typed, S.TRIPS.fields))


def write_trips_csv(trips: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Write trips as CSV with a header, keeping surrounding spaces in values."""
    cols = columns or S.TRIP_COLUMNS
    (trips.select(*cols).write.option("header", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))
