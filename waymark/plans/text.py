"""Token tallies over raw OSM XML text lines.

These count on the text itself, not on parsed elements: a token ``k="building"``
is counted wherever it appears.  Lines come from the ``osm_xml_lines`` table of a
folder, or from plain text files via ``waymark.sources.osm_text.read_osm_text``.
Counts are taken per line (array sizes) and summed, so tokens are never exploded
into rows just to be counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.functions.text import count_equal, space_split, whitespace_split
from waymark.operators.joins import bounded
from waymark.session import work_path
from waymark.sinks import format_lines, key_value_lines, write_lines
from waymark.sources.tables import read_xml_lines, xml_lines_path

# The token both tallies look for: the 13 characters of a building key attribute
BUILDING_TOKEN = 'k="building"'


def _lines(spark: SparkSession, folder: str, lines: DataFrame | None) -> DataFrame:
    return lines if lines is not None else read_xml_lines(spark, xml_lines_path(folder))


def token_tally(lines: DataFrame, token: str = BUILDING_TOKEN) -> DataFrame:
    """Space-split tokens equal and not equal to ``token``: is_match, n_tokens.
    A value with no token gives no row."""
    per_line = lines.select(space_split("line").alias("t")).select(
        F.size("t").alias("n"), count_equal(F.col("t"), token).alias("m"))
    totals = per_line.agg(F.sum("m").alias("hit"), F.sum(F.col("n") - F.col("m")).alias("miss"))
    rows = totals.select(F.explode(F.array(
        F.struct(F.lit(True).alias("is_match"), F.col("hit").alias("n_tokens")),
        F.struct(F.lit(False).alias("is_match"), F.col("miss").alias("n_tokens")))).alias("r"))
    return (rows.select("r.is_match", F.col("r.n_tokens").cast("bigint").alias("n_tokens"))
            .where(F.col("n_tokens") > 0))


def building_token_tally(spark: SparkSession, folder: str, lines: DataFrame | None = None,
                         out: str | None = None) -> DataFrame:
    """Tally of raw tokens equal to ``k="building"`` and the rest; also written as
    report lines ``building<is_match>: <n_tokens>``."""
    tally, _ = bounded(token_tally(_lines(spark, folder, lines)))  # the lines are read once
    path = out or work_path(spark, "building_token_tally")
    write_lines(format_lines(tally.orderBy(F.col("is_match").desc()),
                             "building", F.col("is_match"), ": ", F.col("n_tokens")), path)
    return tally


def token_count(lines: DataFrame, token: str = BUILDING_TOKEN) -> DataFrame:
    """White-space tokens equal to ``token``: one row (token, n_matches)."""
    per_line = lines.select(count_equal(whitespace_split("line"), token).alias("m"))
    return per_line.agg(F.coalesce(F.sum("m"), F.lit(0)).cast("bigint").alias("n_matches")).select(
        F.lit(token).alias("token"), "n_matches")


def building_token_count(spark: SparkSession, folder: str, lines: DataFrame | None = None,
                         out: str | None = None) -> DataFrame:
    """Count of white-space tokens equal to ``k="building"``, also written as one
    ``token<TAB>n`` line."""
    counted, _ = bounded(token_count(_lines(spark, folder, lines)))
    path = out or work_path(spark, "building_token_count")
    write_lines(key_value_lines(counted, "token", "n_matches"), path)
    return counted


def _positioned(lines: DataFrame, tokens) -> DataFrame:
    return lines.select("file_name", "line_no", F.posexplode(tokens).alias("pos", "token")).select(
        "file_name", "line_no", F.col("pos").cast("int").alias("pos"), "token")


def space_tokens(spark: SparkSession, folder: str, lines: DataFrame | None = None) -> DataFrame:
    """One row per single-space token: file_name, line_no, pos, token."""
    return _positioned(_lines(spark, folder, lines), space_split("line"))


def whitespace_tokens(spark: SparkSession, folder: str, lines: DataFrame | None = None) -> DataFrame:
    """One row per white-space token: file_name, line_no, pos, token."""
    return _positioned(_lines(spark, folder, lines), whitespace_split("line"))
