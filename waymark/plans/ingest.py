"""Ingest raw OSM XML into typed element tables, with a quarantine for bad elements.

The input is a lines table (``osm_xml_lines`` of a folder, or the output of
``waymark.sources.osm_text.read_osm_text`` for plain files).  One run parses every
element once and writes one table partitioned by outcome and kind: the accepted
elements and the quarantine.  ``write_element_tables`` turns the accepted ones into the
node, way and relation tables that the analyses read.  An output folder must not exist
yet; a rerun after a stop takes a new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waymark import schema as S

from waymark.operators.xml import ACCEPTED_COLUMNS, BLOCK_LINES, REJECTED_COLUMNS, ingest_lines
from waymark.session import work_path
from waymark.sources.osm_text import read_osm_text
from waymark.sources.tables import Extract, read_extract, read_xml_lines, xml_lines_path


def write_ingest(lines: DataFrame, out: str, block_lines: int = BLOCK_LINES) -> None:
    """Parse ``lines`` and write ``out`` partitioned by ``status`` (accepted or
    rejected) and ``element_type``."""
    parsed = ingest_lines(lines, block_lines).withColumn(
        "status", F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("rejected")))
    (parsed.drop("accepted").write
     .partitionBy("status", "element_type").parquet(out))


# Layout of the written ingest table; the last two columns are its partitions
INGESTED = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    *[f for f in S.ELEMENTS.fields if f.name != "element_type"],
    T.StructField("status", T.StringType()),
    T.StructField("element_type", T.StringType()),
])


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(INGESTED).parquet(out)


def read_accepted(spark: SparkSession, out: str) -> DataFrame:
    return read_ingested(spark, out).where(F.col("status") == "accepted").select(*ACCEPTED_COLUMNS)


def read_rejected(spark: SparkSession, out: str) -> DataFrame:
    return read_ingested(spark, out).where(F.col("status") == "rejected").select(*REJECTED_COLUMNS)


def write_element_tables(spark: SparkSession, ingested: str, out: str) -> None:
    """Write the accepted elements as ``osm_nodes``, ``osm_ways`` and ``osm_relations``, the tables
    of an extract, below ``out``."""
    accepted = read_ingested(spark, ingested).where(F.col("status") == "accepted")
    for kind, id_column in S.KIND_ID.items():
        (accepted.where(F.col("element_type") == kind).withColumnRenamed("id", id_column)
         .select(*S.KIND_SCHEMA[kind].fieldNames()).write.parquet(f"{out}/osm_{kind}s.parquet"))


def load_osm_files(spark: SparkSession, osm_files: str, out: str) -> Extract:
    """Parse ``.osm`` text files into the tables of an extract below ``out``; what was parsed, with the
    quarantine, is kept in ``out/ingested``."""
    write_ingest(read_osm_text(spark, osm_files), f"{out}/ingested")
    write_element_tables(spark, f"{out}/ingested", out)
    return read_extract(spark, out)


def _lines(spark: SparkSession, folder: str, lines: DataFrame | None) -> DataFrame:
    return lines if lines is not None else read_xml_lines(spark, xml_lines_path(folder))


def ingest_osm_xml(spark: SparkSession, folder: str, lines: DataFrame | None = None,
                   out: str | None = None, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Accepted elements: file_name, element_type, id, version, lat, lon, tags,
    node_refs, members."""
    path = out or work_path(spark, "ingest")
    write_ingest(_lines(spark, folder, lines), path, block_lines)
    return read_accepted(spark, path)


def rejected_osm_records(spark: SparkSession, folder: str, lines: DataFrame | None = None,
                         out: str | None = None, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Quarantined elements: file_name, line_no (of the opening tag), element_type."""
    path = out or work_path(spark, "ingest")
    write_ingest(_lines(spark, folder, lines), path, block_lines)
    return read_rejected(spark, path)
