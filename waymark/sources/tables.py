"""Readers for the columnar element, trip and station tables.

Every reader binds a fixed schema, so no inference pass runs and a column that changed
type in an export fails loudly instead of silently.  Columns are selected by name.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waymark import schema as S


def _table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table and bind it to ``schema`` by column name."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_nodes(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, S.NODES)


def read_ways(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, S.WAYS)


def read_relations(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, S.RELATIONS)


def read_xml_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, S.XML_LINES)


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, S.TRIPS)


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, S.STATIONS)


@dataclass(frozen=True)
class Extract:
    """The three element tables of one map extract, as exported (all versions, copies)."""

    nodes: DataFrame
    ways: DataFrame
    relations: DataFrame

    def table(self, kind: str) -> DataFrame:
        return {"node": self.nodes, "way": self.ways, "relation": self.relations}[kind]


def read_extract(spark: SparkSession, folder: str) -> Extract:
    """Read ``osm_nodes``, ``osm_ways`` and ``osm_relations`` from one folder."""
    return Extract(
        nodes=read_nodes(spark, _table_path(folder, "osm_nodes")),
        ways=read_ways(spark, _table_path(folder, "osm_ways")),
        relations=read_relations(spark, _table_path(folder, "osm_relations")),
    )


def trips_path(folder: str) -> str:
    return _table_path(folder, "bike_trips")


def stations_path(folder: str) -> str:
    return _table_path(folder, "bike_stations")


def xml_lines_path(folder: str) -> str:
    return _table_path(folder, "osm_xml_lines")
