"""The main questions about an extract and its trips, answered straight from exported files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.plans import osm, trips
from waymark.plans.ingest import load_osm_files
from waymark.session import work_path


def raw_files_report(spark: SparkSession, osm_files: str, trip_files: str, out: str | None = None,
                     multi_line: bool = False) -> DataFrame:
    """Answers from ``.osm`` text files and trip CSV files: analysis, item, value.

    ``item`` is the street, element id, highway type or station that ``value`` belongs to, or null
    where the analysis has a single number.  Below ``out`` the run leaves the element tables, the
    parsed elements with the quarantine of unreadable ones, the typed trips, and the number of
    buildings as a line of text.  ``multi_line`` is for trip fields with line breaks."""
    out = out or work_path(spark, "raw_files")
    found = {"extract": load_osm_files(spark, osm_files, out)}
    rides = trips.load_bike_trips(spark, trip_files, f"{out}/bike_trips.parquet", multi_line)
    matched = found | {"trips": rides}
    stations = trips.stations_in_extract(spark, "", **matched).groupBy("place").agg(F.count(F.lit(1)).alias("n"))

    def answer(name: str, result: DataFrame, item: str | None, value: str) -> DataFrame:
        key: Column = F.lit(None) if item is None else F.col(item)
        return result.select(F.lit(name).alias("analysis"), key.cast("string").alias("item"),
                             F.col(value).cast("double").alias("value"))

    return reduce(DataFrame.unionByName, [
        answer("building_count", osm.building_count(spark, "", out=f"{out}/building_count", **found), None, "n_buildings"),
        answer("street_address_counts", osm.street_address_counts(spark, "", **found), "street", "n_tags"),
        answer("most_updated_node", osm.most_updated_node(spark, "", **found), "id", "version"),
        answer("top_highways_by_nodes", osm.top_highways_by_nodes(spark, "", **found), "way_id", "n_nodes"),
        answer("avg_building_nodes", osm.avg_building_nodes(spark, "", **found), None, "avg_nodes"),
        answer("lift_gate_ways", osm.lift_gate_ways(spark, "", **found), "highway_type", "n_ways"),
        answer("top_ways_by_humps", osm.top_ways_by_humps(spark, "", **found), "way_id", "n_humps"),
        answer("top_start_places", trips.top_start_places(spark, "", **matched), "place", "n_trips"),
        answer("stations_in_extract", stations, "place", "n"),
    ])
