"""The report job: run every extract and trip analysis over given input paths and
write each result to its own output folder (Parquet), plus a summary table."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.operators.current import merge_once
from waymark.plans import demand, history, network, osm, places, roads, trips
from waymark.session import work_path
from waymark.sources.tables import Extract, read_nodes, read_relations, read_stations, read_trips, read_ways

ExtractAnalysis = Callable[..., DataFrame]

# Analyses of the element tables, by output folder name
EXTRACT_ANALYSES: dict[str, ExtractAnalysis] = {
    "building_count": osm.building_count,
    "street_address_counts": osm.street_address_counts,
    "street_address_counts_nodes": osm.street_address_counts_nodes,
    "most_updated_node": osm.most_updated_node,
    "most_updated_object": osm.most_updated_object,
    "top_highways_by_nodes": osm.top_highways_by_nodes,
    "avg_building_nodes": osm.avg_building_nodes,
    "lift_gate_ways": osm.lift_gate_ways,
    "lift_gate_ways_with_zeros": osm.lift_gate_ways_with_zeros,
    "lift_gate_ways_by_node": osm.lift_gate_ways_by_node,
    "top_ways_by_humps": osm.top_ways_by_humps,
    "top_highways_by_humps": osm.top_highways_by_humps,
    "tag_key_stats": osm.tag_key_stats,
    "element_counts": osm.element_counts,
    "junction_nodes": osm.junction_nodes,
    "tag_value_counts": osm.tag_value_counts,
    "repeated_tag_keys": osm.repeated_tag_keys,
    "approx_distinct_tag_values": osm.approx_distinct_tag_values,
    "elements_per_editor": osm.elements_per_editor,
    "stale_elements": osm.stale_elements,
    "edits_per_year": osm.edits_per_year,
    "relation_member_kinds": osm.relation_member_kinds,
    "addressed_buildings": osm.addressed_buildings,
    "rank_highways_by_nodes": osm.rank_highways_by_nodes,
    "node_refs_per_highway_type": osm.node_refs_per_highway_type,
    "approx_building_node_quantiles": osm.approx_building_node_quantiles,
    "ways_with_gate_nodes": osm.ways_with_gate_nodes,
    "hump_refs_per_way": osm.hump_refs_per_way,
    "dangling_node_refs": osm.dangling_node_refs,
    "highway_length_per_type": osm.highway_length_per_type,
    "road_network_components": osm.road_network_components,
    "road_graph": roads.road_graph,
    "updated_road_components": roads.updated_road_components,
    "critical_roads": network.critical_roads,
    "multipolygon_check": roads.multipolygon_check,
    "tag_edit_history": history.tag_edit_history,
    "map_growth": history.map_growth,
    "unmatched_street_addresses": places.unmatched_street_addresses,
    "nearest_street_to_station": places.nearest_street_to_station,
    "stations_per_area": places.stations_per_area,
    "road_distance_to_station": network.road_distance_to_station,
}

# Analyses that match trips to the extract
TRIP_ANALYSES: dict[str, ExtractAnalysis] = {
    "top_start_places": trips.top_start_places,
    "top_start_streets": trips.top_start_streets,
    "stations_in_extract": trips.stations_in_extract,
    "stations_on_streets": trips.stations_on_streets,
    "stations_not_in_extract": trips.stations_not_in_extract,
    "matched_station_names": trips.matched_station_names,
    "station_tag_matches_by_key": trips.station_tag_matches_by_key,
    "normalized_station_matches": trips.normalized_station_matches,
    "station_names_at_trip_time": history.station_names_at_trip_time,
}

# Analyses of the trips alone
TRIP_ONLY_ANALYSES: dict[str, ExtractAnalysis] = {
    "trips_per_station": trips.trips_per_station,
    "trips_per_station_and_description": trips.trips_per_station_and_description,
    "station_description_variants": trips.station_description_variants,
    "station_flows": trips.station_flows,
    "top_trip_routes": trips.top_trip_routes,
    "route_durations": trips.route_durations,
    "station_name_mismatches": trips.station_name_mismatches,
    "station_bike_needs": demand.station_bike_needs,
    "station_demand_forecast": demand.station_demand_forecast,
}

# Of these, the ones that also need the station list
STATION_ANALYSES = {"station_name_mismatches", "station_bike_needs", "station_demand_forecast", "nearest_street_to_station",
                    "stations_per_area", "road_distance_to_station"}

# Analyses of all exported versions; the others ask for the current extract only
VERSION_ANALYSES = {"element_counts", "updated_road_components", "tag_edit_history", "map_growth", "station_names_at_trip_time"}


def run_report(spark: SparkSession, nodes: str, ways: str, relations: str, trip_files: str, out: str,
               only: Sequence[str] | None = None, parallelism: int = 4, csv_trips: bool = False,
               stations: str | None = None) -> DataFrame:
    """Write each analysis to ``out/<name>``; return (analysis, path, n_rows).

    Trips are a Parquet table, or with ``csv_trips`` exported CSV files, which are loaded once.  Analyses of the
    ``stations`` table are left out when it is not given.

    Element versions are merged once, for all analyses of the current extract.
    The analyses are independent, so up to ``parallelism`` of them are submitted at
    once from separate threads; Spark schedules their jobs side by side, which keeps
    executors busy while small analyses wait on job start-up.  Each output folder is
    written by exactly one analysis."""
    extract = Extract(read_nodes(spark, nodes), read_ways(spark, ways), read_relations(spark, relations))
    trip_rows = trips.load_bike_trips(spark, trip_files) if csv_trips else read_trips(spark, trip_files)
    analyses = {**EXTRACT_ANALYSES, **TRIP_ANALYSES, **TRIP_ONLY_ANALYSES}
    listed = read_stations(spark, stations) if stations else None
    chosen = [(name, fn) for name, fn in analyses.items()
              if (only is None or name in only) and (listed is not None or name not in STATION_ANALYSES)]
    on_current = [name for name, _ in chosen if name not in VERSION_ANALYSES and name not in TRIP_ONLY_ANALYSES]
    current = merge_once(extract) if len(on_current) > 1 else extract

    def run_one(item: tuple[str, ExtractAnalysis]) -> tuple[str, str, int]:
        name, fn = item
        path = os.path.join(out, name)
        inputs = {}
        if name not in TRIP_ONLY_ANALYSES:
            inputs["extract"] = extract if name in VERSION_ANALYSES else current
        if name not in EXTRACT_ANALYSES:
            inputs["trips"] = trip_rows
        if name in STATION_ANALYSES:
            inputs["stations"] = listed
        result = fn(spark, "", **inputs)
        result.write.parquet(path)
        return name, path, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        done = list(pool.map(run_one, chosen))
    return spark.createDataFrame(done, "analysis string, path string, n_rows bigint").orderBy("analysis")


def osm_extract_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """``run_report`` over the tables of one folder."""
    def p(name):
        return os.path.join(folder, f"{name}.parquet")

    target = out or work_path(spark, "report")
    return run_report(spark, p("osm_nodes"), p("osm_ways"), p("osm_relations"), p("bike_trips"), target,
                      stations=p("bike_stations")).select(
        "analysis", F.col("n_rows"))
