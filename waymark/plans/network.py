"""Travelling along the mapped roads: how far stations are and which roads are ridden."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waymark.functions.geo import great_circle
from waymark.functions.tags import has_key
from waymark.operators import current as C
from waymark.operators.bridges import cut_off
from waymark.operators.graph import way_components
from waymark.operators.joins import bounded, join_checked
from waymark.operators.nearest import EARTH_M, nearest
from waymark.operators.shortest import BLOCK_NODES, in_blocks, nearest_sources
from waymark.operators.ways import way_nodes
from waymark.plans.roads import road_graph
from waymark.session import work_path
from waymark.sources.tables import Extract, read_extract, read_stations, stations_path


def road_points(extract: Extract) -> DataFrame:
    """Points of all roads (ways with a ``highway`` tag) in order: way_id, pos, node_id, lat, lon and whether the node is
    ``shared``, that is, passed more than once.  References without a positioned node are left out."""
    spark = extract.ways.sparkSession
    path = work_path(spark, "road_refs")
    roads = C.current_where(extract.ways, "way_id", has_key("highway"), ["node_refs", "tags"])
    way_nodes(roads).where("node_id is not null").write.parquet(path)
    refs = spark.read.parquet(path)
    path = work_path(spark, "road_points")
    passes = refs.groupBy("node_id").agg((F.count(F.lit(1)) > 1).alias("shared"))
    join_checked(refs, C.positions(extract, passes), "node_id").write.parquet(path)
    return spark.read.parquet(path)


def between_stops(points: DataFrame, stops: DataFrame) -> DataFrame:
    """Road points with the stops around them: node_id, lat, lon, ``stop``, and ``behind`` and ``ahead`` (node_id, length_m).

    Stops are the shared points and those in ``stops`` (distinct node_id).  Any way to another point leads through the stop
    before or after it on its road."""
    along, back = (Window.partitionBy("way_id").orderBy(o) for o in (F.asc("pos"), F.desc("pos")))
    before = F.lag(F.struct("lat", "lon")).over(along)
    step = great_circle(F.col("before.lat"), F.col("before.lon"), F.col("lat"), F.col("lon"), EARTH_M)
    stop = F.when(F.col("stop"), F.struct("node_id", "at_m"))
    passed = lambda order: F.last(stop, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    placed = (join_checked(points, stops.select("node_id", F.lit(True).alias("named")), "node_id", "left")
              .withColumn("stop", F.col("shared") | F.col("named").isNotNull())
              .withColumn("before", before).withColumn("at_m", F.sum(F.coalesce(step, F.lit(0.0))).over(along))
              .withColumn("behind", passed(along)).withColumn("ahead", passed(back)))
    side = lambda name: F.when(F.col(name).isNotNull(), F.struct(
        F.col(f"{name}.node_id").alias("node_id"), F.abs(F.col("at_m") - F.col(f"{name}.at_m")).alias("length_m"))).alias(name)
    path = work_path(points.sparkSession, "stops")
    placed.select("node_id", "lat", "lon", "stop", side("behind"), side("ahead")).write.parquet(path)
    return points.sparkSession.read.parquet(path)


def road_distance_to_station(spark: SparkSession, folder: str, extract: Extract | None = None,
                             stations: DataFrame | None = None, block_nodes: int = BLOCK_NODES) -> DataFrame:
    """Distance along the roads from each road node to its nearest station: node_id, station_id, distance_m.

    A station is linked to the road point nearest to it, and that stretch counts.  Where no station can be
    reached both are null; of equally near stations the smallest id is named.

    Ways are searched between junctions and the points next to stations; all other points lie between two of these."""
    ex = extract if extract is not None else read_extract(spark, folder)
    stations = stations if stations is not None else read_stations(spark, stations_path(folder))
    points = road_points(ex)
    entries, _ = bounded(nearest(stations, "station_id", points.select("node_id", "lat", "lon"), ["node_id"]))
    points = between_stops(points, entries.select("node_id").distinct())
    stops = points.where("stop")
    links = (stops.where("behind.node_id != node_id")
             .groupBy(F.least("node_id", "behind.node_id").alias("node_a"), F.greatest("node_id", "behind.node_id").alias("node_b"))
             .agg(F.min("behind.length_m").alias("length_m")))
    reached = nearest_sources(stops.select("node_id", "lat", "lon").distinct(), links,
                              entries.select("node_id", F.col("station_id").alias("source"), F.col("distance_m").alias("distance")), block_nodes)
    here = F.struct("node_id", F.lit(0.0).alias("length_m"))
    leads = points.select("node_id", F.explode(F.when(F.col("stop"), F.array(here)).otherwise(F.array("behind", "ahead"))).alias("by"))
    leads = leads.select(F.col("node_id").alias("point"), "by.*")
    best = F.min(F.when(F.col("source").isNotNull(), F.struct((F.col("distance") + F.col("length_m")).alias("distance_m"), "source"))).alias("best")
    return join_checked(leads, reached, "node_id", "left").groupBy(F.col("point").alias("node_id")).agg(best).select(
        "node_id", F.col("best.source").alias("station_id"), "best.distance_m")


def critical_roads(spark: SparkSession, folder: str, extract: Extract | None = None, block_nodes: int = BLOCK_NODES) -> DataFrame:
    """Stretches of road whose closure cuts other roads off: way_id, seg, lost_m.

    Stretches are those of ``road_graph``.  ``lost_m`` is the length of the stretch and of all roads on the shorter of
    the two sides that it alone connects; at a dead end, nothing lies on one side."""
    ex = extract if extract is not None else read_extract(spark, folder)
    stretches = road_graph(spark, folder, extract=ex)
    ends = stretches.select(F.explode(F.array("from_node", "to_node")).alias("node_id")).distinct()
    critical = cut_off(stretches, in_blocks(C.positions(ex, ends), block_nodes))
    parts = way_components(stretches.select("way_id", F.array("from_node", "to_node").alias("node_refs")))
    per_way = stretches.groupBy("way_id").agg(F.sum("length_m").alias("length_m"))
    path = work_path(spark, "road_parts")
    parts.join(per_way, "way_id").write.parquet(path)
    parts = spark.read.parquet(path)
    whole = join_checked(parts.drop("length_m"), parts.groupBy("component_id").agg(F.sum("length_m").alias("whole_m")), "component_id")
    other_side = F.greatest(F.col("whole_m") - F.col("length_m") - F.col("side_m"), F.lit(0.0))
    return join_checked(critical, whole.select("way_id", "whole_m"), "way_id").select(
        "way_id", "seg", (F.col("length_m") + F.least("side_m", other_side)).alias("lost_m"))
