"""Where stations and addresses are: streets by position, misspelt streets, and mapped areas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waymark.functions.names import with_name_key
from waymark.functions.tags import has_key, has_tag_in
from waymark.operators import current as C
from waymark.operators import tags as TG
from waymark.operators.joins import bounded, join_checked
from waymark.operators.nearest import nearest
from waymark.operators.spelling import within_edits
from waymark.operators.ways import way_nodes
from waymark.session import work_path
from waymark.sources.tables import Extract, read_extract, read_stations, stations_path

STREET = "addr:street"


def street_of_address() -> Column:
    """First ``addr:street`` value that is neither null nor empty, as written."""
    return F.get(F.filter("tags", lambda t: (t["k"] == STREET) & (t["v"] != "")), 0)["v"]


def street_addresses(extract: Extract) -> DataFrame:
    """Positions of street addresses: lat, lon, street.  A way has one at each of its nodes."""
    spark = extract.nodes.sparkSession
    nodes = C.current_where(extract.nodes, "node_id", has_key(STREET), ["lat", "lon", "tags"])
    ways = C.current_where(extract.ways, "way_id", has_key(STREET), ["node_refs", "tags"])
    path = work_path(spark, "address_refs")
    streets = ways.withColumn("street", street_of_address()).where("street is not null")
    (way_nodes(streets).join(streets.select("way_id", "street"), "way_id").where("node_id is not null")
     .select("node_id", "street").distinct().write.parquet(path))
    refs = spark.read.parquet(path)
    corners = C.positions(extract, refs.select("node_id").distinct())
    return (nodes.select("lat", "lon", street_of_address().alias("street"))
            .unionByName(join_checked(refs, corners, "node_id").select("lat", "lon", "street"))
            .where("street is not null and lat is not null and lon is not null"))


def nearest_street_to_station(spark: SparkSession, folder: str, extract: Extract | None = None,
                              stations: DataFrame | None = None) -> DataFrame:
    """Street of the address nearest to each station: station_id, name, street, distance_m.

    Names play no part.  Of equally near streets the first in binary order is named; without any address both
    are null."""
    ex = extract if extract is not None else read_extract(spark, folder)
    stations = stations if stations is not None else read_stations(spark, stations_path(folder))
    found = nearest(stations, "station_id", street_addresses(ex), ["street"])
    return stations.select("station_id", "name").join(found, "station_id", "left").select("station_id", "name", "street", "distance_m")


def unmatched_street_addresses(spark: SparkSession, folder: str, extract: Extract | None = None,
                               most_edits: int = 2) -> DataFrame:
    """Streets of addresses that no road is named after: street, n_tags, suggestion, distance.

    ``suggestion`` is the road name that takes the fewest edits, at most ``most_edits``, once Unicode form, case and
    surrounding white space are put aside; ties go to the first in binary order."""
    ex = extract if extract is not None else read_extract(spark, folder)
    roads = C.current_where(ex.ways, "way_id", has_key("highway"), ["tags"])
    path = work_path(spark, "road_names")
    (roads.select(F.explode("tags").alias("t")).where("t.k = 'name' and t.v is not null").select(F.col("t.v").alias("road")).distinct()
     .write.parquet(path))
    roads = spark.read.parquet(path)
    path = work_path(spark, "unmatched")
    counted = TG.value_counts(TG.key_entries(ex, STREET), "street", "n_tags").where("street is not null")
    counted.join(roads, F.col("street") == F.col("road"), "left_anti").write.parquet(path)
    streets = spark.read.parquet(path)
    close = within_edits(with_name_key(streets.select("street"), "street", "street_key"), "street_key",
                         with_name_key(roads, "road", "road_key"), "road_key", most_edits)
    best = close.groupBy("street").agg(F.min(F.struct("distance", "road")).alias("best"))
    return streets.join(best, "street", "left").select("street", "n_tags", F.col("best.road").alias("suggestion"), F.col("best.distance").alias("distance"))


def outlined_areas(extract: Extract) -> tuple[DataFrame, DataFrame]:
    """Areas that can be drawn, and the lines of their outlines.

    Areas (element_type, id, low_lat, high_lat, low_lon, high_lon) are ways, and multipolygon or boundary relations,
    with a ``landuse`` or ``boundary`` tag.  Left out are those with a way or node that is missing or lies nowhere, and those
    with a gap: a node where an odd number of way ends meet.  Lines are (element_type, id, lat, lon, to_lat, to_lon)."""
    spark = extract.ways.sparkSession
    area = has_key("landuse") | has_key("boundary")
    ways = C.current_where(extract.ways, "way_id", area, ["tags"]).select(F.lit("way").alias("element_type"), F.col("way_id").alias("id"), "way_id")
    relations = C.current_where(extract.relations, "relation_id", area & has_tag_in("type", ["multipolygon", "boundary"]), ["members", "tags"])
    members = F.array_distinct(F.transform(F.filter("members", lambda m: m["type"] == "way"), lambda m: m["ref"]))
    parts, _ = bounded(ways.unionByName(relations.select(F.lit("relation").alias("element_type"), F.col("relation_id").alias("id"), F.explode(members).alias("way_id"))))

    drawn = join_checked(extract.ways.select("way_id", "version", "ts", "node_refs"), parts.select("way_id").distinct(), "way_id")
    path = work_path(spark, "outline_refs")
    way_nodes(C.current_versions(drawn, "way_id", ["node_refs"])).write.parquet(path)
    refs = spark.read.parquet(path)
    placed = C.positions(extract, refs.where("node_id is not null").select("node_id").distinct())
    along = Window.partitionBy("way_id").orderBy("pos")
    path = work_path(spark, "outlines")
    (join_checked(refs, placed, "node_id", "left")
     .withColumns({"to_lat": F.lead("lat").over(along), "to_lon": F.lead("lon").over(along)}).write.parquet(path))
    lines = spark.read.parquet(path)
    box = {"low_lat": F.min("lat"), "high_lat": F.max("lat"), "low_lon": F.min("lon"), "high_lon": F.max("lon")}
    whole = lines.groupBy("way_id").agg(
        F.every(F.col("lat").isNotNull()).alias("whole"), F.min_by("node_id", "pos").alias("first"), F.max_by("node_id", "pos").alias("last"),
        *[x.alias(name) for name, x in box.items()])
    outlines, _ = bounded(parts.join(whole, "way_id", "left"))
    key = ["element_type", "id"]
    gaps = (outlines.select(*key, F.explode(F.array("first", "last")).alias("end")).groupBy(*key, "end").agg(F.count(F.lit(1)).alias("n"))
            .where("n % 2 = 1").select(*key).distinct())
    areas = (outlines.groupBy(*key).agg(F.every(F.coalesce("whole", F.lit(False))).alias("whole"),
                                        *[(F.min if name.startswith("low") else F.max)(name).alias(name) for name in box])
             .where("whole").drop("whole").join(gaps, key, "left_anti"))
    return areas, lines.where("to_lat is not null").join(parts, "way_id").select(*key, "lat", "lon", "to_lat", "to_lon")


GRIDS = 30  # the finest one has cells of a few centimetres


def stations_per_area(spark: SparkSession, folder: str, extract: Extract | None = None,
                      stations: DataFrame | None = None) -> DataFrame:
    """Mapped areas around each station: station_id, element_type, id.

    An area lies in the grid whose cells are just larger than itself, so it touches four of them at most; stations
    look into their cell of every grid.  A station is inside when a line to the east crosses the outline an odd
    number of times, so holes are outside."""
    ex = extract if extract is not None else read_extract(spark, folder)
    stations = stations if stations is not None else read_stations(spark, stations_path(folder))
    areas, lines = outlined_areas(ex)
    cell = lambda degrees: F.floor(degrees * F.pow(F.lit(2.0), "grid") / 360)
    extent = F.greatest(F.col("high_lat") - F.col("low_lat"), F.col("high_lon") - F.col("low_lon"), F.lit(360.0 / 2 ** GRIDS))
    touched = areas.withColumn("grid", F.greatest(F.lit(0), F.floor(F.log2(360 / extent)).cast("int")))
    for name in ("lat", "lon"):
        touched = touched.withColumn(f"cell_{name}", F.explode(F.sequence(cell(F.col(f"low_{name}")), cell(F.col(f"high_{name}")))))
    points = (stations.select("station_id", F.col("lat").alias("y"), F.col("lon").alias("x"), F.explode(F.sequence(F.lit(0), F.lit(GRIDS))).alias("grid"))
              .withColumns({"cell_lat": cell(F.col("y")), "cell_lon": cell(F.col("x"))}))
    near = (join_checked(touched, points, ["grid", "cell_lat", "cell_lon"])
            .where("y between low_lat and high_lat and x between low_lon and high_lon").select("station_id", "x", "y", "element_type", "id"))
    crossing = F.expr("(lat > y) != (to_lat > y) and x < lon + (y - lat) * (to_lon - lon) / nullif(to_lat - lat, 0)")
    return (join_checked(lines, near, ["element_type", "id"]).groupBy("station_id", "element_type", "id")
            .agg(F.count_if(crossing).alias("crossings")).where("crossings % 2 = 1").drop("crossings"))
