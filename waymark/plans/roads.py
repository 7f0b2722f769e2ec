"""Geometry of the current extract: the road graph and the outlines of multipolygons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waymark.functions.geo import great_circle
from waymark.functions.tags import has_key, has_tag
from waymark.operators import current as C
from waymark.operators.graph import way_components
from waymark.operators.joins import bounded, join_checked
from waymark.operators.ways import way_nodes
from waymark.session import work_path
from waymark.sources.tables import Extract, read_extract

SPHERE_M = 6_371_000.0


def road_graph(spark: SparkSession, folder: str, extract: Extract | None = None, out: str | None = None) -> DataFrame:
    """Stretches of road between junctions: way_id, seg (from 0 along the road), from_node, to_node, length_m.

    Roads are ways with a ``highway`` tag; references without a positioned node are skipped.  A road is
    cut at its ends and wherever a node is passed more than once, by any road.  Writes ``stretches`` and
    ``junctions`` (node_id, lat, lon) below ``out`` and returns the stretches.

    Passes are counted per node before positions are joined, so the references meet one written row per
    node and a node of very many roads can be split."""
    ex = extract if extract is not None else read_extract(spark, folder)
    path = out or work_path(spark, "road_graph")
    refs_path = work_path(spark, "road_refs")
    way_nodes(C.current_where(ex.ways, "way_id", has_key("highway"), ["node_refs", "tags"])).write.parquet(refs_path)
    refs = spark.read.parquet(refs_path)

    passes = refs.where("node_id is not null").groupBy("node_id").agg((F.count(F.lit(1)) > 1).alias("shared"))
    nodes = join_checked(ex.nodes.select("node_id", "version", "ts", "lat", "lon"), passes, "node_id")
    nodes_path = work_path(spark, "road_nodes")
    (C.current_versions(nodes, "node_id", ["lat", "lon", "shared"]).where("lat is not null and lon is not null")
     .write.parquet(nodes_path))
    nodes = spark.read.parquet(nodes_path)
    nodes.where("shared").drop("shared").write.parquet(f"{path}/junctions")

    along = Window.partitionBy("way_id").orderBy("pos")
    points = (join_checked(refs, nodes, "node_id")
              .withColumn("next", F.lead(F.struct("node_id", "lat", "lon")).over(along))
              .withColumn("cut", F.col("shared") | (F.row_number().over(along) == 1))
              .withColumn("seg", F.sum(F.col("cut").cast("int")).over(along) - 1))
    length = great_circle(F.col("lat"), F.col("lon"), F.col("next.lat"), F.col("next.lon"), SPHERE_M)
    stretches = (points.where("next is not null").groupBy("way_id", "seg")
                 .agg(F.min_by("node_id", "pos").alias("from_node"), F.max_by("next.node_id", "pos").alias("to_node"),
                      F.sum(length).alias("length_m"))
                 .withColumn("seg", F.col("seg").cast("int")))
    stretches.write.parquet(f"{path}/stretches")
    return spark.read.parquet(f"{path}/stretches")


def multipolygon_check(spark: SparkSession, folder: str, extract: Extract | None = None) -> DataFrame:
    """Whether the outline of each multipolygon relation can be drawn: relation_id, n_ways, n_missing (ways
    absent or without nodes), n_open_ends (nodes where an odd number of way ends meet), closed.

    Every end of every way is one row; counting them per node and then per relation combines before
    each shuffle, so a relation with very many ways is no burden."""
    ex = extract if extract is not None else read_extract(spark, folder)
    relations = C.current_where(ex.relations, "relation_id", has_tag("type", "multipolygon"), ["members", "tags"])
    ways = F.transform(F.filter("members", lambda m: (m["type"] == "way") & m["ref"].isNotNull()), lambda m: m["ref"])
    path = work_path(spark, "outlines")
    relations.select("relation_id", F.explode_outer(F.array_distinct(ways)).alias("way_id")).write.parquet(path)
    parts = spark.read.parquet(path)

    ends = F.when(F.size("node_refs") > 0, F.array(F.element_at("node_refs", 1), F.element_at("node_refs", -1)))
    used = join_checked(ex.ways.select("way_id", "version", "ts", ends.alias("ends")),
                        parts.where("way_id is not null").select("way_id").distinct(), "way_id", "left_semi")
    placed = join_checked(parts, C.current_versions(used, "way_id", ["ends"]), "way_id", "left")
    per_node = (placed.select("relation_id", F.col("way_id").isNotNull().alias("is_way"), F.col("ends").isNull().alias("missing"),
                              F.explode_outer("ends").alias("node_id"))
                .groupBy("relation_id", "is_way", "missing", "node_id").agg(F.count(F.lit(1)).alias("n")))
    missing = F.sum(F.when(F.col("is_way") & F.col("missing"), F.col("n")).otherwise(0))
    found = F.sum(F.when(~F.col("missing"), F.col("n")).otherwise(0)) / 2  # two ends each
    counted = per_node.groupBy("relation_id").agg(
        (missing + found).cast("bigint").alias("n_ways"), missing.cast("bigint").alias("n_missing"),
        F.count_if(~F.col("missing") & (F.col("n") % 2 == 1)).cast("bigint").alias("n_open_ends"))
    return counted.withColumn("closed", (F.col("n_ways") > 0) & (F.col("n_missing") == 0) & (F.col("n_open_ends") == 0))


CURRENT_SQL = """
WITH ways AS (SELECT * FROM osm_ways QUALIFY row_number() OVER (
         PARTITION BY way_id ORDER BY version DESC NULLS LAST, ts DESC NULLS LAST) = 1),
     nodes AS (SELECT * FROM osm_nodes QUALIFY row_number() OVER (
         PARTITION BY node_id ORDER BY version DESC NULLS LAST, ts DESC NULLS LAST) = 1),
     relations AS (SELECT * FROM osm_relations QUALIFY row_number() OVER (
         PARTITION BY relation_id ORDER BY version DESC NULLS LAST, ts DESC NULLS LAST) = 1)"""

ROAD_GRAPH_SQL = CURRENT_SQL + """,
     refs AS (SELECT way_id, unnest(node_refs) AS node_id, generate_subscripts(node_refs, 1) AS pos FROM ways
              WHERE len(list_filter(tags, lambda t: t.k = 'highway')) > 0),
     points AS (SELECT way_id, pos, node_id, lat, lon, count(*) OVER (PARTITION BY node_id) AS passes
                FROM refs JOIN nodes USING (node_id) WHERE lat IS NOT NULL AND lon IS NOT NULL),
     cuts AS (SELECT way_id, pos, node_id FROM points WHERE passes > 1
              UNION SELECT way_id, min(pos), arg_min(node_id, pos) FROM points GROUP BY way_id
              UNION SELECT way_id, max(pos), arg_max(node_id, pos) FROM points GROUP BY way_id),
     stretches AS (SELECT way_id, pos, node_id AS from_node, lead(pos) OVER w AS upto, lead(node_id) OVER w AS to_node,
                          row_number() OVER w - 1 AS seg FROM cuts WINDOW w AS (PARTITION BY way_id ORDER BY pos)),
     steps AS (SELECT way_id, pos, 12742000 * asin(sqrt(sin(radians(lead(lat) OVER w - lat) / 2) ^ 2
                 + cos(radians(lat)) * cos(radians(lead(lat) OVER w)) * sin(radians(lead(lon) OVER w - lon) / 2) ^ 2)) AS metres
               FROM points WINDOW w AS (PARTITION BY way_id ORDER BY pos))
SELECT s.way_id, s.seg::INT AS seg, s.from_node, s.to_node, sum(metres) AS length_m
FROM stretches s JOIN steps t ON s.way_id = t.way_id AND t.pos >= s.pos AND t.pos < s.upto
GROUP BY ALL
"""

MULTIPOLYGON_CHECK_SQL = CURRENT_SQL + """,
     outlines AS (SELECT relation_id, members FROM relations
                  WHERE len(list_filter(tags, lambda t: t.k = 'type' AND t.v = 'multipolygon')) > 0),
     parts AS (SELECT DISTINCT relation_id, m.ref AS way_id FROM (SELECT relation_id, unnest(members) AS m FROM outlines)
               WHERE m.type = 'way' AND m.ref IS NOT NULL),
     placed AS (SELECT relation_id, way_id, CASE WHEN len(node_refs) > 0 THEN node_refs END AS refs
                FROM parts LEFT JOIN ways USING (way_id)),
     ends AS (SELECT relation_id, refs[1] AS node_id FROM placed WHERE refs IS NOT NULL
              UNION ALL SELECT relation_id, refs[len(refs)] FROM placed WHERE refs IS NOT NULL),
     loose AS (SELECT relation_id, node_id FROM ends GROUP BY ALL HAVING count(*) % 2 = 1),
     counted AS (SELECT relation_id,
                    (SELECT count(*) FROM placed p WHERE p.relation_id = o.relation_id) AS n_ways,
                    (SELECT count(*) FROM placed p WHERE p.relation_id = o.relation_id AND refs IS NULL) AS n_missing,
                    (SELECT count(*) FROM loose l WHERE l.relation_id = o.relation_id) AS n_open_ends
                 FROM outlines o)
SELECT *, n_ways > 0 AND n_missing = 0 AND n_open_ends = 0 AS closed FROM counted
"""


def update_components(before: DataFrame, roads: DataFrame, edited: DataFrame) -> DataFrame:
    """Bring components (way_id, component_id) up to date with the roads as they are now.

    ``edited`` holds the distinct way_id of every way that was added, changed or removed since.  Only components that
    hold an edited way, or that one now touches, are worked out anew.  Applying the same edits again changes nothing."""
    edited, _ = bounded(edited)
    links, _ = bounded(way_nodes(roads).where("node_id is not null").select("way_id", "node_id"))
    nodes = join_checked(links, edited, "way_id", "left_semi").select("node_id").distinct()
    touching = join_checked(links, nodes, "node_id", "left_semi").select("way_id").unionByName(edited).distinct()
    touched = join_checked(before, touching, "way_id", "left_semi").select("component_id").distinct()
    loose, _ = bounded(join_checked(before, touched, "component_id", "left_semi").select("way_id").unionByName(edited).distinct())
    anew = way_components(join_checked(roads, loose, "way_id", "left_semi"))
    return join_checked(before, loose, "way_id", "left_anti").select("way_id", "component_id").unionByName(anew)


def updated_road_components(spark: SparkSession, folder: str, extract: Extract | None = None,
                            since: str = "2026-01-01T00:00:00Z", out: str | None = None) -> DataFrame:
    """Connected parts of the road network before and after the edits made from ``since`` on: way_id, old_component,
    new_component (null where the way is no road).

    Below ``out`` the job writes ``before`` and, from it and the edits, ``after`` (way_id, component_id).  Versions
    without a timestamp count as old."""
    ex = extract if extract is not None else read_extract(spark, folder)
    path = out or work_path(spark, "components")
    late = F.coalesce(F.col("ts") >= F.lit(since).cast("timestamp"), F.lit(False))
    roads = lambda ways: C.current_where(ways, "way_id", has_key("highway"), ["node_refs", "tags"])
    way_components(bounded(roads(ex.ways.where(~late)))[0]).write.parquet(f"{path}/before")
    before = spark.read.parquet(f"{path}/before")
    now, _ = bounded(roads(ex.ways))
    update_components(before, now, ex.ways.where(late).select("way_id").distinct()).write.parquet(f"{path}/after")
    return (before.withColumnRenamed("component_id", "old_component")
            .join(spark.read.parquet(f"{path}/after").withColumnRenamed("component_id", "new_component"), "way_id", "full"))
