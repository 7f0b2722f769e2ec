"""What edits changed, from all exported versions of the elements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waymark import schema as S
from waymark.functions.tags import has_key, key_count
from waymark.operators.current import KINDS
from waymark.operators.joins import bounded, join_checked
from waymark.session import work_path
from waymark.sources.tables import Extract, read_extract, read_trips, trips_path


def tag_edit_history(spark: SparkSession, folder: str, extract: Extract | None = None) -> DataFrame:
    """Tags that differ from the next lower exported version: element_type, id, version and uid of the newer
    one, k, change (``added``, ``removed``, ``changed``), old_values, new_values.

    A null version is the lowest, a null key is a key like others, and a repeated key has several values.
    Copies collapse before the versions of an element are put in order."""
    ex = extract if extract is not None else read_extract(spark, folder)
    rows = None
    for kind in KINDS:
        part = ex.table(kind).select(F.lit(kind).alias("element_type"), F.col(S.KIND_ID[kind]).alias("id"), "version", "uid",
                                     F.coalesce("tags", F.array().cast(S.TAGS)).alias("tags"))
        rows = part if rows is None else rows.unionByName(part)
    by_version = Window.partitionBy("element_type", "id").orderBy(F.col("version").asc_nulls_first())
    edits = (rows.dropDuplicates(["element_type", "id", "version"]).withColumn("old", F.lag("tags").over(by_version))
             .where(F.col("old").isNotNull() & (F.col("old") != F.col("tags"))))

    keys = F.array_distinct(F.transform(F.concat("old", "tags"), lambda t: t["k"]))
    per_key = edits.select("element_type", "id", "version", "uid", "old", "tags", F.explode(keys).alias("k"))

    def values(tags: str):
        return F.transform(F.filter(tags, lambda t: t["k"].eqNullSafe(F.col("k"))), lambda t: t["v"])

    return (per_key.withColumns({"old_values": values("old"), "new_values": values("tags")})
            .where(F.col("old_values") != F.col("new_values"))
            .select("element_type", "id", "version", "uid", "k",
                    F.when(F.size("old_values") == 0, "added").when(F.size("new_values") == 0, "removed")
                    .otherwise("changed").alias("change"), "old_values", "new_values"))


TAG_EDIT_HISTORY_SQL = """
WITH versions AS (
         SELECT DISTINCT ON (element_type, id, version) * FROM (
             SELECT 'node' AS element_type, node_id AS id, version, uid, coalesce(tags, []) AS tags FROM osm_nodes
             UNION ALL SELECT 'way', way_id, version, uid, coalesce(tags, []) FROM osm_ways
             UNION ALL SELECT 'relation', relation_id, version, uid, coalesce(tags, []) FROM osm_relations)),
     pairs AS (SELECT *, lag(tags) OVER (PARTITION BY element_type, id ORDER BY version NULLS FIRST) AS old FROM versions),
     entries AS (
         SELECT element_type, id, version, uid, t.k, t.v, i, 'old' AS side
         FROM (SELECT *, unnest(old) AS t, generate_subscripts(old, 1) AS i FROM pairs WHERE old IS NOT NULL)
         UNION ALL
         SELECT element_type, id, version, uid, t.k, t.v, i, 'new'
         FROM (SELECT *, unnest(tags) AS t, generate_subscripts(tags, 1) AS i FROM pairs WHERE old IS NOT NULL)),
     sides AS (SELECT element_type, id, version, uid, k,
                   coalesce(list(v ORDER BY i) FILTER (side = 'old'), []) AS old_values,
                   coalesce(list(v ORDER BY i) FILTER (side = 'new'), []) AS new_values
               FROM entries GROUP BY ALL)
SELECT element_type, id, version, uid, k,
       CASE WHEN len(old_values) = 0 THEN 'added' WHEN len(new_values) = 0 THEN 'removed' ELSE 'changed' END AS change,
       old_values, new_values
FROM sides WHERE old_values IS DISTINCT FROM new_values
"""


def value_times(extract: Extract, values: DataFrame) -> DataFrame:
    """When some element of the map carried each of the given tag values: v, ``since`` and ``until`` (null while it
    still does), in intervals that neither touch nor overlap.

    ``values`` has one column ``v`` of distinct values.  From its timestamp on, a version holds unless a higher one came
    before it; versions without a timestamp never count.  Only elements that ever carried one of the values are
    followed through their versions."""
    spark = extract.nodes.sparkSession
    rows = None
    for kind, id_column in S.KIND_ID.items():
        part = extract.table(kind).where("ts is not null").select(
            F.lit(kind).alias("element_type"), F.col(id_column).alias("id"), "version", "ts",
            F.array_distinct(F.coalesce(F.col("tags.v"), F.array())).alias("vs"))
        rows = part if rows is None else rows.unionByName(part)
    element = ["element_type", "id"]
    values, few = bounded(values)
    values = F.broadcast(values) if few else values
    ever = rows.select(*element, F.explode("vs").alias("v")).join(values, "v", "left_semi").select(*element).distinct()
    # copies and versions of the same moment are one row before the window
    newest = F.max(F.struct(F.col("version").isNotNull().alias("known"), "version", "ts", "vs"))
    moments = join_checked(rows, ever, element).groupBy(*element, "ts").agg(newest.alias("newest"))
    so_far = Window.partitionBy(*element).orderBy("ts")
    states = (moments.withColumns({"vs": F.max("newest").over(so_far)["vs"], "until": F.lead("ts").over(so_far)})
              .select(F.explode("vs").alias("v"), F.col("ts").alias("since"), "until").join(values, "v", "left_semi"))
    steps = (states.select("v", F.explode(F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("step")),
                                                  F.struct(F.col("until").alias("at"), F.lit(-1).alias("step")))).alias("s"))
             .where("s.at is not null").groupBy("v", "s.at").agg(F.sum("s.step").alias("step")))
    path = work_path(spark, "carriers")
    in_time = Window.partitionBy("v").orderBy("at")
    steps.withColumn("carriers", F.sum("step").over(in_time)).where("step != 0").write.parquet(path)
    carried = spark.read.parquet(path).withColumn("before", F.coalesce(F.lag("carriers").over(in_time), F.lit(0)))
    turns = carried.where("(carriers = 0) != (before = 0)").withColumn("until", F.lead("at").over(in_time))
    return turns.where("carriers > 0").select("v", F.col("at").alias("since"), "until")


def station_names_at_trip_time(spark: SparkSession, folder: str, extract: Extract | None = None,
                               trips: DataFrame | None = None) -> DataFrame:
    """Whether the map knew each trip's start station by name when it began: started_at, start_station_id,
    start_station_name, known.

    A name is known while some element has a tag with exactly this value.  A version counts from its own timestamp
    on, that moment included.  Trips without a name or a start are not known.  Every trip row has a row."""
    ex = extract if extract is not None else read_extract(spark, folder)
    trips = trips if trips is not None else read_trips(spark, trips_path(folder))
    names = trips.where("start_station_name is not null").select(F.col("start_station_name").alias("v")).distinct()
    during = ((F.col("start_station_name") == F.col("v")) & (F.col("started_at") >= F.col("since"))
              & (F.col("until").isNull() | (F.col("started_at") < F.col("until"))))
    # intervals of one name never overlap, so a trip meets one at most
    return join_checked(trips.select("started_at", "start_station_id", "start_station_name"), value_times(ex, names), during, "left").select(
        "started_at", "start_station_id", "start_station_name", F.col("v").isNotNull().alias("known"))


def map_growth(spark: SparkSession, folder: str, extract: Extract | None = None) -> DataFrame:
    """What the map held at the end of each UTC month, from all exported versions: month (its first day), n_buildings,
    n_addresses (``building`` and ``addr:street`` tags of all elements) and n_roads (ways with a ``highway`` tag).

    Months run from the first edit to the last.  Of the versions up to a moment, the highest counts; versions without a
    timestamp never do.  Only elements that ever carried one of the tags are followed, with one row for each month in
    which they were edited, and what an edit changed is added up per month."""
    ex = extract if extract is not None else read_extract(spark, folder)
    month = F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86_400).cast("int")), "month")
    counted = ["n_buildings", "n_addresses", "n_roads"]
    rows = None
    for kind, id_column in S.KIND_ID.items():
        is_road = has_key("highway").cast("int") if kind == "way" else F.lit(0)
        part = ex.table(kind).where("ts is not null").select(
            F.lit(kind).alias("element_type"), F.col(id_column).alias("id"), month.alias("month"), "version", "ts",
            key_count("building").alias("n_buildings"), key_count("addr:street").alias("n_addresses"), is_road.alias("n_roads"))
        rows = part if rows is None else rows.unionByName(part)
    element = ["element_type", "id"]
    ever = rows.where("n_buildings + n_addresses + n_roads > 0").select(*element).distinct()
    newest = F.max(F.struct(F.col("version").isNotNull().alias("known"), "version", "ts", *counted))
    edited = join_checked(rows, ever, element).groupBy(*element, "month").agg(newest.alias("state"))
    so_far = Window.partitionBy(*element).orderBy("month")
    states = edited.withColumn("state", F.max("state").over(so_far)).withColumn("before", F.lag("state").over(so_far))
    changes = states.groupBy("month").agg(*[
        F.sum(F.col(f"state.{c}") - F.coalesce(F.col(f"before.{c}"), F.lit(0))).alias(c) for c in counted])
    months = rows.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    in_time = Window.orderBy("month")  # one row per month
    return months.join(changes, "month", "left").select(
        "month", *[F.coalesce(F.sum(c).over(in_time), F.lit(0)).cast("bigint").alias(c) for c in counted])


MAP_GROWTH_SQL = """
WITH versions AS (
         SELECT 'node' AS element_type, node_id AS id, version, ts, tags FROM osm_nodes
         UNION ALL SELECT 'way', way_id, version, ts, tags FROM osm_ways
         UNION ALL SELECT 'relation', relation_id, version, ts, tags FROM osm_relations),
     months AS (SELECT unnest(generate_series(date_trunc('month', min(ts)), date_trunc('month', max(ts)), INTERVAL 1 MONTH)) AS month
                FROM versions),
     tagged AS (SELECT element_type, id, version, ts,
                       len(list_filter(coalesce(tags, []), lambda t: t.k = 'building')) AS b,
                       len(list_filter(coalesce(tags, []), lambda t: t.k = 'addr:street')) AS a,
                       element_type = 'way' AND len(list_filter(coalesce(tags, []), lambda t: t.k = 'highway')) > 0 AS r
                FROM versions WHERE ts IS NOT NULL),
     states AS (SELECT month, element_type, id, arg_max((b, a, r), (version IS NOT NULL, coalesce(version, 0), ts)) AS s
                FROM months JOIN tagged ON ts < month + INTERVAL 1 MONTH GROUP BY ALL)
SELECT month::DATE AS month, sum(s[1])::BIGINT AS n_buildings, sum(s[2])::BIGINT AS n_addresses, count_if(s[3])::BIGINT AS n_roads
FROM states GROUP BY month
"""
