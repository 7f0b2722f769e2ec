"""Analyses of one map extract.

Every analysis is a function ``(spark, folder, ...)`` that reads the element tables
of ``folder`` (``osm_nodes``, ``osm_ways``, ``osm_relations``) and returns a lazy
DataFrame.  Pass ``extract=`` to reuse tables that are already loaded (the report job
does this).  All of them work on the *current* extract, the newest version of each
element, except the two "most updated" analyses, which look at every exported row.

Tag keys and values compare exactly.  Where an analysis needs only elements with a
rare tag (humps, gates), those elements are found first and only their versions are
merged, so the big tables are scanned but not shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waymark import schema as S
from waymark.functions.geo import great_circle
from waymark.functions.tags import has_key, has_tag, has_tag_in, key_count, tag_count, tag_value
from waymark.functions.ways import node_count
from waymark.operators import current as C
from waymark.operators import tags as TG
from waymark.operators.joins import MAX_BROADCAST_ROWS, bounded, join_checked
from waymark.operators.ranking import rank_all, top_k
from waymark.operators.ways import count_refs, way_nodes
from waymark.session import work_path
from waymark.sources.tables import Extract, read_extract

# Layouts of the written flat tags and way-node tables
FLAT_TAGS = T.StructType([T.StructField("id", T.LongType()), T.StructField("pos", T.IntegerType()),
                          T.StructField("k", T.StringType()), T.StructField("v", T.StringType()),
                          T.StructField("element_type", T.StringType())])
WAY_NODES = T.StructType([T.StructField("way_id", T.LongType()), T.StructField("pos", T.IntegerType()),
                          T.StructField("node_id", T.LongType())])

# Highway types the lift-gate analyses report on
LIFT_GATE_HIGHWAY_TYPES = ("path", "service", "road", "unclassified")


def _ex(spark: SparkSession, folder: str, extract: Extract | None) -> Extract:
    return extract if extract is not None else read_extract(spark, folder)


# ---------------------------------------------------------------- building blocks

def tagged_nodes(extract: Extract, key: str, value: str) -> DataFrame:
    """``node_id`` of current nodes with a tag entry equal to (key, value)."""
    return C.current_where(extract.nodes, "node_id", has_tag(key, value), ["tags"]).select("node_id")


def current_way_links(extract: Extract, node_ids: DataFrame, way_filter=None, keep=()) -> DataFrame:
    """Links (way_id, pos, node_id, *keep) of current ways whose node is in ``node_ids``.

    ``way_filter`` is a predicate over the current way's ``tags``; ``keep`` are Column
    expressions over the current way carried onto each link.  When the node set is
    small it is broadcast, the ways that ever referenced one of its nodes are found
    map-side, and only those ways are merged to their current version.  Otherwise the
    whole ways table is merged and joined on node_id (AQE splits a skewed node key)."""
    ids, few = bounded(node_ids.distinct())
    if few and not C.is_merged(extract.ways, "way_id"):
        touched = (way_nodes(extract.ways.select("way_id", "node_refs"))
                   .join(F.broadcast(ids), "node_id", "left_semi").select("way_id").distinct())
        touched, few_ways = bounded(touched)
        ways = (extract.ways.join(F.broadcast(touched), "way_id", "left_semi")
                if few_ways else extract.ways)
    else:
        ways = extract.ways
    current = C.current_versions(ways, "way_id", ["node_refs", "tags"])
    if way_filter is not None:
        current = current.where(way_filter)
    kept = list(keep)
    links = current.select("way_id", *kept, F.posexplode("node_refs").alias("pos", "node_id"))
    links = links.select("way_id", F.col("pos").cast("int").alias("pos"), "node_id",
                         *[c for c in links.columns if c not in ("way_id", "pos", "node_id")])
    return links.join(F.broadcast(ids) if few else ids, "node_id", "left_semi")


def _highway_ways(extract: Extract, columns: Sequence[str]) -> DataFrame:
    return C.current_where(extract.ways, "way_id", has_key("highway"), list(dict.fromkeys([*columns, "tags"])))


# ---------------------------------------------------------------- tag tallies

def building_count(spark: SparkSession, folder: str, extract: Extract | None = None,
                   out: str | None = None) -> DataFrame:
    """Number of ``building`` tag entries (any value, any element kind): n_buildings.  The number is
    also written as a line of text below ``out``."""
    from waymark.sinks import format_lines, write_lines

    ex = _ex(spark, folder, extract)
    counted = C.current_tagged(ex, has_key("building")).select(key_count("building").alias("n"))
    total, _ = bounded(counted.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_buildings")))
    write_lines(format_lines(total, F.col("n_buildings")), out or work_path(spark, "building_count_txt"))
    return total


def street_address_counts(spark: SparkSession, folder: str, extract: Extract | None = None,
                          kinds: Sequence[str] = C.KINDS) -> DataFrame:
    """Number of ``addr:street`` entries per street value: street, n_tags."""
    ex = _ex(spark, folder, extract)
    return TG.value_counts(TG.key_entries(ex, "addr:street", kinds), "street", "n_tags")


def street_address_counts_nodes(spark: SparkSession, folder: str, extract: Extract | None = None) -> DataFrame:
    """``street_address_counts`` over current nodes only."""
    return street_address_counts(spark, folder, extract, kinds=("node",))


def tag_value_counts(spark: SparkSession, folder: str, key: str = "highway",
                     extract: Extract | None = None) -> DataFrame:
    """Number of entries per value for one key: value, n_tags."""
    ex = _ex(spark, folder, extract)
    return TG.value_counts(TG.key_entries(ex, key), "value", "n_tags")


def flatten_osm_tags(spark: SparkSession, folder: str, extract: Extract | None = None,
                     out: str | None = None) -> DataFrame:
    """Write the flat tags table (element_type, id, pos, k, v) and return it."""
    ex = _ex(spark, folder, extract)
    path = out or work_path(spark, "tags")
    TG.flatten_tags(ex).write.partitionBy("element_type").parquet(path)
    return spark.read.schema(FLAT_TAGS).parquet(path).select("element_type", "id", "pos", "k", "v")


def tag_key_stats(spark: SparkSession, folder: str, extract: Extract | None = None) -> DataFrame:
    """Per key: n_tags, n_elements, n_values."""
    return TG.tag_key_stats(TG.flatten_tags(_ex(spark, folder, extract)))


def repeated_tag_keys(spark: SparkSession, folder: str, extract: Extract | None = None) -> DataFrame:
    """Current elements carrying a key in two or more entries: element_type, id, k, n_entries."""
    ex = _ex(spark, folder, extract)
    return TG.repeated_keys(TG.flatten_tags(ex)).select(
        "element_type", "id", "k", F.col("n_entries").cast("bigint"))


def approx_distinct_tag_values(spark: SparkSession, folder: str, extract: Extract | None = None) -> DataFrame:
    """Estimated distinct values per key: k, n_values_est (about 1% relative error)."""
    return TG.approx_distinct_values(TG.flatten_tags(_ex(spark, folder, extract)))


# ---------------------------------------------------------------- versions

def most_updated_node(spark: SparkSession, folder: str, extract: Extract | None = None) -> DataFrame:
    """The node row with the highest version (lowest id on ties): element_type, id, version."""
    ex = _ex(spark, folder, extract)
    rows = ex.nodes.select(F.lit("node").alias("element_type"), F.col("node_id").alias("id"), "version")
    return top_k(rows, "version", 1, ["id"])


def most_updated_object(spark: SparkSession, folder: str, extract: Extract | None = None) -> DataFrame:
    """The element of any kind with the highest version; ties by kind, then id."""
    ex = _ex(spark, folder, extract)
    parts = [ex.table(k).select(F.lit(k).alias("element_type"), F.col(c).alias("id"), "version")
             for k, c in (("node", "node_id"), ("way", "way_id"), ("relation", "relation_id"))]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return top_k(rows, "version", 1, ["element_type", "id"])


def current_osm_elements(spark: SparkSession, folder: str, extract: Extract | None = None,
                         out: str | None = None) -> DataFrame:
    """Merge all exported versions into the current extract and write it, one table per
    kind (``element_type=`` partitions).  Rerunning writes the same tables."""
    ex = _ex(spark, folder, extract)
    path = out or work_path(spark, "current")
    C.current_elements(ex).write.partitionBy("element_type").parquet(path)
    return spark.read.schema(S.ELEMENTS).parquet(path).select(*[f.name for f in S.ELEMENTS.fields])


def merge_current(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert element rows (the ``current_osm_elements`` layout) into a current table:
    for every (element_type, id), the newest of the existing and the new rows wins."""
    both = existing.unionByName(updates).withColumn(
        "_key", F.struct("element_type", "id"))
    cols = [c for c in existing.columns if c not in ("element_type", "id")]
    merged = C.current_versions(both.drop("element_type", "id"), "_key", cols)
    return merged.select(F.col("_key.element_type").alias("element_type"), F.col("_key.id").alias("id"), *cols)


def element_versions(spark: SparkSession, folder: str, extract: Extract | None = None) -> DataFrame:
    """node_id and version of each current node."""
    ex = _ex(spark, folder, extract)
    return C.current_versions(ex.nodes.select("node_id", "version", "ts"), "node_id", ["version"])


def element_counts(spark: SparkSession, folder: str, extract: Extract | None = None) -> DataFrame:
    """Per kind: exported rows, distinct ids and tagged current elements.

    One pass per table: rows are counted per id while the versions are merged, then
    summed, so the table is read and shuffled once."""
    ex = _ex(spark, folder, extract)
    parts = []
    for kind in C.KINDS:
        id_col = {"node": "node_id", "way": "way_id", "relation": "relation_id"}[kind]
        packed = F.struct(*C.version_order(), F.col("tags"))
        per_id = ex.table(kind).groupBy(id_col).agg(
            F.count(F.lit(1)).alias("n"), F.max(packed).getField("tags").alias("tags"))
        parts.append(per_id.agg(
            F.sum("n").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).cast("bigint").alias("n_elements"),
            F.count(F.when(tag_count("tags") > 0, 1)).cast("bigint").alias("n_tagged"),
        ).select(F.lit(kind).alias("element_type"),
                 F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "n_elements", "n_tagged"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def elements_per_editor(spark: SparkSession, folder: str, extract: Extract | None = None) -> DataFrame:
    """Per uid: current nodes, ways and relations whose newest version it made."""
    ex = _ex(spark, folder, extract)
    parts = []
    for kind, id_col in (("node", "node_id"), ("way", "way_id"), ("relation", "relation_id")):
        cur = C.current_versions(ex.table(kind).select(id_col, "version", "ts", "uid"), id_col, ["uid"])
        parts.append(cur.select("uid", F.lit(kind).alias("kind")))
    allk = parts[0].unionByName(parts[1]).unionByName(parts[2]).where(F.col("uid").isNotNull())
    return allk.groupBy("uid").agg(
        F.count(F.when(F.col("kind") == "node", 1)).cast("bigint").alias("n_nodes"),
        F.count(F.when(F.col("kind") == "way", 1)).cast("bigint").alias("n_ways"),
        F.count(F.when(F.col("kind") == "relation", 1)).cast("bigint").alias("n_relations"))



def relation_member_kinds(spark: SparkSession, folder: str, extract: Extract | None = None,
                          max_refs: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Per relation type (value of the first ``type`` tag, null when absent): current
    relations, their node, way and relation member entries, and the entries whose
    element is not in the extract (unknown member types and null refs included).

    Member counts come from the member arrays themselves and combine map-side per
    type.  Only the missing count needs the element tables: the distinct member
    references are size-checked, and when few they are broadcast into a semi-join
    against each table, so even a very large node table is probed where it lies and
    never shuffled.  Otherwise the references are joined with a shuffle."""
    ex = _ex(spark, folder, extract)
    rels = C.current_relations(ex, ["members", "tags"]).select(
        tag_value("type").alias("relation_type"), "members")

    def of_kind(kind: str):
        return F.coalesce(F.size(F.filter("members", lambda m: m["type"] == F.lit(kind))), F.lit(0))

    totals = rels.groupBy("relation_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_relations"),
        *[F.sum(of_kind(k)).cast("bigint").alias(f"n_{k}_members") for k in C.KINDS])
    refs = rels.select("relation_type", F.explode("members").alias("m")).select(
        "relation_type", F.col("m.type").alias("element_type"), F.col("m.ref").alias("id"))
    wanted, few = bounded(refs.select("element_type", "id").distinct(), max_refs)
    present = None
    for kind in C.KINDS:
        want = wanted.where(F.col("element_type") == F.lit(kind)).select("id")
        ids = ex.table(kind).select(F.col(S.KIND_ID[kind]).alias("id"))
        hit = ids.join(F.broadcast(want) if few else want, "id", "left_semi").select(
            F.lit(kind).alias("element_type"), "id")
        present = hit if present is None else present.unionByName(hit)
    missing = (refs.join(present, ["element_type", "id"], "left_anti")
               .groupBy("relation_type").agg(F.count(F.lit(1)).alias("_missing")))
    joined = totals.join(missing, totals["relation_type"].eqNullSafe(missing["relation_type"]), "left")
    return joined.select(totals["relation_type"], "n_relations", "n_node_members", "n_way_members",
                         "n_relation_members",
                         F.coalesce("_missing", F.lit(0)).cast("bigint").alias("n_missing_members"))


def stale_elements(spark: SparkSession, folder: str, before: str = "2015-01-01",
                   extract: Extract | None = None) -> DataFrame:
    """Per kind and editor (uid; a null uid is its own row): current elements whose
    newest version was saved before ``before`` (read in the session time zone), and
    the latest of those edit times.  Elements without a time are left out: their age
    is unknown."""
    ex = _ex(spark, folder, extract)
    cutoff = F.to_timestamp(F.lit(before))
    parts = []
    for kind in C.KINDS:
        id_col = S.KIND_ID[kind]
        cur = C.current_versions(ex.table(kind).select(id_col, "version", "ts", "uid"), id_col, ["ts", "uid"])
        parts.append(cur.where(F.col("ts") < cutoff).select(F.lit(kind).alias("element_type"), "uid", "ts"))
    stale = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return stale.groupBy("element_type", "uid").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_elements"), F.max("ts").alias("newest_edit"))



def edits_per_year(spark: SparkSession, folder: str, extract: Extract | None = None) -> DataFrame:
    """Per kind and year (in the session time zone) of each current element's newest
    version: the number of current elements; elements without a time form a null
    year.  Shows how fresh the extract is.  One merge per kind, then a small
    map-side combined count."""
    ex = _ex(spark, folder, extract)
    parts = []
    for kind in C.KINDS:
        id_col = S.KIND_ID[kind]
        cur = C.current_versions(ex.table(kind).select(id_col, "version", "ts"), id_col, ["ts"])
        parts.append(cur.select(F.lit(kind).alias("element_type"), F.year("ts").alias("year")))
    allk = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return allk.groupBy("element_type", "year").agg(F.count(F.lit(1)).cast("bigint").alias("n_elements"))

# ---------------------------------------------------------------- ways and nodes

def build_way_nodes(spark: SparkSession, folder: str, extract: Extract | None = None,
                    out: str | None = None) -> DataFrame:
    """Write the way-node link table (way_id, pos, node_id) of current ways and return it."""
    ex = _ex(spark, folder, extract)
    path = out or work_path(spark, "way_nodes")
    way_nodes(C.current_ways(ex, ["node_refs"])).write.parquet(path)
    return spark.read.schema(WAY_NODES).parquet(path)


def way_node_counts(spark: SparkSession, folder: str, extract: Extract | None = None) -> DataFrame:
    """Number of node references of every current way: way_id, n_nodes."""
    ex = _ex(spark, folder, extract)
    return C.current_ways(ex, ["node_refs"]).select("way_id", node_count().alias("n_nodes"))


def _resolved_links(extract: Extract, how: str) -> DataFrame:
    """Links joined with the node ids, which are written first: beside a plain scan, a node of very many ways is split."""
    links = way_nodes(C.current_ways(extract, ["node_refs"]))
    node_ids = extract.nodes.select("node_id").distinct()
    return join_checked(links, node_ids, "node_id", how).select("way_id", "pos", "node_id")


def way_node_links(spark: SparkSession, folder: str, extract: Extract | None = None) -> DataFrame:
    """References of current ways that resolve to a node of the extract."""
    return _resolved_links(_ex(spark, folder, extract), "left_semi")


def dangling_node_refs(spark: SparkSession, folder: str, extract: Extract | None = None) -> DataFrame:
    """References of current ways to node ids absent from the extract."""
    return _resolved_links(_ex(spark, folder, extract), "left_anti")


def ways_with_tag_key(spark: SparkSession, folder: str, key: str = "highway",
                      extract: Extract | None = None) -> DataFrame:
    """way_id of current ways with a tag entry with this key."""
    ex = _ex(spark, folder, extract)
    return C.current_where(ex.ways, "way_id", has_key(key), ["tags"]).select("way_id")


def nodes_with_tag(spark: SparkSession, folder: str, key: str = "traffic_calming", value: str = "hump",
                   extract: Extract | None = None) -> DataFrame:
    """node_id of current nodes with a tag entry equal to (key, value)."""
    return tagged_nodes(_ex(spark, folder, extract), key, value)


def ways_with_tag_in(spark: SparkSession, folder: str, key: str = "highway",
                     values: Sequence[str] = LIFT_GATE_HIGHWAY_TYPES, extract: Extract | None = None) -> DataFrame:
    """way_id of current ways with a tag entry of this key and one of these values."""
    ex = _ex(spark, folder, extract)
    return C.current_where(ex.ways, "way_id", has_tag_in(key, values), ["tags"]).select("way_id")


def highway_of_ways(spark: SparkSession, folder: str, extract: Extract | None = None) -> DataFrame:
    """The first ``highway`` value of each current way that has one: way_id, highway."""
    ex = _ex(spark, folder, extract)
    return _highway_ways(ex, []).select("way_id", tag_value("highway").alias("highway"))


def addressed_buildings(spark: SparkSession, folder: str, extract: Extract | None = None) -> DataFrame:
    """Current building ways that also carry ``addr:street``: way_id, building, street."""
    ex = _ex(spark, folder, extract)
    both = has_key("building") & has_key("addr:street")
    return C.current_where(ex.ways, "way_id", both, ["tags"]).select(
        "way_id", tag_value("building").alias("building"), tag_value("addr:street").alias("street"))


def top_highways_by_nodes(spark: SparkSession, folder: str, n: int = 20,
                          extract: Extract | None = None) -> DataFrame:
    """The ``n`` highway ways with the most node references: way_id, n_nodes."""
    ex = _ex(spark, folder, extract)
    counted = _highway_ways(ex, ["node_refs"]).select("way_id", node_count().alias("n_nodes"))
    return top_k(counted, "n_nodes", n, ["way_id"])


def rank_highways_by_nodes(spark: SparkSession, folder: str, extract: Extract | None = None) -> DataFrame:
    """All highway ways ranked by node references (desc), then way_id: way_id, n_nodes, rank."""
    ex = _ex(spark, folder, extract)
    counted = _highway_ways(ex, ["node_refs"]).select("way_id", node_count().alias("n_nodes"))
    return rank_all(counted, "n_nodes", ["way_id"]).select("way_id", "n_nodes", "rank")


def node_refs_per_highway_type(spark: SparkSession, folder: str, extract: Extract | None = None) -> DataFrame:
    """Per highway type: n_ways and the sum of their node references."""
    ex = _ex(spark, folder, extract)
    ways = _highway_ways(ex, ["node_refs"]).select(
        tag_value("highway").alias("highway_type"), node_count().alias("n"))
    return ways.groupBy("highway_type").agg(F.count(F.lit(1)).cast("bigint").alias("n_ways"),
                                            F.sum("n").cast("bigint").alias("n_node_refs"))


def avg_building_nodes(spark: SparkSession, folder: str, extract: Extract | None = None) -> DataFrame:
    """Mean node references per building way: avg_nodes (double), avg_nodes_floor."""
    ex = _ex(spark, folder, extract)
    ways = C.current_where(ex.ways, "way_id", has_key("building"), ["node_refs", "tags"])
    mean = ways.agg(F.avg(node_count()).alias("avg_nodes"))
    return mean.select(F.col("avg_nodes").cast("double"), F.floor("avg_nodes").cast("bigint").alias("avg_nodes_floor"))


def approx_building_node_quantiles(spark: SparkSession, folder: str, extract: Extract | None = None,
                                   accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 90th percentile of node references per building way.

    ``percentile_approx`` keeps a mergeable quantile sketch per task (relative rank
    error about 1/accuracy), so no task ever holds all counts."""
    ex = _ex(spark, folder, extract)
    ways = C.current_where(ex.ways, "way_id", has_key("building"), ["node_refs", "tags"])
    q = ways.agg(F.percentile_approx(node_count(), [0.5, 0.9], accuracy).alias("q"))
    return q.select(F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"))


def _lift_gate_typed(extract: Extract, types: Sequence[str], candidates) -> DataFrame:
    ways = C.current_where(extract.ways, "way_id", candidates, ["tags"])
    typed = ways.select("way_id", "tags", tag_value("highway").alias("highway_type"))
    return typed.where(F.col("highway_type").isin(*[F.lit(t) for t in types]))


def lift_gate_ways(spark: SparkSession, folder: str, types: Sequence[str] = LIFT_GATE_HIGHWAY_TYPES,
                   extract: Extract | None = None) -> DataFrame:
    """Per highway type, the ways themselves tagged barrier=lift_gate: highway_type, n_ways."""
    ex = _ex(spark, folder, extract)
    gated = _lift_gate_typed(ex, types, has_tag("barrier", "lift_gate") & has_tag_in("highway", types))
    return gated.groupBy("highway_type").agg(F.count(F.lit(1)).cast("bigint").alias("n_ways"))


def lift_gate_ways_with_zeros(spark: SparkSession, folder: str, types: Sequence[str] = LIFT_GATE_HIGHWAY_TYPES,
                              extract: Extract | None = None) -> DataFrame:
    """As ``lift_gate_ways``, with a 0 row for each type that occurs without a gate."""
    ex = _ex(spark, folder, extract)
    typed = _lift_gate_typed(ex, types, has_tag_in("highway", types))
    return typed.groupBy("highway_type").agg(
        F.count(F.when(has_tag("barrier", "lift_gate"), 1)).cast("bigint").alias("n_ways"))


def lift_gate_ways_by_node(spark: SparkSession, folder: str, types: Sequence[str] = LIFT_GATE_HIGHWAY_TYPES,
                           extract: Extract | None = None) -> DataFrame:
    """Per highway type, the ways passing a node tagged barrier=lift_gate."""
    ex = _ex(spark, folder, extract)
    gates = tagged_nodes(ex, "barrier", "lift_gate")
    links = current_way_links(ex, gates, way_filter=has_tag_in("highway", types),
                              keep=[tag_value("highway").alias("highway_type")])
    gated = (links.where(F.col("highway_type").isin(*[F.lit(t) for t in types]))
             .select("way_id", "highway_type").distinct())
    return gated.groupBy("highway_type").agg(F.count(F.lit(1)).cast("bigint").alias("n_ways"))


def ways_with_gate_nodes(spark: SparkSession, folder: str, key: str = "barrier", value: str = "lift_gate",
                         extract: Extract | None = None) -> DataFrame:
    """Current ways containing a node tagged (key, value): way_id, n_refs."""
    ex = _ex(spark, folder, extract)
    links = current_way_links(ex, tagged_nodes(ex, key, value))
    return count_refs(links).select("way_id", "n_refs")


def hump_refs_per_way(spark: SparkSession, folder: str, extract: Extract | None = None) -> DataFrame:
    """Per way passing hump nodes: n_refs (references) and n_nodes (distinct hump nodes)."""
    ex = _ex(spark, folder, extract)
    return count_refs(current_way_links(ex, tagged_nodes(ex, "traffic_calming", "hump")))


def top_ways_by_humps(spark: SparkSession, folder: str, n: int = 15,
                      extract: Extract | None = None) -> DataFrame:
    """The ``n`` ways (any kind) with the most references to traffic_calming=hump nodes."""
    ex = _ex(spark, folder, extract)
    counts = count_refs(current_way_links(ex, tagged_nodes(ex, "traffic_calming", "hump")))
    return top_k(counts.select("way_id", F.col("n_refs").alias("n_humps")), "n_humps", n, ["way_id"])


def top_highways_by_humps(spark: SparkSession, folder: str, n: int = 15,
                          extract: Extract | None = None) -> DataFrame:
    """The ``n`` highway ways passing the most distinct hump nodes: way_id, n_humps."""
    ex = _ex(spark, folder, extract)
    links = current_way_links(ex, tagged_nodes(ex, "traffic_calming", "hump"), way_filter=has_key("highway"))
    counts = count_refs(links).select("way_id", F.col("n_nodes").alias("n_humps"))
    return top_k(counts, "n_humps", n, ["way_id"])


def junction_nodes(spark: SparkSession, folder: str, extract: Extract | None = None) -> DataFrame:
    """Node ids shared by two or more current highway ways: node_id, n_ways."""
    ex = _ex(spark, folder, extract)
    links = way_nodes(_highway_ways(ex, ["node_refs"]).select("way_id", "node_refs"))
    pairs = links.where(F.col("node_id").isNotNull()).select("node_id", "way_id").distinct()
    return (pairs.groupBy("node_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_ways"))
            .where(F.col("n_ways") >= 2))


EARTH_RADIUS_KM = 6371.0088  # mean Earth radius (IUGG)


def highway_length_per_type(spark: SparkSession, folder: str, extract: Extract | None = None) -> DataFrame:
    """Per highway type (value of the first ``highway`` tag): current highway ways and
    their great-circle length in km (rounded to metres), summed over consecutive node
    references whose nodes are both in the extract with a position.

    References join the current node positions, which are written first, on node_id
    (adaptive execution splits a node shared by very many ways).  Consecutive references are then paired
    by joining on (way_id, pos) with (way_id, pos - 1): that key is unique per
    reference, so even a way with a huge number of nodes spreads over all tasks,
    which a window per way would not.  Segment lengths sum per type map-side."""
    ex = _ex(spark, folder, extract)
    ways = _highway_ways(ex, ["node_refs"]).select(
        "way_id", tag_value("highway").alias("highway_type"), "node_refs")
    refs = ways.select("way_id", "highway_type", F.posexplode("node_refs").alias("pos", "node_id"))
    coords = (C.current_nodes(ex, ["lat", "lon"])
              .where(F.col("lat").isNotNull() & F.col("lon").isNotNull()))
    located = join_checked(refs, coords, "node_id").select("way_id", "highway_type", "pos", "lat", "lon")
    nxt = located.select(F.col("way_id").alias("_w"), (F.col("pos") - 1).alias("_p"),
                         F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
    segments = located.join(nxt, (located["way_id"] == nxt["_w"]) & (located["pos"] == nxt["_p"]))
    lengths = segments.groupBy("highway_type").agg(
        F.sum(great_circle(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon"), EARTH_RADIUS_KM)).alias("_km"))
    counts = ways.groupBy("highway_type").agg(F.count(F.lit(1)).cast("bigint").alias("n_ways"))
    joined = counts.join(lengths, counts["highway_type"].eqNullSafe(lengths["highway_type"]), "left")
    return joined.select(counts["highway_type"], "n_ways",
                         F.round(F.coalesce("_km", F.lit(0.0)), 3).alias("length_km"))


def road_network_components(spark: SparkSession, folder: str, extract: Extract | None = None) -> DataFrame:
    """Connected parts of the road network: way_id, component_id (smallest way_id)."""
    from waymark.operators.graph import way_components

    ex = _ex(spark, folder, extract)
    ways = _highway_ways(ex, ["node_refs"]).select("way_id", "node_refs")
    return way_components(ways)


def write_key_value_report(spark: SparkSession, folder: str, extract: Extract | None = None,
                           out: str | None = None) -> DataFrame:
    """Per-street ``addr:street`` counts as ``key<TAB>n`` lines sorted by key, written as text and
    returned in the same order."""
    from waymark.sinks import key_value_lines, write_lines

    counts, _ = bounded(street_address_counts(spark, folder, extract))  # counted once for both
    lines = key_value_lines(counts, "street", "n_tags")
    path = out or work_path(spark, "street_counts_txt")
    write_lines(lines, path)
    return lines


__all__ = [name for name in dir() if not name.startswith("_")] + ["MAX_BROADCAST_ROWS"]
