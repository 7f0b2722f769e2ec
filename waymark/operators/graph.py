"""Connected components of ways that share nodes.

Ways are linked through their nodes.  Instead of emitting every pair of ways at a
node (quadratic at a busy junction), each way is linked only to the smallest way of
each of its nodes, a star per node, which keeps the edge count linear in the number
of references.

Components are then found with the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):

- large-star: every way links each larger neighbour to the smallest way of its
  neighbourhood (itself included);
- small-star: every way links itself and each smaller neighbour to the smallest of
  those.

Both steps keep the components and only ever point an edge at a smaller way, and
together they need O(log^2 n) rounds rather than one round per hop of the longest
path.  Each step is one aggregation (map-side combined, so a junction shared by a
third of all ways costs one row per task) and one join against that aggregate.  The
aggregate is written first: a small one is broadcast, and beside a large one, which then is
a plain scan, adaptive execution splits a hot key.  The rounds end when the edges
form stars: every way points to exactly one way, and no way pointed at points on.
Each round is saved to the checkpoint folder, so the lineage stays one round long
and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.operators.joins import join_checked
from waymark.operators.ways import way_nodes
from waymark.session import ensure_checkpoint_dir


def star_edges(ways: DataFrame) -> DataFrame:
    """Edges (src, dst) linking each way to the smallest way of each of its nodes."""
    links = way_nodes(ways).where(F.col("node_id").isNotNull()).select("way_id", "node_id").distinct()
    roots = links.groupBy("node_id").agg(F.min("way_id").alias("root"))
    return (join_checked(links, roots, "node_id").where(F.col("way_id") != F.col("root"))
            .select(F.col("way_id").alias("src"), F.col("root").alias("dst")).distinct())


def large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour v > u of each way u to the smallest way around u."""
    sym = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v")))
    low = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (join_checked(sym.where(F.col("v") > F.col("u")), low, "u")
            .select(F.col("v").alias("src"), F.col("m").alias("dst")).distinct())


def small_star(edges: DataFrame) -> DataFrame:
    """Link every way u and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    joined = join_checked(down, low, "u")
    return (joined.select(F.col("v").alias("src"), F.col("m").alias("dst"))
            .unionByName(joined.select(F.col("u").alias("src"), F.col("m").alias("dst")))
            .where(F.col("src") != F.col("dst")).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every src has one dst and no dst is itself a src."""
    fan_out = edges.groupBy("src").count().where(F.col("count") > 1).limit(1).count()
    if fan_out:
        return False
    chained = (edges.select(F.col("dst").alias("src")).distinct()
               .join(edges.select("src"), "src", "left_semi").limit(1).count())
    return chained == 0


def connect(edges: DataFrame) -> DataFrame:
    """Turn edges (src, dst) into stars: each src once, with the smallest member of its component
    as dst.  The smallest member itself has no row."""
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.checkpoint(eager=True)
    while not _is_star_forest(edges):
        edges = small_star(large_star(edges)).checkpoint(eager=True)
    return edges


def way_components(ways: DataFrame) -> DataFrame:
    """way_id, component_id (smallest way_id of the component) for every way in ``ways``."""
    edges = connect(star_edges(ways))
    ids = ways.select("way_id").distinct()
    return (ids.join(edges, ids["way_id"] == edges["src"], "left")
            .select("way_id", F.coalesce("dst", "way_id").alias("component_id")))
