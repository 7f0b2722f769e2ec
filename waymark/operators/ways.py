"""Way-node links: the one-hop graph between ways and the nodes they reference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.ways import node_count


def way_nodes(ways: DataFrame) -> DataFrame:
    """One row per entry of ``node_refs``: way_id, pos (0-based), node_id.
    Repeated ids (a ring's closing node) and unresolved ids are kept."""
    return ways.select("way_id", F.posexplode("node_refs").alias("pos", "node_id")).select(
        "way_id", F.col("pos").cast("int").alias("pos"), "node_id")


def with_node_count(ways: DataFrame, name: str = "n_nodes") -> DataFrame:
    return ways.withColumn(name, node_count("node_refs"))


def refs_to(links: DataFrame, node_ids: DataFrame) -> DataFrame:
    """Link rows whose node is in ``node_ids`` (a one-column ``node_id`` frame)."""
    return links.join(node_ids, "node_id", "left_semi")


def count_refs(links: DataFrame) -> DataFrame:
    """Per way: number of matching references and of distinct matching nodes.

    Two-level aggregation: first per (way, node), then per way.  Both levels combine
    map-side, so a way with thousands of references never ships them one by one."""
    return (links.groupBy("way_id", "node_id").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("way_id").agg(F.sum("n").cast("bigint").alias("n_refs"),
                                   F.count(F.lit(1)).cast("bigint").alias("n_nodes")))
