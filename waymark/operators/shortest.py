"""Shortest ways from many sources through a network too large for one task.

Nodes are numbered along a curve that keeps neighbours together and cut into blocks of bounded size.  A
task settles all ways inside one block (Dijkstra's algorithm); links between blocks then carry what
improved to the blocks around, and only those run again.  Rounds end when nothing improves, so their number
follows the blocks on the longest of the shortest ways and not its links.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.operators.joins import bounded
from waymark.operators.ranking import rank_all
from waymark.session import work_path

BLOCK_NODES = 50_000
MOST_NAMED = 1_000  # blocks
REACHED = "block bigint, node_id bigint, source bigint, distance double"


def _interleaved(lat: str, lon: str) -> Column:
    """Position on the Z-order curve: the bits of lat and lon in turn, 16 of each."""
    def spread(x: Column) -> Column:
        for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
            x = x.bitwiseOR(F.shiftleft(x, shift)).bitwiseAND(F.lit(mask).cast("bigint"))
        return x

    scaled = [F.floor((F.col(c) + most) / (2 * most) * 65_535).cast("bigint") for c, most in ((lat, 90), (lon, 180))]
    return F.shiftleft(spread(scaled[0]), 1).bitwiseOR(spread(scaled[1]))


def in_blocks(nodes: DataFrame, block_nodes: int) -> DataFrame:
    """node_id and ``block`` of nodes with lat and lon."""
    ranked = rank_all(nodes.select("node_id", _interleaved("lat", "lon").alias("curve")), "curve", ["node_id"])
    return ranked.select("node_id", F.floor((F.col("rank") - 1) / block_nodes).alias("block"))


def _settle(links: pa.Table, offers: pa.Table) -> pa.Table:
    """Nodes of one block that come nearer to a source by new offers."""
    ways = defaultdict(list)
    for a, b, length in zip(*(links[c].to_pylist() for c in ("node_a", "node_b", "length_m")), strict=True):
        ways[a].append((b, length))
        ways[b].append((a, length))
    best, heap = {}, []
    for node, source, distance, new in zip(*(offers[c].to_pylist() for c in ("node_id", "source", "distance", "new")), strict=True):
        if new:
            heap.append((distance, source, node))
        else:
            best[node] = min(best.get(node, (distance, source)), (distance, source))
    heapq.heapify(heap)
    improved = {}
    while heap:
        distance, source, node = heapq.heappop(heap)
        if node in best and best[node] <= (distance, source):
            continue
        best[node] = improved[node] = (distance, source)
        for other, length in ways.get(node, ()):
            offer = (distance + length, source)
            if other not in best or offer < best[other]:
                heapq.heappush(heap, (*offer, other))
    block = [offers["block"][0].as_py()] * len(improved) if improved else []
    columns = (block, list(improved), [s for _, s in improved.values()])
    return pa.table([*(pa.array(c, pa.int64()) for c in columns), pa.array([d for d, _ in improved.values()], pa.float64())],
                    ["block", "node_id", "source", "distance"])


def nearest_sources(nodes: DataFrame, links: DataFrame, sources: DataFrame, block_nodes: int = BLOCK_NODES) -> DataFrame:
    """node_id, ``source`` and ``distance`` of the source with the shortest way to each node that has one.

    ``nodes`` are distinct and have lat and lon; ``links`` (node_a, node_b, length_m) can be travelled both ways;
    ``sources`` (node_id, source, distance) say how far from the source the way begins.  Of equally short ways the
    smallest source is named."""
    spark = nodes.sparkSession
    blocks, few = bounded(in_blocks(nodes, block_nodes))
    blocks = F.broadcast(blocks) if few else blocks
    path = work_path(spark, "network")
    placed = (links.join(blocks.select(F.col("node_id").alias("node_a"), F.col("block").alias("block_a")), "node_a")
              .join(blocks.select(F.col("node_id").alias("node_b"), F.col("block").alias("block_b")), "node_b")
              .withColumn("inside", (F.col("block_a") == F.col("block_b")).cast("int")))
    placed.write.partitionBy("inside").parquet(path)
    network = spark.read.schema(placed.schema).parquet(path)
    inner = network.where("inside = 1").select(F.col("block_a").alias("block"), "node_a", "node_b", "length_m")
    ends = [("node_a", "node_b", "block_b"), ("node_b", "node_a", "block_a")]
    crossing = [network.where("inside = 0").select(F.col(a).alias("node_id"), F.col(b).alias("to"), F.col(c).alias("block"), "length_m") for a, b, c in ends]
    crossing = crossing[0].unionByName(crossing[1])

    def saved(rows: DataFrame, name: str) -> tuple[DataFrame, str]:
        path = work_path(spark, name)
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path), path

    columns = ["block", "node_id", "source", "distance"]
    offers, _ = saved(sources.join(blocks, "node_id").select(*columns), "offers")
    settled: list[str] = []
    while True:
        active = [r.block for r in offers.select("block").distinct().limit(MOST_NAMED + 1).collect()]
        if not active:
            break
        # few blocks are named in the filter, so that the scan skips the others; many are all read
        running = F.col("block").isin(active) if len(active) <= MOST_NAMED else F.lit(True)
        given = offers.withColumn("new", F.lit(True))
        if settled:
            known = spark.read.schema(offers.schema).parquet(*settled).where(running)
            given = given.unionByName(known.withColumn("new", F.lit(False)))
        nearer = (inner.where(running).groupBy("block").cogroup(given.groupBy("block")).applyInArrow(_settle, REACHED))
        nearer, path = saved(nearer, "nearer")
        settled.append(path)
        best = F.min(F.struct((F.col("distance") + F.col("length_m")).alias("distance"), "source")).alias("best")
        offers, _ = saved(crossing.join(nearer.drop("block"), "node_id").groupBy("block", "to").agg(best).select(
            "block", F.col("to").alias("node_id"), "best.source", "best.distance"), "offers")
    reached = spark.read.schema(offers.schema).parquet(*settled) if settled else offers
    return (reached.groupBy("node_id").agg(F.min(F.struct("distance", "source")).alias("best"))
            .select("node_id", "best.source", "best.distance"))
