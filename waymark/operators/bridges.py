"""Links whose removal cuts a network in two, in a network too large for one task.

The network is cut into blocks.  Inside a block, nodes joined by more than one way can never be parted, so they become one
node; dead ends are settled, since all that lies behind them is known.  What remains of a block are the links between its
borders that might be critical.  They are passed on to a larger block that holds several of the former ones, until nothing
crosses a border any more.  A task thus sees a block's links or what remained of the blocks in it, never the whole network.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.operators.joins import join_checked
from waymark.session import work_path

FAN = 16  # blocks that become one in the next round
SETTLED, LEFT, NODE, WEIGHT = range(4)  # kinds of rows that a block puts out
OUTPUT = "kind int, block bigint, way_id bigint, seg int, a bigint, b bigint, length_m double, side_m double"


def bridges(around: list[list[tuple[int, int]]], n_links: int) -> list[bool]:
    """Whether each link is the only way between its ends; ``around`` lists (other end, link) for every node."""
    seen, low, found = [-1] * len(around), [0] * len(around), [False] * n_links
    clock = 0
    for start in range(len(around)):
        path = [(start, -1, iter(around[start]))] if seen[start] < 0 else []
        while path:
            at, came, rest = path[-1]
            if seen[at] < 0:
                seen[at] = low[at] = clock
                clock += 1
            for to, link in rest:
                if seen[to] < 0:
                    path.append((to, link, iter(around[to])))
                    break
                if link != came:
                    low[at] = min(low[at], seen[to])
            else:
                path.pop()
                if path:
                    before = path[-1][0]
                    low[before] = min(low[before], low[at])
                    found[came] = low[at] > seen[before]
    return found


def _shrink(links: pa.Table, nodes: pa.Table) -> pa.Table:
    """Settle the dead ends of one block and merge what can't be parted."""
    rows = list(zip(*(links[c].to_pylist() for c in ("way_id", "seg", "a", "b", "length_m")), strict=True))
    block = (links if len(links) else nodes)["block"][0].as_py()
    given = list(zip(*(nodes[c].to_pylist() for c in ("node_id", "weight")), strict=True))
    ids = sorted({n for row in rows for n in row[2:4]} | {n for n, _ in given})
    number = {node: i for i, node in enumerate(ids)}
    around: list[list[tuple[int, int]]] = [[] for _ in ids]
    for i, (_, _, a, b, _) in enumerate(rows):
        around[number[a]].append((number[b], i))
        around[number[b]].append((number[a], i))
    critical = bridges(around, len(rows))

    group = [-1] * len(ids)  # the first node of those that can't be parted
    for start in range(len(ids)):
        todo = [start] if group[start] < 0 else []
        while todo:
            at = todo.pop()
            if group[at] < 0:
                group[at] = start
                todo += [to for to, link in around[at] if not critical[link] and group[to] < 0]
    weight, border = defaultdict(float), set()
    for node, known in given:
        weight[group[number[node]]] += known or 0.0
        if known is None:
            border.add(group[number[node]])
    meets = defaultdict(dict)
    for i, (_, _, a, b, length) in enumerate(rows):
        a, b = group[number[a]], group[number[b]]
        if critical[i]:
            meets[a][i], meets[b][i] = b, a
        else:
            weight[a] += length

    out = []
    ends = [g for g in meets if len(meets[g]) == 1 and g not in border]
    while ends:
        end = ends.pop()
        if not meets[end]:  # the last of its part
            continue
        (i, to), = meets.pop(end).items()
        way_id, seg, _, _, length = rows[i]
        out.append((SETTLED, block, way_id, seg, None, None, length, weight[end]))
        weight[to] += length + weight[end]
        del meets[to][i]
        if len(meets[to]) == 1 and to not in border:
            ends.append(to)
    for g in {*border, *(g for g in meets if meets[g])}:
        out.append((WEIGHT, block, None, None, ids[g], None, None, weight[g]))
        out += [(LEFT, block, *rows[i][:2], ids[g], ids[to], rows[i][4], None) for i, to in meets[g].items() if g < to]
    out += [(NODE, block, None, None, node, ids[group[number[node]]], None, None) for node, known in given if known is None]
    columns = list(zip(*out, strict=True)) or [[]] * 8
    types = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [c.split()[0] for c in OUTPUT.split(", ")])


def cut_off(links: DataFrame, blocks: DataFrame) -> DataFrame:
    """Critical links with what lies on one side of them: way_id, seg, length_m, ``side_m``.

    ``links`` (way_id, seg, from_node, to_node, length_m) can be travelled both ways; ``blocks`` gives each node_id its ``block``,
    where blocks with near numbers should lie near each other."""
    spark = links.sparkSession
    for end, name in (("from_node", "a"), ("to_node", "b")):
        links = join_checked(links.withColumnRenamed(end, name), blocks.select(F.col("node_id").alias(name), F.col("block").alias(f"block_{name}")), name)
    weights = spark.createDataFrame([], "block bigint, node_id bigint, weight double")
    settled = []
    while True:
        path = work_path(spark, "links")
        links.write.parquet(path)
        links = spark.read.schema(links.schema).parquet(path)
        inner = links.where("block_a = block_b").select(F.col("block_a").alias("block"), "way_id", "seg", "a", "b", "length_m")
        crossing = links.where("block_a != block_b")
        borders = crossing.select(F.explode(F.array(*[F.struct(F.col(f"block_{e}").alias("block"), F.col(e).alias("node_id")) for e in "ab"])).alias("n"))
        borders = borders.select("n.*").distinct().withColumn("weight", F.lit(None).cast("double"))
        path = work_path(spark, "shrunk")
        (inner.groupBy("block").cogroup(weights.unionByName(borders).groupBy("block")).applyInArrow(_shrink, OUTPUT)
         .write.partitionBy("kind").parquet(path))
        shrunk = spark.read.schema(OUTPUT).parquet(path)
        settled.append(path)
        if crossing.isEmpty():
            break
        for e in "ab":
            merged = shrunk.where(F.col("kind") == NODE).select(F.col("a").alias(e), F.col("b").alias("merged"))
            crossing = join_checked(crossing, merged, e).withColumn(e, F.col("merged")).drop("merged")
        left = shrunk.where(F.col("kind") == LEFT).withColumns({"block_a": F.col("block"), "block_b": F.col("block")})
        larger = {f"block_{e}": F.floor(F.col(f"block_{e}") / FAN) for e in "ab"}
        links = crossing.unionByName(left.select(*crossing.columns)).withColumns(larger)
        weights = shrunk.where(F.col("kind") == WEIGHT).select(F.floor(F.col("block") / FAN).alias("block"), F.col("a").alias("node_id"), F.col("side_m").alias("weight"))
    found = None
    for path in settled:
        part = spark.read.schema(OUTPUT).parquet(path).where(F.col("kind") == SETTLED).select("way_id", "seg", "length_m", "side_m")
        found = part if found is None else found.unionByName(part)
    return found
