"""Jaccard join of documents on word n-grams, and the groups that its links form.

A document is the set of its distinct five-word shingles, kept as 64-bit hashes.  Equal sets are
one class from the start.  Sets that can have a partner are found and compared in three steps:

1. Of two sets that are similar enough, both hold some shared shingles among the lowest of their
   hashes.  Every set sends this part of itself to be matched; a set too few of whose shingles
   occur elsewhere has no partner.  The others meet in blocks, named after the lowest set that
   holds the shingle.
2. In a block, shingles are hashed into groups, and the counts per group make each set a point in
   an R-tree.  The overlap of two sets is at most the sum of the smaller count in each group; for
   a box of points, of its largest counts.  Boxes below the overlap that a link needs are left out,
   and so are points already connected.
3. Surviving pairs are compared exactly.

Links within a group of copies are not expanded into all pairs: once two sets are connected, they
are not compared again, which changes no group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waymark.llm.words import hashes, map_texts
from waymark.operators.graph import connect
from waymark.operators.joins import join_checked
from waymark.session import work_path

MORE = 10  # signatures hold another 1/10 of the set, so that partners share more than one shingle
FANOUT = 16
BLOCK_SHINGLES = 2_000_000  # per side of a task, 16 MB


def shingles(data: bytes, n: int = 5) -> np.ndarray:
    """Ascending hashes of the distinct ``n``-word shingles, A-Z in lower case.  A text of fewer
    words is one shingle; one without words has none."""
    words = hashes(data.lower().split())
    if not len(words):
        return words
    width = min(n, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ words[i:len(words) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


class CountTree:
    """R-tree over the group counts of shingle sets."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets])
        groups = 1 << int(np.clip(2 * np.median(self.sizes), 16, 2048)).bit_length()
        groups = min(groups, 1 << max(4, (16_000_000 // len(sets)).bit_length() - 1))
        self.points = np.zeros((len(sets), groups), np.uint16)
        for point, s in zip(self.points, sets, strict=True):
            point += np.minimum(np.bincount((s & np.uint64(groups - 1)).astype(np.int64), minlength=groups), 65535).astype(np.uint16)
        self.levels = [(self.points, self.sizes)]  # counts, least size
        while len(self.levels[-1][1]) > FANOUT:
            counts, sizes = self.levels[-1]
            starts = np.arange(0, len(sizes), FANOUT)
            self.levels.append((np.maximum.reduceat(counts, starts), np.minimum.reduceat(sizes, starts)))

    def search(self, i: int, part: int, whole: int, open_points: np.ndarray) -> np.ndarray:
        """Points among ``open_points`` whose overlap with point ``i`` may reach a link's."""
        size, counts = self.sizes[i], self.points[i]
        found = None
        for depth in range(len(self.levels) - 1, -1, -1):
            boxes, least = self.levels[depth]
            if found is None:
                found = np.arange(len(least))
            else:
                found = (found[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                found = found[found < len(least)]
            below = open_points
            for _ in range(depth):
                below = np.logical_or.reduceat(below, np.arange(0, len(below), FANOUT))
            found = found[below[found]]
            most = np.minimum(boxes[found], counts).sum(axis=1, dtype=np.int64)
            found = found[(whole + part) * np.minimum(most, size) >= part * (size + least[found])]
        return found


def spanning_links(sets: list[np.ndarray], part: int = 75, whole: int = 100) -> list[tuple[int, int]]:
    """Pairs (i, j) with ``whole * overlap >= part * union`` that connect all such pairs."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets = [sets[i] for i in order]
    tree, group, links = CountTree(sets), np.arange(len(sets)), []
    for i, own in enumerate(sets):
        open_points = group != group[i]
        open_points[:i] = False  # earlier points have looked for this one
        if not open_points.any():
            continue
        for j in tree.search(i, part, whole, open_points).tolist():
            if group[j] == group[i]:
                continue
            at = np.minimum(np.searchsorted(sets[j], own), len(sets[j]) - 1)
            overlap = int((sets[j][at] == own).sum())
            if (whole + part) * overlap >= part * (len(own) + len(sets[j])):
                links.append((int(order[i]), int(order[j])))
                group[group == group[j]] = group[i]
    return links


def near_duplicates(docs: DataFrame, part: int = 75, whole: int = 100) -> DataFrame:
    """doc_id, ``n_shingles`` and ``component_id``, the smallest doc_id that links lead to.

    Null texts and texts without words have no shingles and are linked with nothing.  Rows that repeat a
    doc_id are separate rows of one document, which is linked with whatever one of its texts is linked with.  Rows
    without a doc_id take part; their component_id is null if no other row of the group has one.  Empty tables give an
    empty result."""
    spark = docs.sparkSession

    def sign(pairs: Iterator[tuple[object, bytes]]) -> Iterator[tuple]:
        seen: set[int] = set()  # copies in one batch send their signature once
        for doc_id, data in pairs:
            own = shingles(data)
            key = xxhash.xxh3_64_intdigest(own.tobytes()) - (1 << 63) if len(own) else None
            lowest = len(own) - -(-part * len(own) // whole) + 1 + len(own) // MORE
            signature = None if key is None or key in seen else own[:lowest].view(np.int64)
            seen.add(key)
            yield doc_id, len(own), key, signature

    path = work_path(spark, "signatures")
    map_texts(docs, sign, "doc_id bigint, n int, set_id bigint, signature array<bigint>").write.parquet(path)
    signed = spark.read.parquet(path)
    classes = signed.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"), F.first("n").alias("n"))
    members = _blocks(signed, classes, part, whole)

    # rows that are read for nothing, as their id repeats or is null, drop out when sets meet by set_id
    known = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1))
    wanted = members.select(F.coalesce("first", F.lit(-1)).alias("known")).distinct()
    texts = join_checked(docs.select(known.alias("known"), "text"), wanted, "known", "left_semi").select(F.col("known").alias("doc_id"), "text")

    def whole_set(pairs: Iterator[tuple[object, bytes]]) -> Iterator[tuple]:
        for _, data in pairs:
            own = shingles(data).tobytes()
            if own:
                yield xxhash.xxh3_64_intdigest(own) - (1 << 63), own

    sets = members.join(map_texts(texts, whole_set, "set_id bigint, shingles binary").dropDuplicates(["set_id"]), "set_id")

    def link(table: pa.Table) -> pa.Table:
        ids = table["set_id"].to_pylist()
        links = spanning_links([np.frombuffer(x.as_py(), np.uint64) for x in table["shingles"]], part, whole)
        return pa.table({"src": pa.array([max(ids[i], ids[j]) for i, j in links], pa.int64()),
                         "dst": pa.array([min(ids[i], ids[j]) for i, j in links], pa.int64())})

    links = sets.groupBy("block", "low", "high").applyInArrow(link, "src bigint, dst bigint")
    stars = connect(links.unionByName(_texts_of_one_id(signed)).distinct())
    linked = stars.select(F.col("src").alias("set_id"), F.col("dst").alias("root")).unionByName(
        stars.select(F.col("dst").alias("set_id"), F.col("dst").alias("root")).distinct())
    named = join_checked(classes, linked, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = named.join(smallest, "root").select("set_id", "component_id")
    return (join_checked(signed.select("doc_id", "n", "set_id"), groups, "set_id", "left")
            .select("doc_id", F.col("n").cast("bigint").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def _texts_of_one_id(signed: DataFrame) -> DataFrame:
    """Links (src, dst) between the sets of rows that share a doc_id."""
    sets = signed.where("doc_id is not null and set_id is not null").select("doc_id", "set_id")
    several = sets.groupBy("doc_id").agg(F.min("set_id").alias("dst"), F.max("set_id").alias("last")).where("dst != last")
    return join_checked(sets, several.drop("last"), "doc_id").where("set_id != dst").select(F.col("set_id").alias("src"), "dst")


def _blocks(signed: DataFrame, classes: DataFrame, part: int, whole: int) -> DataFrame:
    """Sets that may have a partner, with the blocks in which they meet it.

    A block too large for one task is cut into pieces, and every two pieces meet in a task."""
    spark = signed.sparkSession
    shingle = Window.partitionBy("shingle")
    matched = (signed.where("signature is not null").select("set_id", F.explode("signature").alias("shingle"))
               .withColumns({"block": F.min("set_id").over(shingle), "last": F.max("set_id").over(shingle)})
               .where("block != last").groupBy("set_id", "block").agg(F.count(F.lit(1)).alias("shared")))
    path = work_path(spark, "matches")
    matched.write.parquet(path)
    matched = spark.read.parquet(path)
    # partners share more than this; the smaller one adds less to its signature
    spare = F.floor(F.col("n") * part / (whole * MORE))
    own, block = Window.partitionBy("set_id"), Window.partitionBy("block")
    able = (matched.groupBy("set_id").agg(F.sum("shared").alias("all")).join(classes, "set_id").where(F.col("all") > spare))
    found = matched.join(able.select("set_id", "first", "n"), "set_id")
    found = found.withColumn("sets", F.count(F.lit(1)).over(block)).where("sets > 1")
    found = found.withColumn("all", F.sum("shared").over(own)).where(F.col("all") > spare)
    # each of two partners may leave out blocks with up to half of that: one that both keep is left
    light = F.sum("shared").over(own.orderBy("shared", "block"))
    found = found.withColumn("light", light).where(F.col("light") > F.floor(spare / 2))
    found = found.withColumns({"sets": F.count(F.lit(1)).over(block), "pieces": F.ceil(F.sum("n").over(block) / BLOCK_SHINGLES).cast("int")})
    found = found.where("sets > 1")
    piece = F.pmod("set_id", "pieces").cast("int")
    met = found.withColumn("own", piece).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    path = work_path(spark, "blocks")
    met.select("block", "set_id", "first", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).write.parquet(path)
    return spark.read.parquet(path)
