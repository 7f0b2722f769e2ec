"""A Merkle tree over the rows of a dataset, to prove and check single rows.

Every row is a leaf.  The leaves of a part (say, a language) ascend by key and form a tree whose nodes
hash up to eight children; the roots of all parts form a tree of the same kind.  The tree grows in
rounds: a task turns a block of consecutive nodes into their common ancestor, so each round leaves a
few thousandth of the nodes of the last one.

To check a row, its digest takes the place of its leaf and is folded up to the root.  A parent keeps a copy
of its hash state before each child, so folding resumes that state with the new digest and then reads only
the siblings to its right.  Digests are lowercase hex text.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waymark.operators.joins import join_checked
from waymark.session import path_exists, work_path

ARITY = 8
HEIGHT = 4  # levels that a task works out at a time, over ARITY ** HEIGHT nodes


def digest(*columns: str) -> Column:
    """Digest of a row: each value as its UTF-8 byte count, a colon and the value; ``-`` for null."""
    text = [F.col(c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.sha2(F.concat(*fields).cast("binary"), 256)


class Level:
    """Nodes with a common ancestor, and the parents above them."""

    def __init__(self, nodes: list[bytes]) -> None:
        self.nodes, self.states, self.parents = nodes, [], []
        for start in range(0, len(nodes), ARITY):
            state = sha256()
            for node in nodes[start:start + ARITY]:
                self.states.append(state.copy())
                state.update(node)
            self.parents.append(state.hexdigest().encode())

    def siblings(self, i: int) -> tuple[bytes, bytes]:
        """Digests left and right of node ``i`` below the same parent."""
        start = i - i % ARITY
        return b"".join(self.nodes[start:i]), b"".join(self.nodes[i + 1:start + ARITY])


def levels(nodes: list[bytes], whole: int, height: int) -> list[Level]:
    """Levels that lead from a block to its ancestor; ``whole`` is the size of the tree's lowest level."""
    found = []
    while len(nodes) > 1 if whole <= ARITY ** height else len(found) < height:
        found.append(Level(nodes))
        nodes = found[-1].parents
    return found


def _ancestor(block: pa.Table, height: int) -> pa.Table:
    block = block.sort_by("i")
    nodes, whole = [x.encode() for x in block["digest"].to_pylist()], block["n"][0].as_py()
    found = levels(nodes, whole, height)
    return pa.table({"tree": block["tree"][:1], "i": pa.array([block["i"][0].as_py() // ARITY ** height], pa.int64()),
                     "n": pa.array([-(-whole // ARITY ** height)], pa.int64()), "digest": [(found[-1].parents if found else nodes)[0].decode()]})


NODES = "tree bigint, i bigint, n bigint, digest string"
PATHS = "tree bigint, i bigint, digest string, left array<string>, right array<string>, subroot string, root string"
PATH_COLUMNS = ["tree", "i", "digest", "left", "right", "subroot", "root"]
FOLDED = ("place struct<has_part boolean, part string, has_key boolean, key bigint, copy int>, leaf string, subroot string, "
          "root string, proof string, folded_root string, verified boolean")


def _block(height: int) -> Column:
    return F.floor(F.col("i") / ARITY ** height)


def grow(nodes: DataFrame, path: str, height: int) -> DataFrame:
    """Write the rounds above ``nodes`` until each tree has one node left; that last round."""
    spark, number = nodes.sparkSession, 0
    while nodes.where("n > 1").limit(1).count():
        number += 1
        (nodes.groupBy("tree", _block(height)).applyInArrow(lambda block: _ancestor(block, height), NODES)
         .write.parquet(f"{path}/{number}"))
        nodes = spark.read.parquet(f"{path}/{number}")
    return nodes


def numbered(rows: DataFrame, *keys: str) -> DataFrame:
    """Add ``at``, the row's place (from 0) in the order of ``keys``, whose first one sets the partition."""
    spark = rows.sparkSession
    path = work_path(spark, "ordered")
    (rows.repartitionByRange(keys[0]).sortWithinPartitions(*keys)
     .withColumns({"piece": F.spark_partition_id(), "row": F.monotonically_increasing_id()}).write.parquet(path))
    saved = spark.read.parquet(path)
    before = Window.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = saved.groupBy("piece").agg(F.count(F.lit(1)).alias("rows"), F.min("row").alias("first_row"))
    offsets = pieces.select("piece", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first_row")).alias("offset"))
    # one row per shuffle partition
    return saved.join(F.broadcast(offsets), "piece").withColumn("at", F.col("row") + F.col("offset")).drop("piece", "row", "offset")


def placed(rows: DataFrame, part: str, key: str, leaf: Column) -> DataFrame:
    """Digests of rows with their place: part, key (null first) and, where keys repeat, the order of digests."""
    known = lambda c, kind, none: [F.col(c).isNotNull().alias(f"has_{kind}"), F.coalesce(F.col(c), F.lit(none)).alias(kind)]
    alike = F.struct(*known(part, "part", ""), *known(key, "key", 0))
    rows = rows.select(alike.alias("alike"), leaf.alias("leaf"))
    copy = F.row_number().over(Window.partitionBy("alike").orderBy("leaf"))
    return rows.withColumn("copy", copy).select(F.struct("alike.*", "copy").alias("place"), "leaf")


def write_manifest(rows: DataFrame, path: str, part: str, key: str, leaf: Column, height: int = HEIGHT) -> None:
    """Write the tree over all ``rows`` to the new folder ``path``.

    ``part`` is a string column and ``key`` an integer one; nulls come first.  Rows that repeat a key are leaves
    of their own.  An empty table has no root."""
    spark = rows.sparkSession
    leaves = numbered(placed(rows, part, key, leaf), "place").withColumn("group", F.struct("place.has_part", "place.part"))
    parts = numbered(leaves.groupBy("group").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")), "first")
    leaves = join_checked(leaves, parts.select("group", "first", "n", F.col("at").alias("tree")), "group")
    (leaves.select("tree", (F.col("at") - F.col("first")).alias("i"), "n", F.col("leaf").alias("digest"), "place")
     .write.parquet(f"{path}/leaves"))
    roots = grow(spark.read.parquet(f"{path}/leaves").drop("place"), f"{path}/parts", height)
    (roots.select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("i"), F.lit(roots.count()).alias("n"), "digest")
     .write.parquet(f"{path}/subroots"))
    grow(spark.read.parquet(f"{path}/subroots"), f"{path}/top", height)


def verify(rows: DataFrame, path: str, part: str, key: str, leaf: Column, height: int = HEIGHT) -> DataFrame:
    """Check ``rows`` against the manifest in ``path``: one result per leaf of the manifest.

    part, key, ``leaf``, ``subroot`` and ``root`` as recorded; ``proof``, the digest of all siblings up to the root,
    lowest level first; ``folded_root``, the root that the row as it is now leads to (null if it is gone), and
    ``verified``, whether both roots agree.  Rows that the manifest does not know have no result."""
    spark = rows.sparkSession
    blank = F.array().cast("array<string>")
    top = _rounds(spark, f"{path}/subroots", f"{path}/top")
    above = top[-1].select("tree", "i", "digest", blank.alias("left"), blank.alias("right"), "digest", "digest").toDF(*PATH_COLUMNS)
    for nodes in reversed(top[:-1]):
        above = _descend(nodes, above, height)
    above = above.select(F.col("i").alias("tree"), F.lit(0).cast("bigint").alias("i"), "digest", "left", "right",
                         F.col("digest").alias("subroot"), "root")
    for nodes in reversed(_rounds(spark, f"{path}/leaves", f"{path}/parts")[1:-1]):
        above = _descend(nodes, above, height)

    now = placed(rows, part, key, leaf).withColumnRenamed("leaf", "now")
    leaves = spark.read.parquet(f"{path}/leaves").join(now, "place", "left")
    return (leaves.groupBy("tree", _block(height)).cogroup(above.groupBy("tree", "i"))
            .applyInArrow(lambda block, up: _fold(block, up, height), FOLDED)
            .select(F.when(F.col("place.has_part"), F.col("place.part")).alias(part),
                    F.when(F.col("place.has_key"), F.col("place.key")).alias(key),
                    "leaf", "subroot", "root", "proof", "folded_root", "verified"))


def _rounds(spark: SparkSession, first: str, path: str) -> list[DataFrame]:
    """The rounds of a tree, lowest first."""
    found = [first]
    while path_exists(spark, f"{path}/{len(found)}"):
        found.append(f"{path}/{len(found)}")
    return [spark.read.parquet(p) for p in found]


def _descend(nodes: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """Paths of ``nodes``, given those of their ancestors in the next round."""
    saved = work_path(nodes.sparkSession, "paths")
    (nodes.groupBy("tree", _block(height)).cogroup(above.groupBy("tree", "i"))
     .applyInArrow(lambda block, up: _paths(block, up, height), PATHS).write.parquet(saved))
    return nodes.sparkSession.read.parquet(saved)


def _upper(above: pa.Table) -> tuple[list[tuple[bytes, bytes]], str, str]:
    """Siblings above a block's ancestor, the root of its part and that of all."""
    row = above.to_pylist()[0]
    return [(a.encode(), b.encode()) for a, b in zip(row["left"], row["right"], strict=True)], row["subroot"], row["root"]


def _paths(block: pa.Table, above: pa.Table, height: int) -> pa.Table:
    block = block.sort_by("i")
    nodes = [x.encode() for x in block["digest"].to_pylist()]
    upper, subroot, root = _upper(above)
    found = levels(nodes, block["n"][0].as_py(), height)
    sides = [[level.siblings(i // ARITY ** depth) for depth, level in enumerate(found)] + upper for i in range(len(nodes))]
    return pa.table([block["tree"], block["i"], block["digest"], [[a.decode() for a, _ in s] for s in sides],
                     [[b.decode() for _, b in s] for s in sides], [subroot] * len(nodes), [root] * len(nodes)], PATH_COLUMNS)


def _fold(block: pa.Table, above: pa.Table, height: int) -> pa.Table:
    """Proof and folded root of every leaf of a block."""
    block = block.sort_by("i")
    nodes = [x.encode() for x in block["digest"].to_pylist()]
    upper, subroot, root = _upper(above)
    found = levels(nodes, block["n"][0].as_py(), height)
    higher = [b"".join(a + b for a, b in upper)]  # all siblings above a node, worked out from the top down
    for level in reversed(found):
        higher = [b"".join(level.siblings(i)) + higher[i // ARITY] for i in range(len(level.nodes))]
    # hash states before each child, with the siblings to its right
    resume = [[(state, level.siblings(i)[1]) for i, state in enumerate(level.states)] for level in found]
    resume += [[(sha256(left), right)] for left, right in upper]
    folded = []
    for at, now in enumerate(block["now"].to_pylist()):
        for kept in resume if now is not None else []:
            state, right = kept[min(at, len(kept) - 1)]
            state = state.copy()
            state.update(now.encode() + right)
            now, at = state.hexdigest(), at // ARITY
        folded.append(now)
    return pa.table([block["place"], block["digest"], [subroot] * len(nodes), [root] * len(nodes),
                     [sha256(x).hexdigest() for x in higher], pa.array(folded, pa.string()), [x == root for x in folded]],
                    ["place", "leaf", "subroot", "root", "proof", "folded_root", "verified"])
