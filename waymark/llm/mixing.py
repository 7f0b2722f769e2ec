"""Mixing sources to target weights by systematic sampling.

Every source has a target number of words.  Each of its documents is expected ``target /
source words`` times; these expectations are added up in a fixed order, shifted by one random
offset, and a document is emitted once for every whole number that its own share crosses.  A
source's documents are ordered by size, so the copies are spread evenly over short and long
ones and the words taken come near the target.

The order is cut into small cells (source, size class, hash of the document).  A table with one
row per cell gives the running total before each, so no task has to see a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from waymark.llm.words import word_count
from waymark.operators.joins import join_checked
from waymark.session import work_path

CELL_ROWS = 20_000
CLASSES_PER_DOUBLING = 16


def target_words(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: float = 3.0) -> DataFrame:
    """Add ``target`` to a table of (source, source_size).

    Sources in code-point order, null last, get the weights in turn and share the sum of all
    sizes by them.  No target exceeds ``most_copies`` times its source's size; what is cut off is
    shared among the others by weight, until none is above.

    The sources that are cut off are those with the smallest size per weight.  Running sums in that
    order give, for each source, the level at which it and all later ones would share what the
    earlier ones left; the highest level that its source can bear is the final one.
    """
    # one row per source; the running sums are over that small table
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    everything = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    cap = F.lit(float(most_copies)) * F.col("source_size")
    rise = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    upto = rise.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (weighted.withColumn("cap", cap)
              .withColumn("free", F.sum("source_size").over(everything) - (F.sum("cap").over(upto) - F.col("cap")))
              .withColumn("open", F.sum("weight").over(everything) - (F.sum("weight").over(upto) - F.col("weight"))))
    # words per weight for this source and all after it, once those before it are capped
    level = F.col("free") / F.col("open")
    shared = (ranked.withColumn("level", level)
              .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)))
    return shared.select("source", "source_size",
                         F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))


def mix(docs: DataFrame, size: Column | None = None, weights: Sequence[float] = (5, 2, 1),
        most_copies: float = 3.0, seed: int = 17) -> DataFrame:
    """For every row of ``docs``: ``row`` (its columns, in a struct, so that none can clash), ``size``
    in words, ``source_size``, its source's ``target`` and ``copies``, how often the mix takes it.

    ``size`` defaults to the number of words in ``text``.  Repeated rows count as documents of their
    own, and documents without words are drawn like others of their source.  An empty table gives an
    empty result.  Reruns agree: the offsets and the order depend on the data and ``seed`` only."""
    spark = docs.sparkSession
    size = word_count(F.col("text")) if size is None else size.cast("bigint")
    # an array can hold a null and still be joined on
    content = F.xxhash64(F.lit(seed), *[docs[f"`{f.name}`"] for f in docs.schema if isinstance(f.dataType, AtomicType)])
    name = F.array("source").alias("name")
    key = F.when(F.col("doc_id").isNull(), content).otherwise(F.xxhash64("doc_id", F.lit(seed))).alias("key")
    size_class = F.floor(F.log2(F.greatest(size, F.lit(1)).cast("double")) * CLASSES_PER_DOUBLING).cast("int").alias("class")

    path = work_path(spark, "sizes")
    docs.select(name, key, size_class, size.alias("size")).write.parquet(path)
    sizes = spark.read.parquet(path)
    classes = sizes.groupBy("name", "class").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
    targets = target_words(classes.groupBy(F.element_at("name", 1).alias("source")).agg(F.sum("size").alias("source_size")),
                           weights, most_copies)
    targets = targets.select(F.array("source").alias("name"), "source_size", "target")
    cells = classes.select("name", "class", F.ceil(F.col("n") / CELL_ROWS).alias("cells"))
    cell = F.pmod("key", "cells").alias("cell")

    before = Window.partitionBy("name").orderBy("class", "cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (join_checked(sizes, cells, ["name", "class"]).groupBy("name", "class", "cells", cell).count()
               .withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
               .join(targets, "name").drop("count"))  # one row per cell

    rows = docs.select(F.struct("*").alias("row"), name, key, size_class, size.alias("size"), content.alias("content"))
    placed = join_checked(join_checked(rows, cells, ["name", "class"]).withColumn("cell", cell).drop("cells"),
                          offsets.drop("cells"), ["name", "class", "cell"])
    rank = F.row_number().over(Window.partitionBy("name", "class", "cell").orderBy("size", "key", "content")) + F.col("before")
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    shift = F.pmod(F.xxhash64("name", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    copies = F.floor(F.col("rank") * F.col("each") + F.col("shift")) - F.floor((F.col("rank") - 1) * F.col("each") + F.col("shift"))
    return (placed.withColumns({"rank": rank, "each": each, "shift": shift})
            .select("row", "size", "source_size", "target", copies.cast("int").alias("copies")))
