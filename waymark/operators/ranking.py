"""Total orders, top-k and ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order(by: str, tie: Sequence[str]) -> list[Column]:
    """Descending on ``by`` (nulls last), then ascending on each tie column."""
    return [F.col(by).desc_nulls_last(), *[F.col(t).asc_nulls_last() for t in tie]]


def top_k(df: DataFrame, by: str, n: int, tie: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in a total order.  Planned as TakeOrderedAndProject: each
    task keeps its own n best rows, so only n rows per task reach the final merge."""
    return df.orderBy(*order(by, tie)).limit(n)


def rank_all(df: DataFrame, by: str, tie: Sequence[str], name: str = "rank") -> DataFrame:
    """Unique, consecutive 1-based ranks over the whole frame.

    A global ``row_number`` would pull every row into one task.  Instead the frame is
    range-partitioned on the order (sampled, balanced bounds), sorted within each
    partition and saved to the checkpoint folder; a row's rank is its position in its
    partition plus the sizes of all earlier partitions, taken from a table with one
    row per partition.  The order is total, so ranks are deterministic."""
    from waymark.session import ensure_checkpoint_dir

    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = order(by, tie)
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    offsets = sizes.select(
        "_part", "_first",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    # offsets has one row per shuffle partition: a proven small broadcast
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("bigint"))
            .drop("_part", "_row", "_first", "_offset"))
