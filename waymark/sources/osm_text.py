"""Read raw OSM XML files as numbered text lines.

``spark.read.text`` splits large files across tasks but yields no line numbers.
Within one split, rows arrive in file order, so ``monotonically_increasing_id``
orders them; a table with one row per split (its row count and first id) gives each
split its offset in the file.  Line numbers are then exact and 1-based without any
window over a whole file.  The numbered lines are saved to the checkpoint folder so
that ids are computed once: a recomputed task could otherwise be packed differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waymark.operators.joins import join_checked
from waymark.session import ensure_checkpoint_dir


def read_osm_text(spark: SparkSession, path: str, max_split_bytes: int | None = None) -> DataFrame:
    """file_name, line_no, line for every line of the text files under ``path``."""
    ensure_checkpoint_dir(spark)
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key, None)
    if max_split_bytes is not None:
        spark.conf.set(key, str(max_split_bytes))
    try:
        # eager: the splits are planned and the ids fixed while the setting holds
        raw = (spark.read.option("lineSep", "\n").text(path)
               .select(F.col("_metadata.file_path").alias("file_name"),
                       F.col("_metadata.file_block_start").alias("split_start"),
                       F.monotonically_increasing_id().alias("_row"),
                       F.regexp_replace("value", r"\r\z", "").alias("line"))
               .checkpoint(eager=True))
    finally:
        if max_split_bytes is not None:
            if before is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, before)
    splits = raw.groupBy("file_name", "split_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    in_file = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(in_file), F.lit(0)))
    numbered = join_checked(raw, offsets.select("file_name", "split_start", "_first", "_offset"),
                            ["file_name", "split_start"])
    return numbered.select("file_name",
                           (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("bigint").alias("line_no"),
                           "line")
