"""Flat tag tables and per-key / per-value tallies over current elements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.operators.joins import bounded

from waymark.functions.tags import has_key
from waymark.operators.current import KINDS, current_tagged
from waymark.sources.tables import Extract

EXACT_BELOW = 150  # sketches of up to 100 values stay well below


def explode_tags(elements: DataFrame) -> DataFrame:
    """One row per tag entry of ``(element_type, id, tags)`` rows: element_type, id,
    pos (0-based), k, v.  Untagged elements give no row; a repeated key gives several."""
    return elements.select(
        "element_type", "id", F.posexplode("tags").alias("pos", "tag")
    ).select("element_type", "id", F.col("pos").cast("int").alias("pos"),
             F.col("tag.k").alias("k"), F.col("tag.v").alias("v"))


def flatten_tags(extract: Extract, kinds: Sequence[str] = KINDS) -> DataFrame:
    """The flat tags table of the current extract."""
    return explode_tags(current_tagged(extract, kinds=kinds))


def key_entries(extract: Extract, key: str, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Tag entries with exactly this key over current elements of ``kinds``.

    Elements are pre-filtered on the key before the version merge (candidate-first),
    so only elements that ever carried the key are shuffled."""
    elements = current_tagged(extract, has_key(key), kinds=kinds)
    return explode_tags(elements).where(F.col("k") == F.lit(key))


def value_counts(entries: DataFrame, out_value: str = "value", out_count: str = "n_tags") -> DataFrame:
    """Number of entries per value (null and '' are values of their own)."""
    return entries.groupBy(F.col("v").alias(out_value)).agg(F.count(F.lit(1)).alias(out_count))


def tag_key_stats(tags: DataFrame) -> DataFrame:
    """Per key: entries, distinct carrying elements and distinct non-null values.

    The two distinct counts are computed as two small aggregations over
    (k, element) and (k, v) pairs and joined on k, instead of one aggregate with two
    ``count(distinct)`` (which would expand every row once per distinct column)."""
    per_element = (tags.groupBy("k", "element_type", "id").agg(F.count(F.lit(1)).alias("n"))
                   .groupBy("k").agg(F.sum("n").alias("n_tags"), F.count(F.lit(1)).alias("n_elements")))
    per_value = (tags.where(F.col("v").isNotNull()).groupBy("k", "v").agg(F.lit(1).alias("one"))
                 .groupBy("k").agg(F.count(F.lit(1)).alias("n_values")))
    return (per_element.join(per_value, per_element["k"].eqNullSafe(per_value["k"]), "left")
            .select(per_element["k"], F.col("n_tags").cast("bigint"), F.col("n_elements").cast("bigint"),
                    F.coalesce(F.col("n_values"), F.lit(0)).cast("bigint").alias("n_values")))


def repeated_keys(tags: DataFrame) -> DataFrame:
    """Element and key pairs where the key occurs in two or more entries."""
    return (tags.groupBy("element_type", "id", "k").agg(F.count(F.lit(1)).alias("n_entries"))
            .where(F.col("n_entries") >= 2))


def approx_distinct_values(tags: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null values per key.

    HyperLogLog++ sketches are merged map-side, so the value set of a key with many values is
    never shuffled.  Keys that a sketch puts below EXACT_BELOW are counted exactly, which
    needs at most about that many rows for each."""
    sketched = tags.groupBy("k").agg(F.approx_count_distinct("v", rsd).cast("double").alias("estimate"))
    sketched, is_small = bounded(sketched)
    few = sketched.where(F.col("estimate") < EXACT_BELOW).select("k")
    counted = (tags.where(F.col("v").isNotNull()).join(F.broadcast(few) if is_small else few, "k", "left_semi")
               .select("k", "v").distinct().groupBy("k").agg(F.count(F.lit(1)).cast("double").alias("exact")))
    return sketched.join(counted, "k", "left").select("k", F.coalesce("exact", "estimate").alias("n_values_est"))
