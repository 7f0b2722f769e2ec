"""Joining text on few edits.

Two texts within ``edits`` insertions, deletions and substitutions have a text in common that each gives by
deleting at most that many characters; the same holds for their first ``PREFIX`` characters.  Deleting
from both sides therefore finds every pair, and an equality join brings them together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX = 16  # longer ones tell more texts apart, at a cost that grows with its power ``edits``


def deletions(text: Column, edits: int, prefix: int = PREFIX) -> Column:
    """Hashes of the first characters of ``text`` with up to ``edits`` of them deleted."""
    found = F.array(F.substring(text, 1, prefix))
    for _ in range(edits):
        shorter = F.transform(found, lambda t: F.transform(
            F.filter(F.sequence(F.lit(1), F.char_length(t) + 1), lambda i: i <= F.char_length(t)),
            lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.char_length(t)))))
        found = F.array_distinct(F.concat(found, F.flatten(shorter)))
    return F.transform(found, lambda t: F.xxhash64(t))


def within_edits(left: DataFrame, left_key: str, right: DataFrame, right_key: str, edits: int = 2) -> DataFrame:
    """Pairs of rows whose keys are at most ``edits`` edits of one code point apart, with their ``distance``.

    Both sides hold distinct texts; columns must not share names.  Null keys match nothing."""
    own = left.select("*", F.explode(F.array_distinct(deletions(F.col(left_key), edits))).alias("part"))
    other = right.select("*", F.explode(F.array_distinct(deletions(F.col(right_key), edits))).alias("part"))
    near = F.abs(F.char_length(left_key) - F.char_length(right_key)) <= edits
    distance = F.levenshtein(left_key, right_key, edits)
    met = own.join(other, "part").where(near).drop("part")
    return met.withColumn("distance", distance).where(F.col("distance") >= 0).distinct()
