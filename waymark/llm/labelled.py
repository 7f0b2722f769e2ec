"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document, from the checksum of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def sample_labels(labels: DataFrame, label: str, most: int) -> DataFrame:
    """(doc_id, label) of at most ``most`` labelled rows, chosen by hash of the id.  Each task
    keeps its own first rows, so only those meet."""
    rows = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    return rows.select("doc_id", F.col(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
