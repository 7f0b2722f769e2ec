"""From raw documents to token ids: the stages of the training-data pipeline, in order.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet
and read again as the next stage's ``docs``.  Filters learn from the tables in ``folder`` and
judge ``docs``.  Rows that share a doc_id are judged alike; rows without one are judged by their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.llm import jobs, mixing, ngram_join
from waymark.llm.words import WORD, read_documents
from waymark.operators.joins import join_checked
from waymark.session import work_path


def known_id() -> Column:
    """The doc_id, or for a row without one an id made from its text, from 2^62 on: above those in use."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62))


def identified(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", known_id())


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rejected ids, which are those of ``identified(docs)``."""
    rejected = rejected.select(F.col("doc_id").alias("known_id")).distinct()
    rows = docs.select(known_id().alias("known_id"), F.struct("*").alias("row"))  # no column of docs can clash
    return join_checked(rows, rejected, "known_id", "left_anti").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that the factorization machine calls toxic."""
    return without(docs, jobs.scored_toxicity(spark, identified(docs), folder).where("predicted = 1"))


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that the quality model rejects."""
    return without(docs, jobs.scored_quality(spark, identified(docs), folder).where("predicted = 0"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows without an id come after all others, and of those with equal text one is kept."""
    groups = ngram_join.near_duplicates(identified(docs))
    by_text = F.col("doc_id").isNull() & F.coalesce(F.col("text").rlike(WORD), F.lit(False))
    single = docs.where(~by_text).unionByName(docs.where(by_text).dropDuplicates(["text"]))
    return without(single, groups.where(F.col("component_id") != F.col("doc_id")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes near its share of the words."""
    drawn = mixing.mix(docs).where("copies > 0")
    return drawn.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document, with digests of them and of the text they decode to."""
    return jobs.encoded(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_poor),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; the result of the last one."""
    docs = read_documents(spark, folder)
    for _, stage in STAGES:
        path = work_path(spark, "stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
