"""Stages of the training-data pipeline on the smallest tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import sf_dir
from waymark.llm import bpe
from waymark.llm.words import read_documents


def test_the_last_stage_holds_the_token_ids(spark):
    folder = sf_dir("sf0.001")
    docs = read_documents(spark, folder).limit(20).cache()
    tokens = {rank: token for token, rank in bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).items()}
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    found = corpus_pipeline.encode(spark, docs, folder).collect()
    assert {r.doc_id: b"".join(tokens[i] for i in r.ids) for r in found} == texts
    assert all(r.n_tokens == len(r.ids) for r in found)


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_toxic, corpus_pipeline.drop_poor, corpus_pipeline.drop_near_copies])
def test_filters_judge_documents_without_an_id(spark, stage):
    folder = sf_dir("sf0.001")
    docs = read_documents(spark, folder)
    docs = docs.unionByName(docs.where("doc_id % 10 = 0").withColumn("doc_id", F.col("doc_id") + 1_000_000))  # exact copies
    nameless = docs.withColumn("doc_id", F.lit(None).cast("bigint"))
    kept, found = stage(spark, docs, folder).collect(), stage(spark, nameless, folder).collect()
    assert len(found) == len(kept) < docs.count() and {r.doc_id for r in found} == {None}
    if stage is not corpus_pipeline.drop_near_copies:  # there, which one of a group stays depends on the ids
        assert sorted(r.text or "" for r in found) == sorted(r.text or "" for r in kept)


def test_filters_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (None, "c", 30)], "doc_id long, text string, known_id int")
    kept = corpus_pipeline.without(docs, docs.where("doc_id = 2"))
    assert kept.columns == docs.columns and sorted(r.known_id for r in kept.collect()) == [10, 30]


def test_all_stages_in_turn(spark):
    folder = sf_dir("sf0.001")
    docs = read_documents(spark, folder)
    found = corpus_pipeline.run(spark, folder)
    assert 0 < found.groupBy("doc_id").count().where("count <= 3").count() == found.select("doc_id").distinct().count()
    assert found.join(docs, "doc_id", "left_anti").count() == 0
