"""Exact vector search against brute force; all vectors are made up."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from waymark.llm import vector_search

SCHEMA = "vec_id bigint, embedding array<float>, rank int, score string"


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 150)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 7)
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 0.2, (400, 12)).astype(np.float32)
    vectors[50:120] = vectors[50]  # ties
    table = [(i, v.tolist(), 0, "") for i, v in enumerate(vectors)]
    odd = [(1000, None, 0, ""), (1020, [None] * 12, 0, ""), (1040, [float("nan")] * 12, 0, ""), (1060, [float("inf")] * 12, 0, ""),
           (1080, [1.0, 2.0], 0, "")]
    found = vector_search.top_k(spark.createDataFrame(table + odd, SCHEMA), F.col("vec_id") % 20 == 0, k=20).collect()
    whole = np.floor(64 * vectors.astype(float)).astype(int)
    want = []
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        others = [i for i in np.lexsort((np.arange(400), -scores)).tolist() if i != q][:20]
        want += [(q, rank, i, int(scores[i])) for rank, i in enumerate(others, 1)]
    assert sorted(map(tuple, found)) == want


def test_repeated_queries(spark):
    """Copies of a query neither repeat its neighbours nor push them out."""
    vectors = np.random.default_rng(1).normal(0, 0.2, (300, 8)).astype(np.float32)
    vectors[0] *= 4  # its own rows score highest
    table = [(i, v.tolist(), 0, "") for i, v in enumerate(vectors)]
    once = vector_search.top_k(spark.createDataFrame(table, SCHEMA), F.col("vec_id") == 0, k=10).collect()
    often = vector_search.top_k(spark.createDataFrame(table + table[:1] * 40, SCHEMA), F.col("vec_id") == 0, k=10).collect()
    assert len({r.vec_id for r in once}) == 10 and sorted(often) == sorted(once)


def test_no_vectors(spark):
    assert vector_search.top_k(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 20 == 0).collect() == []
