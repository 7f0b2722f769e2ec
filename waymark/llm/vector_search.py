"""Exact top-k inner products by reading sorted lists, without random access.

Each dimension of a block of vectors is a list sorted by value.  For a query the lists are read
from the end that raises its score.  What has been read of a vector bounds its score from both
sides: unread components are no better than the last value read in their list and no worse than
the list's end.  A vector whose upper bound is below the k-th best lower bound cannot qualify;
reading goes on until few vectors are left, whose scores are then worked out in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 16_384
QUERY_ROWS = 1_024
TOGETHER = 64  # queries whose bounds are worked out at once


class SortedLists:
    """A block of integer vectors, with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        # bounds are sums of doubles, which are exact for whole numbers up to 2^53
        self.plain = vectors.astype(np.float64)
        self.lists = np.sort(self.plain, axis=0)
        self.exact = float(np.abs(vectors).max(initial=0)) ** 2 * max(1, vectors.shape[1]) < 2 ** 52
        self.read(1)  # part of each list that was enough for the last queries

    def read(self, eighths: int) -> None:
        """Read so many eighths of each list from either end, and fill in what is unread: with the last value read,
        which it cannot beat, and with the other end of the list, which it cannot fall short of."""
        self.eighths = eighths
        if len(self.ids):
            depth = max(1, len(self.ids) * eighths // 8)
            high, low = self.lists[-depth], self.lists[depth - 1]
            self.most = np.maximum(self.plain, high).T, np.minimum(self.plain, low).T
            self.least = (np.where(self.plain >= high, self.plain, self.lists[0]).T, np.where(self.plain <= low, self.plain, self.lists[-1]).T)

    def candidates(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """For each query, which other vectors can be among the k best."""
        n = len(self.ids)
        others = self.ids != query_ids[:, None]
        if not self.exact or n <= 4 * k:
            return others
        # lists are read from the end that raises the score
        up, down = np.maximum(queries, 0).astype(np.float64), np.minimum(queries, 0).astype(np.float64)
        while True:
            lower = np.where(others, up @ self.least[0] + down @ self.least[1], -np.inf)  # own rows must not raise the bar
            found = (up @ self.most[0] + down @ self.most[1] >= np.partition(lower, n - k, axis=1)[:, n - k, None]) & others
            share = found.mean()
            if share <= 0.5 or self.eighths == 7:
                break
            self.read(self.eighths + 1)
        if share <= 1 / 16 and self.eighths > 1:
            self.read(self.eighths - 1)
        return found

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query, ids and scores of the k best vectors other than its own."""
        found = []
        for query, rows in zip(queries, self.candidates(query_ids, queries, k), strict=True):
            rows = np.flatnonzero(rows)
            scores = (self.plain[rows] @ query.astype(np.float64)).astype(np.int64) if self.exact else self.vectors[rows] @ query
            if len(rows) > k:  # ties at the k-th score stay in until ids decide
                kept = scores >= np.partition(scores, len(rows) - k)[len(rows) - k]
                rows, scores = rows[kept], scores[kept]
            order = np.lexsort((self.ids[rows], -scores))[:k]
            found.append((self.ids[rows[order]], scores[order]))
        return found


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k best vectors for each query.

    Components become ``floor(scale * x)``; the score is their inner product, and ties go to the
    smaller vec_id.  Vectors that are null or hold a null or non-finite component take no part, and
    only vectors of equal length are compared.  A repeated vec_id is a candidate for each of its
    rows, but never for a query of the same id.  A repeated query is searched once; if its rows differ,
    with the smallest vector.

    Queries meet the candidates in blocks of bounded size; each block returns its k best."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = vectors.where(F.col("embedding").isNotNull() & ~odd).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint")).alias("v"), is_query.alias("q"))
    counts = whole.agg(F.count(F.lit(1)).alias("n"), F.count_if("q").alias("q")).first()
    blocks, groups = -(-counts["n"] // BLOCK_ROWS) or 1, -(-counts["q"] // QUERY_ROWS) or 1
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    asked = whole.where("q").select("vec_id", "v", "q", place(groups).alias("g"), spread(blocks).alias("b"))
    held = whole.select("vec_id", "v", F.lit(False).alias("q"), spread(groups).alias("g"), place(blocks).alias("b"))

    def search(table: pa.Table) -> pa.Table:
        size = len(table["v"][0])
        ids, q = table["vec_id"].to_numpy(), table["q"].to_numpy()
        v = table["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), size)
        lists = SortedLists(ids[~q], v[~q])
        # all rows of a query meet every block, so each block picks the same one
        asked = {}
        for i, x in zip(ids[q].tolist(), v[q], strict=True):
            if i not in asked or x.tolist() < asked[i].tolist():
                asked[i] = x
        keys, queries = np.array(list(asked), np.int64), np.array(list(asked.values()), np.int64).reshape(-1, size)
        found = [(i, *best) for start in range(0, len(keys), TOGETHER) for i, best in zip(
            keys[start:start + TOGETHER].tolist(), lists.best(keys[start:start + TOGETHER], queries[start:start + TOGETHER], k), strict=True)]
        join = lambda parts: np.concatenate([np.empty(0, np.int64), *parts])
        return pa.table({"query_id": join([np.full(len(i), query) for query, i, _ in found]),
                         "vec_id": join([i for _, i, _ in found]), "score": join([s for _, _, s in found])})

    best = (asked.unionByName(held).withColumn("size", F.size("v")).groupBy("size", "g", "b")
            .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
