"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weight of each term.  A factorization machine also gives each term a
short vector, and the product of two vectors says what the two terms mean together: an insult
next to the mention of a group weighs more than both apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.llm.words import hashes, map_texts

BUCKETS = 1 << 20
BLOCK_TERMS = 512
EDGES = b".,;:!?\"'()[]{}*#$%&|<>"


def term_buckets(data: bytes) -> np.ndarray:
    """Distinct buckets of a text's terms: lower-case words, and the first five bytes of longer
    ones, which many forms of one word share."""
    words = {w.strip(EDGES) for w in set(data.lower().split())}
    return np.unique(hashes([*words, *{w[:5] + b"-" for w in words if len(w) > 5}]) & np.uint64(BUCKETS - 1)).astype(np.int64)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class FactorizationMachine:
    buckets: np.ndarray  # the terms that count, ascending
    bias: float
    weights: np.ndarray
    factors: np.ndarray  # a row per term

    def score(self, terms: np.ndarray) -> float:
        at = np.searchsorted(self.buckets, terms)
        found = at[self.buckets[np.minimum(at, len(self.buckets) - 1)] == terms] if len(self.buckets) else at[:0]
        v = self.factors[found]
        pairs = 0.5 * (v.sum(axis=0) ** 2 - (v ** 2).sum(axis=0)).sum()
        return float(sigmoid(np.array(self.bias + self.weights[found].sum() + pairs)))


def matrix(owner: np.ndarray, code: np.ndarray, n_rows: int, chosen: np.ndarray, n_terms: int) -> np.ndarray:
    """A row per text and a column per chosen term, 1 where the text has it."""
    column = np.full(n_terms, -1)
    column[chosen] = np.arange(len(chosen))
    x, used = np.zeros((n_rows, len(chosen)), np.float32), column[code] >= 0
    x[owner[used], column[code[used]]] = 1
    return x


def telling_pairs(owner: np.ndarray, code: np.ndarray, counts: np.ndarray, labels: np.ndarray, least: int) -> np.ndarray:
    """Terms that tell the labels apart together with another one, beyond what both say alone.

    Pairs count if at least ``least`` texts hold both and chance would hardly give such a pair among all.  Terms are
    compared in blocks, which bounds the memory."""
    often = np.flatnonzero(counts >= least)
    used = np.flatnonzero((counts >= least)[code])
    used = used[np.argsort(code[used], kind="stable")]
    texts, columns = owner[used].astype(np.int32), np.repeat(np.arange(len(often), dtype=np.int32), counts[often].astype(int))
    mean, marked = np.float32(labels.mean()), np.flatnonzero(labels)
    rest, chance = (labels - mean).astype(np.float32), np.float32(4 * np.log(len(often) + 1) * labels.var())
    alone = (np.bincount(columns, rest[texts], len(often)) / counts[often]).astype(np.float32)
    telling = np.zeros(len(often), bool)

    def block(start: int) -> np.ndarray:
        low, high = np.searchsorted(columns, [start, start + BLOCK_TERMS])
        x = np.zeros((len(labels), min(BLOCK_TERMS, len(often) - start)), np.float32)
        x[texts[low:high], columns[low:high] - start] = 1
        return x

    for i in range(0, len(often), BLOCK_TERMS):
        x = block(i)
        x_marked = x[marked]
        for j in range(i, len(often), BLOCK_TERMS):
            y = block(j)
            both = x.T @ y
            beyond = x_marked.T @ y[marked] - both * (mean + alone[i:i + BLOCK_TERMS, None] + alone[j:j + BLOCK_TERMS])
            found = (both >= least) & (beyond ** 2 > chance * both)
            if i == j:
                np.fill_diagonal(found, False)
            telling[i:i + BLOCK_TERMS] |= found.any(axis=1)
            telling[j:j + BLOCK_TERMS] |= found.any(axis=0)
    return often[telling]


def fit(terms: list[np.ndarray], labels: np.ndarray, most_terms: int = 2048, least_pairs: float = 0.01, rank: int = 4,
        steps: int = 300, rate: float = 0.05, decay: float = 1e-4) -> FactorizationMachine:
    """Fit with Adam over all rows, on the ``most_terms`` terms that tell the labels apart best alone and on all that do so
    in pairs found in a share of ``least_pairs`` of the texts or more."""
    n_pos, n_neg = labels.sum(), len(labels) - labels.sum()
    prior = float(np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3))
    if not n_pos or not n_neg:  # nothing to tell apart: everything gets the prior
        return FactorizationMachine(np.empty(0, np.int64), np.log(prior / (1 - prior)), np.empty(0), np.empty((0, rank)))
    flat, owner = np.concatenate(terms), np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    buckets, code = np.unique(flat, return_inverse=True)
    pos = np.bincount(code, labels[owner], len(buckets))
    neg = np.bincount(code, minlength=len(buckets)) - pos
    p, q = (pos + 0.5) / (n_pos + 1), (neg + 0.5) / (n_neg + 1)
    clear = np.abs(np.log(p / q)) / np.sqrt(1 / (pos + 0.5) + 1 / (neg + 0.5))
    paired = telling_pairs(owner, code, pos + neg, labels, max(32, int(least_pairs * len(terms))))
    chosen = np.union1d(np.argsort(-clear, kind="stable")[:most_terms], paired)
    x = matrix(owner, code, len(terms), chosen, len(buckets))

    rng = np.random.default_rng(0)
    bias = np.array([np.log(prior / (1 - prior))], np.float32)
    params = [bias, np.zeros(len(chosen), np.float32), rng.normal(0, 0.01, (len(chosen), rank)).astype(np.float32)]
    first, second = ([np.zeros_like(a) for a in params] for _ in range(2))
    for step in range(1, steps + 1):
        bias, w, v = params
        xv = x @ v
        logits = bias + x @ w + 0.5 * ((xv ** 2).sum(axis=1) - x @ (v ** 2).sum(axis=1))
        g = ((sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        gx = g @ x
        grads = [g.sum(keepdims=True), gx + decay * w, x.T @ (g[:, None] * xv) - gx[:, None] * v + decay * v]
        for a, grad, m, s in zip(params, grads, first, second, strict=True):
            m += 0.1 * (grad - m)
            s += 0.01 * (grad ** 2 - s)
            a -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    bias, w, v = params
    return FactorizationMachine(buckets[chosen], float(bias[0]), w, v)


def learn(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """Fit on the texts of ``labels`` (doc_id, label), a bounded sample of labelled rows."""
    def run(pairs: Iterator[tuple[object, bytes]]) -> Iterator[tuple]:
        for doc_id, data in pairs:
            yield doc_id, term_buckets(data).astype("<i4").tobytes()

    texts = docs.select("doc_id", "text").join(F.broadcast(labels.select("doc_id")), "doc_id", "left_semi")
    rows = map_texts(texts, run, "doc_id bigint, terms binary").join(F.broadcast(labels), "doc_id").toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    return fit([np.frombuffer(t, "<i4").astype(np.int64) for t in rows["terms"]], rows["label"].to_numpy(np.float32))


def score(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """doc_id and ``score`` (0 to 1) of every whole text; null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(pairs: Iterator[tuple[object, bytes]]) -> Iterator[tuple]:
        for doc_id, data in pairs:
            yield doc_id, shared.value.score(term_buckets(data))

    return map_texts(docs, run, "doc_id bigint, score double")
