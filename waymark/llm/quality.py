"""Text quality learned from good examples and unlabelled text.

Trusted good documents are known, bad ones are not: the web text beside them is a mixture.  With
the share of good text in that mixture (the class prior) estimated, the risk on bad text is the
risk on the mixture less the good part of it.  A fit may push this difference below zero, which
means it overfits; the non-negative estimator then steps back instead (Kiryo et al., 2017).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.llm.toxicity import sigmoid
from waymark.llm.words import map_texts

UPPER, DIGITS = bytes(range(65, 91)), b"0123456789"
MARKS, SYMBOLS, BARS = b"!?", b"#*$%&<>=+~^@\\_{}[]", b"|"
SENTENCE = re.compile(rb"[.!?](?:\s|$)")


def features(data: bytes) -> list[float]:
    """Shares of odd characters and repetition in a text; all zero when it is empty."""
    words = data.split()
    if not words:
        return [0.0] * 9
    n, chars = len(words), len(data)
    share = lambda kind: (chars - len(data.translate(None, kind))) / chars
    lines = [line for line in data.split(b"\n") if line.strip()]
    return [share(UPPER), share(DIGITS), share(MARKS), share(SYMBOLS), share(BARS),
            sum(map(bytes.__eq__, words, words[1:])) / n, (1 - len(set(words)) / n) / (1 + np.log(n)),
            1 - len(set(lines)) / len(lines), len(SENTENCE.findall(data)) / n]


@dataclass
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        return sigmoid(self.place(rows) @ self.weights + self.bias)

    def place(self, rows: np.ndarray) -> np.ndarray:
        """Distances from typical good text, with squares, so that either side can count as bad."""
        z = np.clip((rows - self.centre) / self.scale, -6, 6)
        return np.hstack([z, z ** 2 / 6])


def class_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good text in the mixture: the least ratio, over score thresholds, of the part of
    the mixture above it to the part of the good text above it."""
    cuts = np.quantile(good, np.linspace(0.05, 0.9, 18))
    ratios = [(mixed >= c).mean() / (good >= c).mean() for c in cuts]
    return float(np.clip(min(ratios), 0.05, 0.99))


def fit(good: np.ndarray, mixed: np.ndarray, steps: int = 400, rate: float = 0.03) -> QualityModel:
    """Minimise the non-negative unbiased logistic risk; the first half of the steps separates good
    from mixed text to estimate the prior."""
    if not len(good) or not len(mixed):
        return QualityModel(np.zeros(9), np.ones(9), np.zeros(18), 0.0)
    model = QualityModel(np.median(good, axis=0), good.std(axis=0) + 1e-3, np.zeros(18), 0.0)
    p, u = model.place(good), model.place(mixed)

    def descend(prior: float | None) -> None:
        w, m, s = np.zeros(19), np.zeros(19), np.zeros(19)
        grad_of = lambda x, target: np.append(x.T @ (sigmoid(x @ w[:-1] + w[-1]) - target), (sigmoid(x @ w[:-1] + w[-1]) - target).sum()) / len(x)
        for step in range(1, steps + 1):
            if prior is None:
                grad = grad_of(p, 1) + grad_of(u, 0)
            else:
                loss = lambda x: np.logaddexp(0, x @ w[:-1] + w[-1]).mean()
                bad = grad_of(u, 0) - prior * grad_of(p, 0)
                grad = prior * grad_of(p, 1) + bad if loss(u) >= prior * loss(p) else -bad
            grad[:-1] += 1e-3 * w[:-1]
            m += 0.1 * (grad - m)
            s += 0.01 * (grad ** 2 - s)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
        model.weights, model.bias = w[:-1], float(w[-1])

    descend(None)
    descend(class_prior(model.score(good), model.score(mixed)))
    return model


def learn(docs: DataFrame, good: DataFrame, mixed: DataFrame) -> QualityModel:
    """Fit on the texts of two bounded samples of doc_id: trusted good documents and any others."""
    def run(pairs: Iterator[tuple[object, bytes]]) -> Iterator[tuple]:
        for doc_id, data in pairs:
            yield doc_id, features(data)

    picks = good.select("doc_id", F.lit(True).alias("good")).unionByName(mixed.select("doc_id", F.lit(False).alias("good")))
    texts = docs.select("doc_id", "text").join(F.broadcast(picks.select("doc_id")), "doc_id", "left_semi")
    rows = map_texts(texts, run, "doc_id bigint, x array<double>").join(F.broadcast(picks), "doc_id").toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    pick = lambda part: np.array(part["x"].tolist(), float).reshape(-1, 9)
    return fit(pick(rows[rows["good"]]), pick(rows[~rows["good"]]))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and ``score`` (0 to 1) of every whole text; null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(pairs: Iterator[tuple[object, bytes]]) -> Iterator[tuple]:
        rows = [(doc_id, features(data)) for doc_id, data in pairs]
        if rows:
            yield from zip([i for i, _ in rows], shared.value.score(np.array([x for _, x in rows])).tolist(), strict=True)

    return map_texts(docs, run, "doc_id bigint, score double")
