"""Language identification by cross-parsing.

A suffix automaton of sample text accepts every substring of it.  A text is parsed from left to
right into phrases, each the longest match with the sample; text in the sample's language needs
the fewest.  The automata are tables, so a task parses thousands of text segments side by side.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waymark.llm.units import portions
from waymark.operators.joins import join_checked

PAD, GAP, OTHER, FIRST = 0, 1, 2, 3  # codes; letters of the alphabet follow
SEGMENT = 256
UNKNOWN = "und"


def automaton(codes: list[int], alphabet: int) -> np.ndarray:
    """Suffix automaton of ``codes`` as a flat table: entry ``state + code`` is the next state,
    already multiplied by the alphabet's size; 0 means no match.  The root is ``alphabet``."""
    nexts, link, length = [{}, {}], [0, 0], [0, 0]
    last = 1
    for code in codes:
        new = len(nexts)
        nexts.append({})
        length.append(length[last] + 1)
        link.append(1)
        at, last = last, new
        while at and code not in nexts[at]:
            nexts[at][code] = new
            at = link[at]
        if not at:
            continue
        target = nexts[at][code]
        if length[at] + 1 == length[target]:
            link[new] = target
            continue
        copy = len(nexts)
        nexts.append(dict(nexts[target]))
        length.append(length[at] + 1)
        link.append(link[target])
        link[new] = link[target] = copy
        while at and nexts[at].get(code) == target:
            nexts[at][code] = copy
            at = link[at]
    table = np.zeros((len(nexts), alphabet), np.int32)
    for state, steps in enumerate(nexts):
        for code, target in steps.items():
            table[state, code] = target * alphabet
    table[:, PAD] = np.arange(len(nexts)) * alphabet  # padding stays where it is
    return table.ravel()


class Parser:
    """Counts phrases of texts against the automaton of each language."""

    def __init__(self, samples: dict[str, str], letters: int = 60) -> None:
        common = Counter(c for text in samples.values() for c in text.lower() if c.isalpha()).most_common(letters)
        self.codes = np.full(0x110000, GAP, np.uint8)
        self.codes[[i for i in range(0x250) if chr(i).isalpha()]] = OTHER
        self.codes[0x250:] = OTHER
        for i, (letter, _) in enumerate(sorted(common)):
            self.codes[ord(letter)] = FIRST + i
        self.alphabet = FIRST + len(common)
        self.languages = sorted(samples)
        self.tables = [automaton(self.encode(samples[name]).tolist(), self.alphabet) for name in self.languages]
        # a longer sample has longer matches; phrases cost as many bits as point into it
        self.bits = np.log2([len(samples[name]) + 2 for name in self.languages])

    def encode(self, text: str) -> np.ndarray:
        """Codes of the letters, with one GAP for each run of other characters."""
        codes = self.codes[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)]
        return codes[np.append(True, (codes[1:] != GAP) | (codes[:-1] != GAP))] if len(codes) else codes

    def costs(self, texts: list[str]) -> np.ndarray:
        """Bits each text costs in each language, a row per text."""
        coded = [self.encode(t) for t in texts]
        segments = np.array([-(-len(c) // SEGMENT) for c in coded], np.int64)
        lanes = np.zeros((segments.sum(), SEGMENT), np.uint8)
        ends = np.cumsum(segments)
        for c, end, n in zip(coded, ends, segments, strict=True):
            lanes[end - n:end].reshape(-1)[: len(c)] = c
        steps = np.ascontiguousarray(lanes.T)
        out = np.zeros((len(texts), len(self.tables)))
        owner = np.repeat(np.arange(len(texts)), segments)
        for k, table in enumerate(self.tables):
            root = table[self.alphabet:2 * self.alphabet].copy()
            root[root == 0] = self.alphabet
            at = np.full(len(lanes), self.alphabet, np.int32)
            phrases = np.ones(len(lanes), np.int32)
            for codes in steps:
                at = table.take(at + codes)
                ended = at == 0
                phrases += ended
                np.copyto(at, root.take(codes), where=ended)
            out[:, k] = np.bincount(owner, phrases, len(texts)) * self.bits[k]
        return out


def language_samples(docs: DataFrame, per_language: int = 300, chars: int = 40_000) -> dict[str, str]:
    """Whole texts of each non-null ``lang``, of documents in the order of a hash until they hold ``chars``
    characters or are ``per_language`` documents; all that is ever learned from."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    # of many documents only a share is sorted, in which four times as many as needed are expected
    counts = known.groupBy("lang").agg(F.count(F.lit(1)).alias("documents"))
    share = F.lit(4.0 * per_language) / F.col("documents") * (1 << 30)
    some = join_checked(known.select("lang", "doc_id", "text", place.alias("place")), counts, "lang").where(F.col("place") < share)
    order = Window.partitionBy("lang").orderBy("place", "doc_id", "text")
    length = F.sum(F.char_length("text")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    rows = (some.withColumns({"row": F.row_number().over(order), "before": F.coalesce(length, F.lit(0))})
            .where((F.col("row") <= per_language) & (F.col("before") < chars)).select("lang", "row", "text").collect())
    samples: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.row)):
        samples.setdefault(row.lang, []).append(row.text)
    return {name: "\n".join(texts) for name, texts in samples.items()}


def identify(docs: DataFrame, samples: dict[str, str]) -> DataFrame:
    """doc_id, lang_pred and score of every whole text.

    ``score`` is the lead over the second-best language, 0 to 1.  Text that is null or has no
    letter is ``und`` with score 0, and so is all text when there are no samples.  Equal costs go
    to the first language by name."""
    shared = docs.sparkSession.sparkContext.broadcast(samples)  # bounded by language_samples

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = Parser(shared.value)
        for whole in batches:
            for batch in portions(whole):
                texts = [t or "" for t in batch.column(1).to_pylist()]
                known = np.array([bool(parser.tables) and any(map(str.isalpha, t)) for t in texts], bool)
                names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
                if known.any():
                    costs = parser.costs([t for t, k in zip(texts, known, strict=True) if k])
                    names[known] = np.array(parser.languages, object)[costs.argmin(axis=1)]
                    best = np.sort(costs, axis=1)
                    scores[known] = 1 - best[:, 0] / best[:, 1] if best.shape[1] > 1 else 1.0
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)],
                                                 names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, lang_pred string, score double")
