"""Byte-level byte-pair encoding of a corpus by replaying merges, and decoding.

A vocabulary is a list of byte strings with ranks.  A word starts as single bytes; the
neighbours whose joined bytes have the lowest rank are merged until no neighbours can be.
Instead of doing that word by word, all distinct words of a task lie in one array and an
inverted index leads from each merge to the positions where it applies.  Merges are applied
in rank order, each to all its positions at once, and only the touched neighbours are looked
up again.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.llm.units import Numbers, PartEncoder, Rows, portions

# The split pattern published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.iinfo(np.int32).max


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """Replays the merges of a vocabulary over many words."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.base = max(ranks.values()) + 2  # one id more than there are, for the gap between words
        pairs = {ranks[t[:i]] * self.base + ranks[t[i:]]: rank
                 for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int32)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of merging each pair of ids; NONE where the vocabulary has no such token."""
        pair = left.astype(np.int64) * self.base + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], NONE).astype(np.int32)

    def __call__(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one word after the other, and the number of ids of each."""
        if not words:
            return np.empty(0, np.int32), np.empty(0, np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes + 1)  # a gap follows each word
        gap = self.base - 1
        ids = np.full(ends[-1] + 1, gap, np.int32)
        inside = np.ones(ends[-1] + 1, bool)
        inside[ends - 1] = inside[-1] = False
        ids[inside] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        after, before = (np.arange(k, len(ids) + k, dtype=np.int32) for k in (1, -1))
        after[-1] = len(ids) - 1
        alive = inside
        due = np.full(len(ids), NONE, np.int32)  # the merge that the token here and the next one wait for
        due[:-1] = self.rank_of(ids[:-1], ids[1:])

        index: dict[int, list[np.ndarray]] = defaultdict(list)
        queue: list[int] = []

        def add(positions: np.ndarray) -> None:
            order = positions[np.argsort(due[positions], kind="stable")]
            ranks = due[order]
            order, ranks = order[: (n := np.searchsorted(ranks, NONE))], ranks[:n]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            for rank, group in zip(ranks[np.append(0, cuts)].tolist() if n else [], np.split(order, cuts), strict=False):
                if rank not in index:
                    heapq.heappush(queue, rank)
                index[rank].append(group)

        add(np.arange(len(ids)))
        while queue:
            rank = heapq.heappop(queue)
            groups = index.pop(rank)
            at = groups[0] if len(groups) == 1 else np.unique(np.concatenate(groups))
            at = at[due[at] == rank]
            if len(at) > 1:  # of overlapping pairs the left one wins: every second one in a chain
                number = np.arange(len(at))
                chained = np.append(False, after[at[:-1]] == at[1:])
                at = at[(number - np.maximum.accumulate(np.where(chained, 0, number))) % 2 == 0]
            gone = after[at]
            following = after[gone]
            ids[at], alive[gone], due[gone] = rank, False, NONE
            after[at], before[following] = following, at
            touched = np.concatenate([at, before[at]])
            touched = np.unique(touched[touched >= 0])
            due[touched] = self.rank_of(ids[touched], ids[after[touched]])
            add(touched)

        found = np.diff(np.append(0, np.cumsum(alive))[ends], prepend=0)
        return ids[alive], found


@lru_cache(maxsize=1)  # a worker process keeps it for its next task
def part_encoder(vocabulary: tuple[tuple[bytes, int], ...], pattern: str) -> PartEncoder:
    merges, split = Merges(dict(vocabulary)), regex.compile(pattern).findall

    def encode(new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        cut = [split(part) for part in new]
        numbers, rows = Numbers(), Rows()
        coded = numbers.of([word for words in cut for word in words])
        rows.add(*merges([word.encode() for word in numbers.new]))
        ends = np.cumsum(np.fromiter(map(len, cut), np.int64, len(cut)))
        return rows.take(coded), np.diff(np.append(0, np.cumsum(rows.sizes[coded]))[ends], prepend=0)

    return PartEncoder(encode, max_parts=200_000)


Batches = Iterator[pa.RecordBatch]
Vocabulary = Broadcast[tuple[tuple[bytes, int], ...]]


def encoding(vocabulary: Vocabulary, pattern: str) -> Callable[[Batches], Batches]:
    """What a task does to turn (doc_id, text) into (doc_id, ids)."""
    def run(batches: Batches) -> Batches:
        encode = part_encoder(vocabulary.value, pattern)
        for batch in (portion for batch in batches for portion in portions(batch)):
            ids = encode(t.as_py() or "" for t in batch.column(1))
            offsets = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *ids]))],
                names=["doc_id", "ids"])

    return run


def decoding(vocabulary: Vocabulary) -> Callable[[Batches], Batches]:
    """What a task does to add ``decoded`` to (doc_id, ids)."""
    def run(batches: Batches) -> Batches:
        tokens = {rank: token for token, rank in vocabulary.value}
        for batch in batches:
            texts = [b"".join(map(tokens.__getitem__, x.values.to_numpy().tolist() if x.is_valid else [])) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             names=["doc_id", "ids", "decoded"])

    return run


def share(df: DataFrame, ranks: dict[bytes, int]) -> Vocabulary:
    return df.sparkSession.sparkContext.broadcast(tuple(ranks.items()))  # the vocabulary: a fixed size


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """doc_id and ``ids`` (array of int) of every whole text; null and empty text has none."""
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        encoding(share(docs, ranks), pattern), "doc_id bigint, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for."""
    return encoded.select("doc_id", "ids").mapInArrow(
        decoding(share(encoded, ranks)), "doc_id bigint, ids array<int>, decoded binary")


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """``decode_ids`` of ``encode_texts``, with one Python worker a task instead of two."""
    vocabulary = share(docs, ranks)
    encode, decode = encoding(vocabulary, pattern), decoding(vocabulary)
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        lambda batches: decode(encode(batches)), "doc_id bigint, ids array<int>, decoded binary")
