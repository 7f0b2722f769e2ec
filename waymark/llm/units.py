"""Encoding many texts by encoding each distinct piece of text once.

Byte-level tokenizers first cut text into words with a pattern that never joins characters
across a single space between two visible characters: the space starts the next word.  Text
may therefore be cut before each such space and the parts encoded apart, with the same ids.
Distinct parts are far fewer than parts, so a task encodes each once and copies its ids.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CUT = re.compile(r"(?<=\S)(?= \S)")  # a single space between visible characters


def portions(batch: pa.RecordBatch, most_bytes: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch of (doc_id, text) where its texts exceed ``most_bytes``, so that a worker's memory
    depends on the longest text and not on the batch.  A longer text is a portion of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(ends):
        done = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, done + most_bytes, side="right")))
        yield batch.slice(start, end - start)
        start = end
    pa.default_memory_pool().release_unused()  # a worker process lives on after its task


def parts(text: str) -> list[str]:
    """Cut ``text`` before every space; quick, but only right where spaces stand alone."""
    return CUT.split(text) if "\0" in text else text.replace(" ", "\0 ").split("\0")


def is_loose(part: str) -> bool:
    """Whether blanks at an end of the part may belong with those of its neighbour."""
    return part[-1:].isspace() or part[1:2].isspace()


class Numbers(dict):
    """Gives each new key the next number and remembers the new keys in order."""

    def __init__(self) -> None:
        self.new: list = []

    def __missing__(self, key) -> int:
        self.new.append(key)
        number = len(self)
        self[key] = number
        return number

    def of(self, keys: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, keys), np.int32, len(keys))


class Rows:
    """Many short arrays of ids in one, addressed by number."""

    def __init__(self) -> None:
        self.ids, self.starts, self.sizes = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Append rows of the given sizes that stand one after the other in ``ids``."""
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes, self.ids = np.append(self.sizes, sizes), np.append(self.ids, ids)

    def take(self, numbers: np.ndarray) -> np.ndarray:
        """The ids of the numbered rows, one row after the other."""
        sizes = self.sizes[numbers]
        ends = np.cumsum(sizes)
        return self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[numbers] - ends + sizes, sizes)]


class PartEncoder:
    """Encodes texts with ``encode``, which turns distinct parts into all their ids, one part
    after the other, and the number of ids of each.

    It remembers up to about ``max_parts`` parts between calls and then starts afresh, which
    bounds a worker's memory and changes no result."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], max_parts: int = 350_000) -> None:
        self.encode, self.max_parts = encode, max_parts
        self.forget()

    def forget(self) -> None:
        self.numbers, self.rows, self.loose = Numbers(), Rows(), np.empty(0, bool)

    def __call__(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.numbers) > self.max_parts:
            self.forget()
        texts = list(texts)
        coded = [self.numbers.of(parts(text)) for text in texts]
        self.encode_new()
        uneven = [i for i, c in enumerate(coded) if self.loose[c].any()]
        for i in uneven:
            coded[i] = self.numbers.of(CUT.split(texts[i]))
        self.encode_new()
        return [self.rows.take(c) for c in coded]

    def encode_new(self) -> None:
        if self.numbers.new:
            self.rows.add(*self.encode(self.numbers.new))
            self.loose = np.append(self.loose, np.fromiter(map(is_loose, self.numbers.new), bool, len(self.numbers.new)))
            self.numbers.new = []
