"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has 64 bits, each the majority vote of the hashes of all three-word shingles.
Two fingerprints within the radius agree on at least one of ``radius + 1`` bands of bits, so they
meet in a bucket of that band.  Buckets grow to a few thousand fingerprints before more bits of
the band are used, which keeps the work per fingerprint the same at every size.

In a bucket, bit planes lie vertically: one machine word holds the same bit of 64 fingerprints.
Distances to all of them are counted at once with carry-save bitwise counters, and a word is
abandoned when all of its fingerprints exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from waymark.llm.words import map_texts
from waymark.operators.graph import connect
from waymark.operators.joins import join_checked
from waymark.session import work_path

SEED = 42
VOTE_ROWS = 65_536  # hashes whose votes are counted at a time
BUCKET = 4_096  # fingerprints a bucket should hold
PIECE = 16_384  # fingerprints per side of a task
ASKING = 256  # fingerprints compared with a bucket at a time
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(data: bytes, n: int = 3) -> int:
    """Majority of the XXH64 values of all ``n``-word shingles, A-Z in lower case.  Fewer words are one
    shingle; without words the fingerprint is zero."""
    words = data.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(n, len(words)))), strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.dtype("<u8"))
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), VOTE_ROWS):
        part = hashes[start:start + VOTE_ROWS].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def planes(prints: np.ndarray) -> np.ndarray:
    """Bit planes: row b holds bit b of all fingerprints, 64 to a word; the last word is filled with zeros."""
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    bits = np.pad(bits, ((0, 0), (0, -len(prints) % 64)))
    return np.ascontiguousarray(np.packbits(bits, axis=1, bitorder="little")).view("<u8")


def within(asking: np.ndarray, sliced: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words (row of ``asking``, word of ``sliced``, mask) with a fingerprint within ``radius``."""
    width = max(1, radius.bit_length())
    shape = len(asking) * sliced.shape[1]
    # counters start so high that they overflow at radius + 1
    count = [np.full(shape, ALL if ((1 << width) - 1 - radius) >> i & 1 else 0, np.uint64) for i in range(width)]
    over = np.zeros(shape, np.uint64)
    flips = np.where(asking >> np.arange(64, dtype=np.uint64)[:, None] & np.uint64(1), ALL, np.uint64(0))
    row = word = None
    for bit in range(0, 64, 2):
        if row is None:
            a, b = ((sliced[i] ^ flips[i][:, None]).ravel() for i in (bit, bit + 1))
        else:
            a, b = (sliced[i][word] ^ flips[i][row] for i in (bit, bit + 1))
        half = count[0] ^ a
        carry = (count[0] & a) | (half & b)  # full adder: two planes and the counter's lowest bit
        count[0] = half ^ b
        for i in range(1, width):
            count[i], carry = count[i] ^ carry, count[i] & carry
        over |= carry
        if bit >= 22 and bit % 8 == 6:
            kept = np.flatnonzero(over != ALL)
            row, word = np.divmod(kept, sliced.shape[1]) if row is None else (row[kept], word[kept])
            over, count = over[kept], [c[kept] for c in count]
            if not len(kept):
                break
    return row, word, ~over


def spanning_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Pairs of positions within ``radius`` that connect all such pairs of distinct fingerprints."""
    group, links = np.arange(len(prints)), []
    todo = np.arange(len(prints))
    while len(todo):
        todo = todo[np.argsort(group[todo], kind="stable")]
        asking, own = todo[:ASKING], group[todo[:ASKING]]
        # those that share one group need no comparison among themselves
        others = todo[group[todo] != own[0]] if own[0] == own[-1] else todo
        todo = todo[ASKING:]
        if not len(others):
            continue
        rows, words, masks = within(prints[asking], planes(prints[others]), radius)
        bits = np.unpackbits(masks.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        cell, lane = np.nonzero(bits)
        at, hits = rows[cell], words[cell] * 64 + lane
        real = hits < len(others)
        at, hits = asking[at[real]], others[hits[real]]
        new = group[at] != group[hits]
        at, hits = at[new], hits[new]
        order = np.argsort(at, kind="stable")
        at, hits = at[order], hits[order]
        for found in np.split(np.arange(len(at)), np.flatnonzero(np.diff(at)) + 1) if len(at) else []:
            i = at[found[0]]
            met, first = np.unique(group[hits[found]], return_index=True)
            first = first[met != group[i]]
            links += [(int(i), int(hits[found[f]])) for f in first]
            group[np.isin(group, met)] = group[i]
    return links


def near_duplicates(docs: DataFrame, radius: int = 3) -> DataFrame:
    """doc_id, ``fingerprint`` (bigint) and ``component_id``, the smallest doc_id that links lead to.

    Texts link when their fingerprints differ in at most ``radius`` bits.  Null texts and texts without
    words have fingerprint zero and link like any other.  Rows that repeat a doc_id are rows of their own; rows
    without one take their group's smallest known id.  Empty tables give an empty result."""
    spark = docs.sparkSession

    def sign(pairs: Iterator[tuple[object, bytes]]) -> Iterator[tuple]:
        for doc_id, data in pairs:
            value = fingerprint(data)
            yield doc_id, value - (value >> 63 << 64)

    path = work_path(spark, "fingerprints")
    map_texts(docs, sign, "doc_id bigint, fingerprint bigint").write.parquet(path)
    signed = spark.read.parquet(path)
    path = work_path(spark, "classes")
    signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).write.parquet(path)
    classes = spark.read.parquet(path)

    links = _buckets(classes.select("fingerprint"), radius).groupBy("band", "key", "low", "high").applyInArrow(
        lambda table: _link(table, radius), "src bigint, dst bigint").distinct()
    stars = connect(links)
    rooted = classes.join(stars, F.col("fingerprint") == F.col("src"), "left").select(
        "fingerprint", "first", F.coalesce("dst", "fingerprint").alias("root"))
    roots = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = join_checked(rooted, roots, "root").select("fingerprint", "component_id")
    return join_checked(signed, groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _link(table: pa.Table, radius: int) -> pa.Table:
    ids = table["fingerprint"].to_numpy()
    links = np.array(spanning_links(ids.view(np.uint64), radius), np.int64).reshape(-1, 2)
    return pa.table({"src": ids[links].max(axis=1), "dst": ids[links].min(axis=1)})


def _buckets(prints: DataFrame, radius: int) -> DataFrame:
    """Fingerprints with the buckets in which they meet: band, key, and the pieces low and high.

    A bucket too large for one task is cut into pieces, and every two pieces meet in a task."""
    bands = radius + 1
    width = 64 // bands
    used = min(width, 16, max(0, (prints.count() // BUCKET).bit_length()))
    keys = F.array(*[F.shiftrightunsigned("fingerprint", i * width).bitwiseAND((1 << used) - 1) for i in range(bands)])
    keyed = prints.select("fingerprint", F.posexplode(keys).alias("band", "key"))
    # at most radius + 1 times 2^16 rows
    sizes = keyed.groupBy("band", "key").agg(F.ceil(F.count(F.lit(1)) / PIECE).cast("int").alias("pieces"))
    met = (keyed.join(F.broadcast(sizes), ["band", "key"])
           .withColumn("own", F.pmod(F.xxhash64("fingerprint"), "pieces").cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))))
    return met.select("fingerprint", "band", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
