"""Token-id files: tokenized documents in doc_id order, Huffman-coded in blocks.

A file set is a folder with two Parquet tables:

- ``codebook`` (id, length): the canonical code, built from the counts of all ids;
- ``blocks``: runs of consecutive documents.  ``part`` and ``start`` place a block (parts are
  ranges of doc_id, ``start`` counts the ids before it in its part); ``doc_ids``, ``n_ids`` and
  ``checkpoints`` describe its documents, ``bits`` holds their codes.

Blocks are decoded independently, and inside a block every 512th id of a document has its bit
offset among the checkpoints.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waymark.llm.huffman import STEP, Code, code_lengths
from waymark.llm.units import PartEncoder, portions
from waymark.session import work_path

JOINED = 400  # parts that are encoded as one text
BLOCK_IDS = 1 << 20
BLOCKS = ("part int, start bigint, doc_ids array<bigint>, n_ids array<int>, checkpoints array<int>, bits binary")


@lru_cache(maxsize=1)  # a worker process keeps it for its next task
def library_encoder(tokenizer_json: str) -> PartEncoder:
    """Encodes with the tokenizers library and a byte-level tokenizer.

    New parts are joined into longer texts, which saves calls; as each token stands for a known
    number of bytes, its part is found by counting bytes."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    width = np.zeros(max(tokenizer.get_vocab().values()) + 1, np.int64)
    for token, i in tokenizer.get_vocab().items():
        width[i] = len(token)  # one character stands for one byte

    def run(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [np.empty(0, np.int32)], []
        for k in range(0, len(new), JOINED * 100):
            some = new[k:k + JOINED * 100]
            # a part that does not start with its own space, or ends in one, ends the text before it
            cuts = [0, *(i for i in range(1, len(some)) if some[i][:1] != " " or some[i][1:2].isspace() or some[i - 1][-1:].isspace()
                         or i % JOINED == 0), len(some)]
            own = np.array([x for text in run(["".join(some[a:b]) for a, b in pairwise(cuts)]) for x in text], np.int32)
            ends, need = np.cumsum(width[own]), np.cumsum([len(p.encode()) for p in some])
            upto = np.searchsorted(ends, need, side="right")
            if not np.array_equal(np.append(0, ends)[upto], need):
                raise ValueError("a byte-level tokenizer without text normalisation is needed")
            ids.append(own)
            sizes.append(np.diff(upto, prepend=0))
        return np.concatenate(ids), np.concatenate(sizes)

    return PartEncoder(encode, max_parts=600_000)


def tokenize(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """doc_id and ``ids`` (unsigned 32-bit little-endian) of every whole text, closed by ``end_id``;
    null text is empty.  Some rows hold ``counts``: the ids of the rows up to there, then how often each occurs.

    ``tokenizer_json`` is the content of a byte-level tokenizer's file."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # a vocabulary: a fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_encoder(shared.value)
        for batch in (portion for batch in batches for portion in portions(batch, 4_000_000)):
            ids = [np.append(x, end_id).astype("<u4") for x in encode(t.as_py() or "" for t in batch.column(1))]
            total = np.bincount(np.concatenate(ids))
            used = np.flatnonzero(total)
            counts = [None] * (len(ids) - 1) + [np.concatenate([used, total[used]]).astype("<u4").tobytes()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x.tobytes() for x in ids], pa.binary()), pa.array(counts, pa.binary())],
                                             names=["doc_id", "ids", "counts"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, ids binary, counts binary")


def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, count) of all ``counts`` of a task."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        for counts in batch.column(0):
            used, found = np.frombuffer(counts.as_buffer(), "<u4").reshape(2, -1)
            total = np.pad(total, (0, max(0, int(used[-1]) + 1 - len(total))))
            total[used] += found
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "count"])


def write_token_files(tokens: DataFrame, path: str) -> None:
    """Write the rows of ``tokenize`` in ascending doc_id order, null first, as a file set below ``path``."""
    spark = tokens.sparkSession
    saved = work_path(spark, "tokens")
    tokens.write.option("compression", "zstd").parquet(saved)  # the counts come first, then the code: tokenize once
    tokens = spark.read.parquet(saved)

    # one row per id of the vocabulary
    counts = (tokens.select("counts").where("counts is not null").mapInArrow(sum_counts, "id bigint, count bigint")
              .groupBy("id").agg(F.sum("count").alias("count")).toPandas().sort_values("id"))
    symbols = counts["id"].to_numpy(np.int64)
    lengths = code_lengths(counts["count"].to_numpy(np.int64), max(16, len(symbols).bit_length()))
    (spark.createDataFrame(list(zip(symbols.tolist(), lengths.tolist(), strict=True)), "id int, length int")
     .coalesce(1).write.parquet(f"{path}/codebook"))
    code = spark.sparkContext.broadcast((symbols, lengths))

    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = tokens.agg(F.percentile_approx("doc_id", [i / n_parts for i in range(1, n_parts)] or [0.5], 10_000)).first()[0]
    bounds = np.array(cuts or [0], np.int64)

    def code_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Code(*code.value)
        for batch in batches:
            ids = [np.frombuffer(x.as_buffer(), "<u4") for x in batch.column(1)]
            coded = [coder.encode(x) for x in ids]
            keys = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([0 if k is None else int(np.searchsorted(bounds, k)) for k in keys], pa.int32()), batch.column(0),
                 pa.array([len(x) for x in ids], pa.int32()),
                 pa.array([c for _, c in coded], pa.list_(pa.int32())), pa.array([b for b, _ in coded], pa.binary())],
                names=["part", "doc_id", "n", "checkpoints", "bits"])

    coded = tokens.select("doc_id", "ids").mapInArrow(code_docs, "part int, doc_id bigint, n int, checkpoints array<int>, bits binary")
    (coded.repartition(n_parts, "part").sortWithinPartitions("part", F.col("doc_id").asc_nulls_first(), "n", "bits")
     .mapInArrow(pack, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks"))


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join coded documents, in order, into blocks of one part and about BLOCK_IDS ids."""
    part, start = None, 0
    for batch in batches:
        parts, ids, n, checkpoints, bits = (c.to_pylist() for c in batch.columns)
        first = size = 0
        for i in range(len(ids)):
            size += n[i]
            if i + 1 < len(ids) and parts[i + 1] == parts[i] and size < BLOCK_IDS:
                continue
            if parts[i] != part:
                part, start = parts[i], 0
            own = slice(first, i + 1)
            before = np.cumsum([0, *map(len, bits[own])]) * 8
            moved = [x + b for c, b in zip(checkpoints[own], before.tolist(), strict=False) for x in c]
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in (
                    (part, pa.int32()), (start, pa.int64()), (ids[own], pa.list_(pa.int64())), (n[own], pa.list_(pa.int32())),
                    (moved, pa.list_(pa.int32())), (b"".join(bits[own]), pa.binary()))],
                names=["part", "start", "doc_ids", "n_ids", "checkpoints", "bits"])
            start, first, size = start + size, i + 1, 0


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (unsigned
    32-bit little-endian) of every document in the file set."""
    book = spark.read.parquet(f"{path}/codebook").toPandas()  # one row per id of the vocabulary
    code = spark.sparkContext.broadcast((book["id"].to_numpy(np.int64), book["length"].to_numpy(np.int64)))
    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("n_ids", F.lit(0).cast("bigint"), lambda a, x: a + x)).alias("size"))
    # one row per part, of which there are as many as shuffle partitions
    offsets = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("offset"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Code(*code.value)
        for batch in batches:
            for row in range(batch.num_rows):
                start, ids, n, checkpoints, bits = (batch.column(i)[row] for i in range(5))
                n = n.values.to_numpy().astype(np.int64)
                runs = -(-n // STEP)
                sizes = np.full(runs.sum(), STEP)
                filled = runs > 0
                sizes[np.cumsum(runs)[filled] - 1] = (n - (runs - 1) * STEP)[filled]
                values = coder.decode(bits.as_py(), checkpoints.values.to_numpy(), sizes).astype("<u4")
                ends = np.cumsum(n)
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(start.as_py() + ends - n), pa.array(n),
                     pa.array([x.tobytes() for x in np.split(values, ends[:-1])], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    placed = blocks.join(F.broadcast(offsets), "part").select(
        (F.col("start") + F.col("offset")).alias("start"), "doc_ids", "n_ids", "checkpoints", "bits")
    return placed.mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
