"""Words, and reading documents.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return.  On UTF-8 bytes that is exactly what ``bytes.split()`` returns, so
tasks split bytes; expressions use ``WORD``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from waymark.llm.units import portions

WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def word_count(text: Column) -> Column:
    """Number of words as a long; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def hashes(items: list[bytes]) -> np.ndarray:
    """64-bit hash of each item; the same in every process."""
    return np.fromiter(map(xxh3_64_intdigest, items), np.uint64, len(items))


def map_texts(docs: DataFrame, fn: Callable[[Iterator[tuple[object, bytes]]], Iterator[tuple]],
              schema: str) -> DataFrame:
    """Run ``fn`` over (doc_id, text as UTF-8 bytes) pairs in Arrow batches.

    ``fn`` gets the pairs of one batch, of bounded bytes, and yields one tuple per output row.  Null text comes as
    empty bytes.  Only the two columns are read, whatever else ``docs`` has."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (portion for batch in batches for portion in portions(batch)):
            pairs = ((i.as_py(), t.as_py() or b"") for i, t in zip(*batch.columns, strict=True))
            rows = list(fn(pairs))
            columns = list(zip(*rows, strict=True)) or [[]] * len(arrow)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)
