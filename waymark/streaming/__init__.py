"""Structured Streaming versions of the trip counts, the current-nodes merge and the
XML ingest.

Each job reads Parquet files as they arrive, keeps its progress (and, for the trip
counts, its aggregation state) in a checkpoint folder, and writes every micro-batch
with ``foreachBatch`` into a folder of its own (``batch_id=N``).  A batch replayed
after a crash overwrites exactly its own folder, so each input row takes effect once.
The readers of the result tables merge the batch folders with an idempotent merge
(the newest count, the newest version), so the result never depends on how rows
were grouped into batches.  ``compact_counts`` and ``compact_current_nodes`` fold
the batches so far into a snapshot folder; readers given it read the snapshot and
only the newer batches, so a long-running stream does not re-merge its whole history
on every read.
"""
