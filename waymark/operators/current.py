"""Merge exported element versions into the current extract.

The current row of an element is the one with the highest ``version`` (null lowest),
then the latest ``ts`` (null lowest); rows equal in id and version are copies and
count once.  The merge is a ``groupBy(id).max(struct(order key, payload))``: ``max``
is an algebraic aggregate, so Spark combines copies and old versions map-side before
the shuffle, and a hot id (an element exported a million times) collapses to one row
per task instead of landing whole in one reducer.  ``max`` is also idempotent and
commutative, which gives the merge its laws: re-merging any input row into the result
changes nothing, and arrival order does not matter.

``merge_once`` saves the merged tables for several analyses.  They are marked, so that the functions here take their rows
as they are instead of merging them again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark import schema as S
from waymark.operators.joins import MAX_BROADCAST_ROWS, bounded, join_checked
from waymark.sources.tables import Extract

KINDS = ("node", "way", "relation")
MERGED = "merged"  # in the metadata of the id column: each element has only its current row


def version_order() -> list[Column]:
    """Order key fields: version (null lowest), then ts (null lowest)."""
    return [
        F.col("version").isNotNull().alias("_has_version"),
        F.col("version").alias("_version"),
        F.col("ts").isNotNull().alias("_has_ts"),
        F.col("ts").alias("_ts"),
    ]


def is_merged(df: DataFrame, id_col: str) -> bool:
    """Whether ``df`` comes from ``merge_once`` and so has one row per ``id_col``."""
    return bool(df.schema[id_col].metadata.get(MERGED))


def merge_once(extract: Extract) -> Extract:
    """The current extract, saved: each element's current row only."""
    tables = []
    for kind in KINDS:
        saved, _ = bounded(current_versions(extract.table(kind), S.KIND_ID[kind]))
        tables.append(saved.withMetadata(S.KIND_ID[kind], {MERGED: True}))
    return Extract(*tables)


def current_versions(df: DataFrame, id_col: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``id_col``: its current version, with ``columns`` (default: all)."""
    cols = [c for c in (columns if columns is not None else df.columns) if c != id_col]
    if is_merged(df, id_col):
        # what is made of these rows may have several per id again
        return df.select(F.col(id_col).alias(id_col, metadata={MERGED: False}), *cols)
    packed = F.struct(*version_order(), *[F.col(c) for c in cols])
    return (
        df.groupBy(id_col)
        .agg(F.max(packed).alias("_current"))
        .select(id_col, *[F.col("_current").getField(c).alias(c) for c in cols])
    )


def current_where(df: DataFrame, id_col: str, predicate: Column, columns: Sequence[str],
                  max_candidates: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Current rows that satisfy ``predicate`` (a Column over ``columns``).

    The current row of an id is one of its rows, so only ids with at least one
    matching row can qualify.  When those candidates are few, the table is first
    semi-joined against them with a broadcast (no shuffle of the whole table) and
    only the candidates' rows are merged; otherwise the whole table is merged.  The
    predicate is applied again to the merged rows, so both paths give the same answer.
    """
    if is_merged(df, id_col):
        return current_versions(df.where(predicate), id_col, columns)
    cols = list(dict.fromkeys([*columns, "version", "ts"]))
    candidates = df.where(predicate).select(id_col).distinct()
    candidates, few = bounded(candidates, max_candidates)
    rows = df.join(F.broadcast(candidates), id_col, "left_semi") if few else df
    return current_versions(rows.select(id_col, *cols), id_col, columns).where(predicate)


def current_nodes(extract: Extract, columns: Sequence[str] | None = None) -> DataFrame:
    return current_versions(extract.nodes, "node_id", columns)


def positions(extract: Extract, nodes: DataFrame) -> DataFrame:
    """Current ``lat`` and ``lon`` of the given nodes (distinct ``node_id``, other columns are kept); nodes that are
    missing or lie nowhere have no row."""
    rows = join_checked(extract.nodes.select("node_id", "version", "ts", "lat", "lon"), nodes, "node_id")
    kept = [c for c in nodes.columns if c != "node_id"]
    return current_versions(rows, "node_id", ["lat", "lon", *kept]).where("lat is not null and lon is not null")


def current_ways(extract: Extract, columns: Sequence[str] | None = None) -> DataFrame:
    return current_versions(extract.ways, "way_id", columns)


def current_relations(extract: Extract, columns: Sequence[str] | None = None) -> DataFrame:
    return current_versions(extract.relations, "relation_id", columns)


def as_elements(df: DataFrame, kind: str) -> DataFrame:
    """Rename a per-kind table to the kind-independent element layout."""
    id_col = S.KIND_ID[kind]
    out = []
    for f in S.ELEMENTS.fields:
        if f.name == "element_type":
            out.append(F.lit(kind).alias("element_type"))
        elif f.name == "id":
            out.append(F.col(id_col).alias("id"))
        elif f.name in df.columns:
            out.append(F.col(f.name))
        else:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*out)


def current_elements(extract: Extract) -> DataFrame:
    """The merged current extract, one row per (element_type, id), all columns."""
    parts = [as_elements(current_versions(extract.table(k), S.KIND_ID[k]), k) for k in KINDS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def current_tagged(extract: Extract, predicate: Column | None = None,
                   kinds: Sequence[str] = KINDS, max_candidates: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``(element_type, id, tags)`` of current elements, optionally only those whose
    current tags satisfy ``predicate``.

    With a predicate, the ids of all kinds that ever matched are collected into one
    candidate table (one size check for all kinds); when it is small, only the
    candidates' rows are merged, otherwise every row is."""
    tables = {k: extract.table(k).select(F.col(S.KIND_ID[k]).alias("id"), "version", "ts", "tags")
              for k in kinds}
    few = False
    if predicate is not None and not all(is_merged(t, "id") for t in tables.values()):
        cand = None
        for kind, table in tables.items():
            part = table.where(predicate).select(F.lit(kind).alias("element_type"), "id").distinct()
            cand = part if cand is None else cand.unionByName(part)
        candidates, few = bounded(cand, max_candidates)
    parts = []
    for kind, table in tables.items():
        rows = table
        if predicate is not None and few:
            ids = candidates.where(F.col("element_type") == F.lit(kind)).select("id")
            rows = table.join(F.broadcast(ids), "id", "left_semi")
        cur = current_versions(rows, "id", ["tags"])
        if predicate is not None:
            cur = cur.where(predicate)
        parts.append(cur.select(F.lit(kind).alias("element_type"), "id", "tags"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
