"""Matching free-text names (bike stations) against tag values of the current extract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark import schema as S
from waymark.operators import current as C
from waymark.operators.joins import bounded
from waymark.sources.tables import Extract


def _values(df: DataFrame, key: str | None) -> DataFrame:
    """(v) of every tag entry of ``df`` rows, optionally only entries of one key."""
    entries = df.select(F.explode("tags").alias("t"))
    if key is not None:
        entries = entries.where(F.col("t.k") == F.lit(key))
    return entries.select(F.col("t.v").alias("v"))


def _narrowed_tables(extract: Extract, probe: DataFrame, few: bool, key: str | None) -> dict[str, DataFrame]:
    """Per kind, the (id, version, ts, tags) rows that can hold a match: when the names
    are few, only the rows of elements that ever carried a matching value (one
    size-checked candidate table for all kinds); otherwise every row."""
    tables = {k: extract.table(k).select(F.col(S.KIND_ID[k]).alias("id"), "version", "ts", "tags")
              for k in C.KINDS}
    if not few or all(C.is_merged(t, "id") for t in tables.values()):
        return tables
    cand = None
    for kind, table in tables.items():
        hits = table.select("id", F.explode("tags").alias("t"))
        if key is not None:
            hits = hits.where(F.col("t.k") == F.lit(key))
        part = (hits.join(probe, F.col("t.v") == probe["name"], "left_semi")
                .select(F.lit(kind).alias("element_type"), "id").distinct())
        cand = part if cand is None else cand.unionByName(part)
    candidates, few_ids = bounded(cand)
    if not few_ids:
        return tables
    return {kind: table.join(F.broadcast(candidates.where(F.col("element_type") == F.lit(kind)).select("id")),
                             "id", "left_semi")
            for kind, table in tables.items()}


def _probe(values: DataFrame) -> tuple[DataFrame, bool]:
    names, few = bounded(values.where(F.col("name").isNotNull()).select("name").distinct())
    return (F.broadcast(names) if few else names), few


def values_in_extract(extract: Extract, values: DataFrame, key: str | None = None) -> DataFrame:
    """The rows of ``values`` (one string column ``name``) equal to the value of some
    tag entry (of ``key``, or any key) of a current element.  Null names never match.

    ``values`` is expected to be small (distinct names).  When it is proven small it is
    broadcast: every element row's tag values are probed against it map-side, only the
    elements that ever carried a matching value are merged to their current version
    (one candidate table for all kinds), and the match is repeated on their current
    tags.  A large ``values`` side falls back to a shuffled join against the whole
    current extract."""
    probe, few = _probe(values)
    matched = []
    for rows in _narrowed_tables(extract, probe, few, key).values():
        vals = _values(C.current_versions(rows, "id", ["tags"]), key)
        matched.append(vals.join(probe, vals["v"] == probe["name"], "inner").select("name"))
    return matched[0].unionByName(matched[1]).unionByName(matched[2]).distinct()


def value_matches_by_key(extract: Extract, values: DataFrame) -> DataFrame:
    """(name, k, n_elements): for each row of ``values`` equal to a tag value of the
    current extract, the keys it appears under and how many current elements carry
    it under that key (an element repeating the entry counts once)."""
    probe, few = _probe(values)
    parts = []
    for kind, rows in _narrowed_tables(extract, probe, few, None).items():
        entries = C.current_versions(rows, "id", ["tags"]).select("id", F.explode("tags").alias("t"))
        parts.append(entries.join(probe, entries["t.v"] == probe["name"], "inner").select(
            "name", F.col("t.k").alias("k"), F.lit(kind).alias("element_type"), "id"))
    hits = parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()
    return hits.groupBy("name", "k").agg(F.count(F.lit(1)).cast("bigint").alias("n_elements"))


def normalized_values_in_extract(extract: Extract, names: DataFrame, with_key) -> DataFrame:
    """(name) rows of ``names`` whose key equals the key of some current tag value;
    ``with_key(df, column, out)`` adds the key of ``column`` as ``out``.

    The key runs on distinct names and on distinct tag values only; the raw values
    whose key matches a station key are few, and those are then checked exactly against the current extract with ``values_in_extract``."""
    keyed, few = bounded(with_key(names.where(F.col("name").isNotNull()).select("name").distinct(),
                                  "name", "nkey"))
    parts = [_values(extract.table(k).select("tags"), None) for k in C.KINDS]
    raw = parts[0].unionByName(parts[1]).unionByName(parts[2]).where(F.col("v").isNotNull()).distinct()
    raw_keyed = with_key(raw, "v", "vkey")
    keys = keyed.select("nkey").distinct()
    cand = raw_keyed.join(F.broadcast(keys) if few else keys, raw_keyed["vkey"] == keys["nkey"], "left_semi")
    cand, _ = bounded(cand)
    exact = values_in_extract(extract, cand.select(F.col("v").alias("name")))
    live_keys = cand.join(exact, cand["v"] == exact["name"], "left_semi").select(F.col("vkey").alias("nkey")).distinct()
    return keyed.join(live_keys, "nkey", "left_semi").select("name")
