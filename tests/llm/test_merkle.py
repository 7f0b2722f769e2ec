"""Merkle manifests against a plain tree in memory; all rows are made up."""

from __future__ import annotations

from hashlib import sha256

import pytest

from waymark.llm import merkle

SCHEMA = "doc_id bigint, lang string, text string, leaf string, place int"


def plain_hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(*values) -> str:
    return plain_hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root of a tree, and the siblings of each leaf, level by level."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = range(i - i % 8, min(i - i % 8 + 8, len(nodes)))
            siblings[leaf] += [nodes[j] for j in run if j != i]
        nodes = [plain_hash("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
        at = [i // 8 for i in at]
    return nodes[0], siblings


@pytest.mark.parametrize("height", [1, 2, 4])
def test_equals_a_plain_tree(spark, tmp_path, height):
    langs = {None: 9, "": 1, "de": 70, "en": 600, "fr": 8, "z": 2, "é": 65}
    rows = [(i, lang, None if i % 50 == 7 else f"Text {lang} {i}") for lang, n in langs.items() for i in range(3, 3 + n)]
    parts = {lang: climb([row_digest(*r) for r in rows if r[1] == lang]) for lang in langs}
    root, above = climb([parts[lang][0] for lang in langs])
    changed = [(i, lang, text.lower() if text and i % 3 == 0 else text, "", 0) for i, lang, text in rows if (i, lang) != (5, "de")]

    leaf = merkle.digest("doc_id", "lang", "text")
    path = str(tmp_path / "manifest")
    merkle.write_manifest(spark.createDataFrame([(*r, "", 0) for r in reversed(rows)], SCHEMA), path, "lang", "doc_id", leaf, height)
    found = {(r.doc_id, r.lang): r for r in merkle.verify(spark.createDataFrame(changed, SCHEMA), path, "lang", "doc_id", leaf, height).collect()}
    assert len(found) == len(rows)
    for number, lang in enumerate(langs):
        subroot, siblings = parts[lang]
        for (i, _, text), own in zip([r for r in rows if r[1] == lang], siblings, strict=True):
            r = found[i, lang]
            assert (r.leaf, r.subroot, r.root) == (row_digest(i, lang, text), subroot, root)
            assert r.proof == plain_hash("".join(own + above[number]))
            same = (i, lang) != (5, "de") and (i % 3 > 0 or text is None)
            assert r.verified == same and (r.folded_root == root) == same
    assert found[5, "de"].folded_root is None and len({r.folded_root for r in found.values()}) > 200


def test_one_row_repeated_rows_and_none(spark, tmp_path):
    leaf = merkle.digest("doc_id", "text")
    for name, rows in (("one", [(1, "en", "a")]), ("copies", [(1, "en", "a"), (1, "en", "b"), (1, "en", "a"), (None, "en", "c")]), ("none", [])):
        table = spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA)
        merkle.write_manifest(table, str(tmp_path / name), "lang", "doc_id", leaf)
        found = merkle.verify(table, str(tmp_path / name), "lang", "doc_id", leaf).collect()
        assert len(found) == len(rows) and all(r.verified for r in found)
    assert merkle.verify(table, str(tmp_path / "one"), "lang", "doc_id", leaf).first().verified is False
