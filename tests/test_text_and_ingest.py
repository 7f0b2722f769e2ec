"""Tokenisers, token tallies and XML ingest against independent Python versions."""

from __future__ import annotations

import os
import re
import tempfile
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from tests.conftest import sf_dir
from waymark import schema as S
from waymark.plans import ingest, text
from waymark.sources.osm_text import read_osm_text


def _lines(folder):
    t = pq.read_table(os.path.join(folder, "osm_xml_lines.parquet")).to_pylist()
    return sorted(t, key=lambda r: (r["file_name"], r["line_no"]))


def java_space_split(line):
    """str.split(' ') with trailing empty tokens dropped, as a line tokenizer."""
    parts = line.split(" ")
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if line and all(p == "" for p in parts):
        return []
    return parts


def ws_split(line):
    return [t for t in re.split(r"[ \t\n\r\f]+", line) if t]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_token_tally_and_count(spark, data):
    rows = _lines(sf_dir(data))
    toks = [t for r in rows for t in java_space_split(r["line"])]
    hit = sum(t == 'k="building"' for t in toks)
    want = {True: hit, False: len(toks) - hit}
    got = {r.is_match: r.n_tokens for r in text.building_token_tally(spark, sf_dir(data)).collect()}
    assert got == {k: v for k, v in want.items() if v > 0}
    n = sum(t == 'k="building"' for r in rows for t in ws_split(r["line"]))
    assert [tuple(r) for r in text.building_token_count(spark, sf_dir(data)).collect()] == [('k="building"', n)]


@pytest.mark.parametrize("data", ["sf0.01"])
def test_positioned_tokens(spark, data):
    rows = _lines(sf_dir(data))
    want_sp = sorted((r["file_name"], r["line_no"], i, t) for r in rows for i, t in enumerate(java_space_split(r["line"])))
    want_ws = sorted((r["file_name"], r["line_no"], i, t) for r in rows for i, t in enumerate(ws_split(r["line"])))
    assert sorted(tuple(r) for r in text.space_tokens(spark, sf_dir(data)).collect()) == want_sp
    assert sorted(tuple(r) for r in text.whitespace_tokens(spark, sf_dir(data)).collect()) == want_ws


def test_edge_tokens(spark):
    df = spark.createDataFrame([("f", 1, ""), ("f", 2, "   "), ("f", 3, " a  b "), ("f", 4, "\tk=\"building\" x")],
                               "file_name string, line_no bigint, line string")
    got = sorted(tuple(r) for r in text.space_tokens(spark, "", lines=df).collect())
    assert got == [("f", 1, 0, ""), ("f", 3, 0, ""), ("f", 3, 1, "a"), ("f", 3, 2, ""), ("f", 3, 3, "b"),
                   ("f", 4, 0, '\tk="building"'), ("f", 4, 1, "x")]
    assert text.token_count(df).collect()[0].n_matches == 1
    assert {r.is_match: r.n_tokens for r in text.token_tally(df).collect()} == {False: 7}


def opened(line):
    """Kind of the element that a line opens, if any."""
    name = re.split(r"[\s/>]", line.strip() + " ")[0]
    return name[1:] if name in ("<node", "<way", "<relation") else None


def outside(line):
    """Whether a line belongs to the document and not to an element."""
    return line.strip().startswith(("<?", "<!", "<osm", "</osm", "<bounds"))


def brute_ingest(rows):
    """Element-at-a-time reference: group lines by owner in Python, parse with ElementTree."""
    accepted, rejected = [], []
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_name"], []).append(r)
    for f, ls in by_file.items():
        ls.sort(key=lambda r: r["line_no"])
        elems, cur = [], None
        for r in ls:
            kind = opened(r["line"])
            if kind:
                cur = [r["line_no"], kind, [r["line"]]]
                elems.append(cur)
            elif cur is not None and not outside(r["line"]):
                cur[2].append(r["line"])
        for line_no, kind, text_lines in elems:
            def integer(x):
                return x is not None and re.fullmatch(r"\s*[+-]?\d+\s*", x) is not None
            try:
                e = ET.fromstring("\n".join(text_lines))
            except ET.ParseError:
                rejected.append((f, line_no, kind))
                continue
            nds = [n.get("ref") for n in e.findall("nd")]
            mems = [(m.get("type"), m.get("ref"), m.get("role")) for m in e.findall("member")]
            ok = (integer(e.get("id")) and (e.get("version") is None or integer(e.get("version")))
                  and all(integer(x) for x in nds) and all(integer(m[1]) for m in mems))
            if not ok:
                rejected.append((f, line_no, kind))
                continue
            tags = tuple((t.get("k"), t.get("v")) for t in e.findall("tag"))
            accepted.append((f, kind, int(e.get("id")), int(e.get("version")) if e.get("version") else None,
                             tags, tuple(int(x) for x in nds) if kind == "way" else (),
                             tuple((m[0], int(m[1]), m[2]) for m in mems) if kind == "relation" else ()))
    return sorted(accepted, key=repr), sorted(rejected)


def _accepted_rows(df):
    return sorted(((r.file_name, r.element_type, r.id, r.version, tuple((t.k, t.v) for t in r.tags),
                    tuple(r.node_refs), tuple((m.type, m.ref, m.role) for m in r.members))
                   for r in df.collect()), key=repr)


@pytest.mark.parametrize("data,block", [("sf0.1", 1 << 16), ("sf0.1", 5), ("odd", 13)])
def test_ingest_matches_brute_force(spark, data, block):
    rows = _lines(sf_dir(data))
    want_acc, want_rej = brute_ingest(rows)
    got_acc = _accepted_rows(ingest.ingest_osm_xml(spark, sf_dir(data), block_lines=block))
    got_rej = sorted(tuple(r) for r in ingest.rejected_osm_records(spark, sf_dir(data), block_lines=block).collect())
    assert got_rej == want_rej
    assert got_acc == want_acc
    opening = sum(1 for r in rows if opened(r["line"]))
    assert len(got_acc) + len(got_rej) == opening


# A small malformed extract, made up for the test: an unclosed child, a bad ref,
# an unterminated attribute, a way without its closing tag, entities and quotes.
MALFORMED = """<?xml version="1.0" encoding="UTF-8"?>
<osm version="0.6">
 <bounds minlat="1" minlon="1" maxlat="2" maxlon="2"/>
 <node id="1" version="2" lat="59.9" lon="10.7"/>
 <node id='2' version='3'>
  <tag k='name' v=' A &amp; B &#248; '/>
  <tag k="name" v=""/>
 </node>
 <way id="10" version="1">
  <nd ref="1"/>
  <nd ref="2">
  <tag k="a" v="b"/>
 </way>
 <way id="11" version="1">
  <nd ref="1"/>
 </way>
 <way id="12" version="1">
  <nd ref="x"/>
 </way>
 <node id="3" version="1">
  <tag k="v" v="unterminated/>
 </node>
 <way id="13">
  <nd ref="2"/>
  <nd ref="1"/>
 <relation id="20" version="4">
  <member type="way" ref="11" role="outer"/>
  <tag k="type" v="multipolygon"/>
 </relation>
 <node id="4" lat="1" lon="2"/>
</osm>"""


def test_ingest_malformed_and_raw_text_reader(spark):
    folder = tempfile.mkdtemp(prefix="waymark-xml-")
    with open(os.path.join(folder, "a.osm"), "w", encoding="utf-8") as fh:
        fh.write(MALFORMED + "\n")
    lines = read_osm_text(spark, folder, max_split_bytes=64)
    got_lines = sorted((r.line_no, r.line) for r in lines.collect())
    assert got_lines == list(enumerate(MALFORMED.split("\n"), start=1))
    acc = {(r.element_type, r.id): r for r in ingest.ingest_osm_xml(spark, "", lines=lines, block_lines=4).collect()}
    rej = sorted((r.line_no, r.element_type) for r in ingest.rejected_osm_records(spark, "", lines=lines).collect())
    assert sorted(acc) == [("node", 1), ("node", 2), ("node", 4), ("relation", 20), ("way", 11)]
    assert rej == [(9, "way"), (17, "way"), (20, "node"), (23, "way")]
    assert [tuple(t) for t in acc[("node", 2)].tags] == [("name", " A & B ø "), ("name", "")]
    assert acc[("node", 4)].version is None
    assert acc[("way", 11)].node_refs == [1]
    assert [tuple(m) for m in acc[("relation", 20)].members] == [("way", 11, "outer")]
    assert acc[("node", 1)].lat == 59.9


@pytest.mark.parametrize("block", [1, 100])
def test_values_and_comments(spark, block):
    """Values keep every character, also across lines; comments that end on their line hold nothing."""
    lines = ["<osm> <!-- an <osm> file -->", '<node id="1"><tag k="a" v="A --> B"/><tag k="b" v="two', 'lines"/></node><!-- <node id="2"/> --><node id="3"/>',
             '<!-- <way id="4"/> -->', '<way id="5"> <!-- no <nd ref="1"/> --><nd ref="3"/>', "</way></osm>"]
    table = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines, 1)], S.XML_LINES)
    found = {r.id: r for r in ingest.ingest_osm_xml(spark, "", lines=table, block_lines=block).collect()}
    assert sorted(found) == [1, 3, 5] and found[5].node_refs == [3]
    # a line break inside an attribute is read as a space
    assert [(t.k, t.v.replace("\n", " ")) for t in found[1].tags] == [("a", "A --> B"), ("b", "two lines")]


def test_ingest_empty_document(spark):
    df = spark.createDataFrame([("e", 1, "<osm/>")], S.XML_LINES)
    assert ingest.ingest_osm_xml(spark, "", lines=df).count() == 0
    assert ingest.rejected_osm_records(spark, "", lines=df).count() == 0
