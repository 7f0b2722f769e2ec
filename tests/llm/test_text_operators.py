"""Operators on text, against brute-force versions, exact round trips and known answers.

All texts here are made up for the tests."""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from waymark.llm import bpe, huffman, labelled, language, licenses, line_rules, mixing, ngram_join, quality, token_files, toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, row string, size int"
LONG = " ".join(f"word{i % 977}x{i % 31}" for i in range(20_000))
ODD = ["", " ", "\n\n", "one", "a  b \n c\t", " lead", "trail ", "naïve café\x85 x", "日本語 テスト", "😀 😀", "it's  I'LL 'tis", "a\0b \0 c", LONG]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts, a null, repeated rows, null ids, sources and languages, and columns whose
    names clash with those that operators add."""
    rows = [(i, t, ["en", None][i % 2], ["a", "b", None][i % 3], "r", 7) for i, t in enumerate([*ODD, None])]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", "en", "a", None, None)], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_bpe_equals_the_library(spark, odd_docs, no_docs, tokenizer_dir):
    import tiktoken

    ranks = bpe.load_ranks(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("x", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    found = bpe.decode_ids(bpe.encode_texts(odd_docs, ranks), ranks).collect()
    assert len(found) == odd_docs.count()
    for r in found:
        assert r.ids == library.encode_ordinary(texts[r.doc_id])
        assert bytes(r.decoded) == texts[r.doc_id].encode()
    assert sorted(map(repr, bpe.encode_and_decode(odd_docs, ranks).collect())) == sorted(map(repr, found))
    assert rows(bpe.encode_texts(no_docs, ranks)) == []


def test_every_token_replays_to_itself(tokenizer_dir):
    ranks = bpe.load_ranks(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    ids, sizes = bpe.Merges(ranks)(list(ranks))
    assert sizes.tolist() == [1] * len(ranks) and ids.tolist() == list(ranks.values())


def test_merges_of_a_small_vocabulary(tmp_path):
    tokens = [*(bytes([b]) for b in range(256)), b"aa", b"ab", b"aab"]
    path = tmp_path / "ranks"
    path.write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens)))
    ids, sizes = bpe.Merges(bpe.load_ranks(str(path)))([b"aaaaa", b"b", b"aab", b"abab"])
    assert ids.tolist() == [256, 256, 97, 98, 258, 257, 257] and sizes.tolist() == [3, 1, 1, 2]


@pytest.mark.parametrize("n", [0, 1, 2, 511, 512, 513, 5000])
def test_huffman_round_trip(n):
    ids = np.random.default_rng(n).zipf(1.3, n) % 700
    symbols, counts = np.unique(np.append(ids, [3, 70_000]), return_counts=True)
    lengths = huffman.code_lengths(counts, 12)
    assert lengths.max() <= 12 and (0.5 ** lengths).sum() <= 1
    code = huffman.Code(symbols, lengths)
    data, checkpoints = code.encode(ids)
    sizes = np.minimum(huffman.STEP, n - np.arange(0, n, huffman.STEP))
    assert code.decode(data, checkpoints, sizes).tolist() == ids.tolist()


def test_code_lengths_are_optimal_when_not_limited():
    # 1, 1, 2, 3, 5: the textbook tree has depths 4, 4, 3, 2, 1
    assert huffman.code_lengths(np.array([5, 1, 2, 1, 3]), 16).tolist() == [1, 4, 3, 4, 2]
    assert huffman.code_lengths(np.array([5, 1, 2, 1, 3]), 3).max() == 3


def test_token_files_round_trip(spark, odd_docs, no_docs, tokenizer_dir, tmp_path):
    from tokenizers import Tokenizer

    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        content = file.read()
    token_files.write_token_files(token_files.tokenize(odd_docs, content, 0), str(tmp_path / "ids"))
    found = {}
    for r in token_files.read_token_files(spark, str(tmp_path / "ids")).collect():
        found.setdefault(r.doc_id, []).append((r.start, r.n_tokens, bytes(r.ids)))
    start = 0
    docs = odd_docs.select("doc_id", "text").collect()
    for doc_id, text in sorted(docs, key=lambda r: (r.doc_id is not None, r.doc_id or 0)):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (start, len(ids), ids.tobytes()) in found[doc_id]
        start += len(ids)
    token_files.write_token_files(token_files.tokenize(no_docs, content, 0), str(tmp_path / "none"))
    assert rows(token_files.read_token_files(spark, str(tmp_path / "none"))) == []


def edited(text: str, every: int) -> str:
    return " ".join("changed" if i % every == every - 1 else w for i, w in enumerate(text.split(" ")))


def test_near_duplicates_equal_brute_force(spark, odd_docs, no_docs):
    rng = np.random.default_rng(1)
    base = [" ".join(f"w{x}" for x in rng.integers(0, 5000, n)) for n in (3, 5, 30, 200, 200, 900)]
    shared = " ".join(f"s{i}" for i in range(60))  # a passage in unrelated texts
    texts = [*ODD, None, *base, *(edited(t, k) for t in base for k in (20, 40, 60, 90, 150)), *(f"{t} {shared}" for t in base), base[3].upper()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert len(set(group)) < len(group) - 5
    assert sorted(rows(ngram_join.near_duplicates(docs))) == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))]
    assert ngram_join.near_duplicates(odd_docs).count() == odd_docs.count()
    assert rows(ngram_join.near_duplicates(no_docs)) == []


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(100)) for x in "abc")
    near = [t.replace("7 ", "7x ", 1) for t in (a, b, c)]
    docs = [(5, a), (5, b), (9, near[0]), (3, near[1]), (None, near[2]), (None, c), (8, "unlike"), (None, "alone"), (None, None), (8, "unlike")]
    found = ngram_join.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    groups = sorted(((r.doc_id, r.component_id) for r in found), key=repr)
    assert groups == sorted([(5, 3), (5, 3), (9, 3), (3, 3), (8, 8), (8, 8), *[(None, None)] * 4], key=repr)


def test_mix_agrees_without_ids(spark):
    docs = spark.createDataFrame([(i % 3 or None, f"w{i} " * 5, "s", {"a": i}) for i in range(400)], "doc_id long, text string, source string, extra map<string,int>")
    drawn = [mixing.mix(d, most_copies=0.5).where("copies > 0").select("row.text") for d in (docs, docs.repartition(7).orderBy(F.desc("text")))]
    first, second = (sorted(rows(d)) for d in drawn)
    assert first == second and 190 <= len(first) <= 210


def test_near_duplicates_in_a_split_block(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 300)
    text = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([(i, text.replace(f"w{i + 7} ", "other ")) for i in range(40)], "doc_id long, text string")
    assert {r.component_id for r in ngram_join.near_duplicates(docs).collect()} == {0}


def test_line_rules(spark, odd_docs, no_docs):
    good = "This sentence has words, and it ends well. " * 3
    prose = "\n".join(f"Line{i} has words{i}, and{i} it{i} ends{i} well{i}." for i in range(12))
    texts = [prose, prose + "\nHome | About | News | Contact", "\n".join(["Home | News | Shop | Help"] * 9 + [f"{i} is fine." for i in range(9)]),
             " ".join(f"BUY{i}!!" for i in range(80)), "short one.", good, "a b c a b c x", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in line_rules.clean_lines(docs).collect()}
    assert [found[i].kept for i in range(8)] == [True, True, False, False, False, False, False, False]
    assert found[1].clean_text == prose and found[1].n_symbols == 3
    assert (found[2].n_dup_lines, found[3].removed_words) == (8, 80)
    assert found[6].n_repeat_words == 6 and found[6].word_chars == 7
    assert (found[7].n_words, found[7].base_failed) == (0, True)
    assert line_rules.clean_lines(odd_docs).count() == odd_docs.count() and rows(line_rules.clean_lines(no_docs)) == []


def test_repeated_words_equal_brute_force():
    rng = np.random.default_rng(0)
    for n in range(60):
        words = [b"%d" % x for x in rng.integers(0, 5, n)]
        windows = [tuple(words[i:i + 3]) for i in range(n - 2)]
        counts = Counter(windows)
        assert line_rules.repeated_words(words) == len({i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)})


def targets_by_resharing(sizes, weights, most):
    """Share, cut off, and share the excess again until nothing is above."""
    capped, total = set(), sum(sizes)
    while True:
        rest = [i for i in range(len(sizes)) if i not in capped]
        left = total - sum(most * sizes[i] for i in capped)
        share = {i: left * weights[i % len(weights)] / sum(weights[j % len(weights)] for j in rest) for i in rest}
        above = {i for i in rest if share[i] > most * sizes[i]}
        if not above:
            return [share.get(i, most * sizes[i]) for i in range(len(sizes))]
        capped |= above


def test_targets_and_mix(spark, odd_docs, no_docs):
    sizes = [10, 2000, 300, 5, 900, 40, 7000]
    table = spark.createDataFrame([(None if i == 6 else f"s{i}", s) for i, s in enumerate(sizes)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.target_words(table).collect()}
    assert [found[None if i == 6 else f"s{i}"] for i in range(7)] == pytest.approx(targets_by_resharing(sizes, (5, 2, 1), 3))

    docs = spark.createDataFrame([(i, "w " * (i % 40), f"s{min(i % 7, 3)}") for i in range(3000)], "doc_id long, text string, source string")
    drawn = mixing.mix(docs).select("row.*", "size", "target", "copies").cache()
    assert drawn.count() == 3000 and drawn.agg(F.max("copies")).first()[0] <= 3
    for r in drawn.groupBy("source").agg(F.first("target").alias("t"), F.sum(F.col("size") * F.col("copies")).alias("n")).collect():
        assert r.n == pytest.approx(r.t, rel=0.02)
    assert sorted(rows(drawn)) == sorted(rows(mixing.mix(docs.repartition(5)).select("row.*", "size", "target", "copies")))
    assert mixing.mix(odd_docs).count() == odd_docs.count() and rows(mixing.mix(no_docs)) == []


def test_automaton_finds_longest_matches():
    codes = [3, 4, 3, 3, 4, 5, 3, 4, 3]
    table, size = language.automaton(codes, 6), 6
    for start in range(9):
        for end in range(start + 1, 10):
            state = size
            for c in codes[start:end]:
                state = int(table[state + c])
                assert state
    assert table[table[size + 5] + 5] == 0  # 5, 5 does not occur


def test_languages(spark, odd_docs, no_docs):
    samples = {"en": "the quick brown fox jumps over the lazy dog and then the other thing that they thought of " * 3,
               "de": "der schnelle braune fuchs springt über den faulen hund und dann noch etwas anderes das sie dachten " * 3}
    docs = spark.createDataFrame([(1, "Then they thought of the fox."), (2, "Und dann springt der Hund!"), (3, "12 + 34 ² ½"), (4, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in language.identify(docs, samples).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found.values())
    learned = language.language_samples(odd_docs)
    assert set(learned) == {"en"} and language.identify(odd_docs, learned).count() == odd_docs.count()
    assert language.language_samples(no_docs) == {} and {r.lang_pred for r in language.identify(docs, {}).collect()} == {"und"}


def test_factorization_machine_learns_a_pair():
    """Two terms that mean something only together."""
    rng = np.random.default_rng(0)
    terms = [np.flatnonzero(rng.random(12) < 0.5) for _ in range(2000)]
    labels = np.array([float(0 in t and 1 in t) for t in terms], np.float32)
    model = toxicity.fit(terms, labels, rate=0.1)
    right = np.mean([(model.score(t) >= 0.5) == bool(y) for t, y in zip(terms, labels, strict=True)])
    assert right > 0.97


def test_factorization_machine_finds_a_pair_among_many_terms():
    """Two terms that say nothing alone: texts with both or with neither are alike."""
    rng = np.random.default_rng(0)
    pair = rng.random((4000, 2)) < 0.5
    terms = [np.unique([*np.flatnonzero(p), *rng.integers(10, 6010, 20)]) for p in pair]
    labels = (pair[:, 0] == pair[:, 1]).astype(np.float32)
    model = toxicity.fit(terms[:3000], labels[:3000])
    assert np.mean([(model.score(t) >= 0.5) == bool(y) for t, y in zip(terms[3000:], labels[3000:], strict=True)]) > 0.9


def test_toxicity_and_quality_on_odd_input(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(3, 1, 0), (8, 0, 1), (99, 1, 1), (None, 1, 1)], "doc_id long, toxic int, quality int")
    for docs in (odd_docs, no_docs):
        machine = toxicity.learn(docs, labelled.sample_labels(labels, "toxic", 10))
        judge = quality.learn(docs, labelled.sample_labels(labels, "quality", 10), docs.select("doc_id"))
        for scored in (toxicity.score(docs, machine), quality.score(docs, judge)):
            found = scored.collect()
            assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)


def test_quality_from_good_and_mixed_examples():
    rng = np.random.default_rng(0)
    good, bad = rng.normal(0, 1, (3000, 9)), rng.normal(0, 1, (1000, 9)) + [0, 0, 0, 6, 0, 0, 0, 0, 0]
    model = quality.fit(good[:1000], np.vstack([good[1000:2000], bad[:300]]))
    assert (model.score(good[2000:]) >= 0.3).mean() > 0.95 and (model.score(bad[300:]) < 0.3).mean() > 0.95


def test_licenses(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "code"), ("a/b/c/COPYING.txt", "Licensed under CC BY-NC 4.0."),
             ("a/b/c/d/y.py", "code\n# Licensed under the Apache License, Version 2.0.\ncode"), ("a/b/c/d/z.py", None), ("ab/q.py", "licensed fishing boats"),
             ("top.py", ""), (None, "x"), ("a/b/x.py", "code")]
    found = {r.path: (r.license, r.found, r.license_path) for r in licenses.scan(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"a/LICENSE": ("MIT", "notice", None), "a/b/x.py": ("MIT", "folder", "a"), "a/b/c/COPYING.txt": ("CC-BY-NC-4.0", "notice", None),
                     "a/b/c/d/y.py": ("Apache-2.0", "notice", None), "a/b/c/d/z.py": ("CC-BY-NC-4.0", "folder", "a/b/c"),
                     "ab/q.py": (None, None, None), "top.py": (None, None, None)}
    assert rows(licenses.scan(spark.createDataFrame([], "path string, text string"))) == []


def test_each_notice_names_its_licence(spark):
    notices = {"Licensed under CC BY 4.0.": "CC-BY-4.0", "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
               "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
               "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
               "Licensed under the GNU Lesser General Public License, version 3": "LGPL-3.0", "Released under the MIT License.": "MIT",
               "SPDX-License-Identifier: MIT": "MIT", "SPDX-License-Identifier: Apache-2.0": "Apache-2.0", "SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
               "SPDX-License-Identifier: Unheard-of-1.0": None, "You need a licence to fish here.": None}
    files = [(f"{i}.c", f"int x;\n// {notice}\nint y;") for i, notice in enumerate(notices)]
    found = {r.path: r.license for r in licenses.scan(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {f"{i}.c": name for i, name in enumerate(notices.values())}


def test_full_licence_texts(spark):
    """As projects keep them: with a holder, an introduction, other line breaks or without the appendix."""
    texts = licenses.full_texts()
    assert set(licenses.TEMPLATES) - set(texts) == {"CC-BY-NC-4.0"}  # known by its notices only
    files = []
    for name, text in texts.items():
        text = text.split("APPENDIX: How to apply")[0].split("How to Apply These Terms")[0]
        files += [(f"{name}/wrapped/LICENSE", f"Fish counter\n\nCopyright (c) 2019 Ada Example\n\n{text}"), (f"{name}/wrapped/src/x.py", "code"),
                  (f"{name}/flat/COPYING", " ".join(text.split())), (f"{name}/flat/y.py", None)]
    found = licenses.scan(spark.createDataFrame(files, "path string, text string")).collect()
    assert len(found) == 4 * len(texts)
    assert [(r.path, r.license) for r in found if r.license != r.path.split("/")[0]] == []


def test_licence_notices_in_long_lines(spark):
    paragraph = next(x for x in licenses.full_texts()["MIT"].split("\n") if x.startswith("Permission"))
    code = " ".join(f"x{i} = {i};" for i in range(90))
    prose = " ".join(f"word{i}" for i in range(90))
    files = [("a/LICENSE", "Licensed under CC BY-NC 4.0."), ("a/mit.py", f"# {paragraph}\ncode"),
             ("a/flat.js", f"/* Licensed under the Apache License, Version 2.0. */ {code}"),
             ("a/late.js", f"{code} /* This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. */ {code}"),
             ("a/run_on.txt", f"{prose} redistribution and use in source and binary forms, with or without modification, are permitted {prose}"),
             ("a/none.txt", f"{prose} licensed {prose}")]
    assert len(paragraph) > licenses.LONGEST_NOTICE
    found = {r.path: (r.license, r.found) for r in licenses.scan(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"a/LICENSE": ("CC-BY-NC-4.0", "notice"), "a/mit.py": ("MIT", "notice"), "a/flat.js": ("Apache-2.0", "notice"),
                     "a/late.js": ("MPL-2.0", "notice"), "a/run_on.txt": ("BSD-3-Clause", "notice"), "a/none.txt": ("CC-BY-NC-4.0", "folder")}


def test_fold_is_the_checksum_of_the_id(spark):
    found = spark.range(50).select("id", labelled.fold(F.col("id"), 5).alias("fold")).collect()
    assert all(r.fold == zlib.crc32(str(r.id).encode()) % 5 for r in found)
