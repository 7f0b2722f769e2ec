"""SimHash near-duplicates against a comparison of all pairs; all texts are made up."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from waymark.llm import simhash


def groups(n: int, links) -> list[int]:
    """Smallest member of each member's component."""
    group = list(range(n))
    for i, j in links:
        low, high = sorted((group[i], group[j]))
        if low != high:
            group = [low if g == high else g for g in group]
    return group


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    values = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def scattered(rng: np.random.Generator, n: int, most_flips: int) -> np.ndarray:
    """Random fingerprints, and some with a few bits flipped."""
    base = rng.integers(0, 2 ** 64, n, dtype=np.uint64)
    flip = lambda: np.uint64(sum(1 << int(b) for b in rng.choice(64, rng.integers(1, most_flips), replace=False)))
    return rng.permutation(np.unique(np.concatenate([base, np.array([x ^ flip() for x in np.repeat(base[: n // 3], 5)], np.uint64)])))


@pytest.mark.parametrize("radius", [0, 1, 3, 6])
def test_links_connect_what_all_pairs_do(radius):
    prints = scattered(np.random.default_rng(radius), 300, 6)
    wanted = groups(len(prints), zip(*np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= radius), strict=True))
    links = simhash.spanning_links(prints, radius)
    assert groups(len(prints), links) == wanted and len(links) == len(prints) - len(set(wanted))


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", 20)
    monkeypatch.setattr(simhash, "PIECE", 15)
    monkeypatch.setattr(simhash, "VOTE_ROWS", 100)
    rng = np.random.default_rng(0)
    base = [" ".join(f"w{x}" for x in rng.integers(0, 900, 250)) for _ in range(30)]
    texts = [None, "", " \n", "one", "One TWO", "naïve café\x85x y z", *base, *(f"{t} end" for t in base), *(f"new {t[:-3]}" for t in base), base[3].upper(),
             " ".join(f"long{i}" for i in range(9_000))]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id bigint, text string, fingerprint string, root int")
    prints = [plain_fingerprint(t) for t in texts]
    wanted = groups(len(texts), ((i, j) for i, a in enumerate(prints) for j, b in enumerate(prints[:i]) if (a ^ b).bit_count() <= 3))
    assert len(set(wanted)) < len(texts) - 20
    found = simhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.fingerprint % 2 ** 64, r.component_id) for r in found) == list(zip(range(len(texts)), prints, wanted, strict=True))


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(5, "a b c d"), (5, "other words here"), (7, "a b c d"), (None, "a b c d"), (None, "alone")], "doc_id long, text string")
    found = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()), key=str)
    assert found == [(5, 5), (5, 5), (7, 5), (None, 5), (None, None)]
    assert simhash.near_duplicates(docs.limit(0)).collect() == []
