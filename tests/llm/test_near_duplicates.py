"""Components, SimHash groups and vector groups against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from tarmac.llm.components import connected_components
from tarmac.llm.simhash import close_prints, fingerprint, near_duplicates, without_near_duplicates
from tarmac.llm.vectors import near_vectors

DOCS = "doc_id bigint, text string, fingerprint string, print int"


def smallest_reachable(nodes, linked):
    """Label each node with the smallest one it reaches, by repeated merging."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(3, 3), (None, 4), (5, None)]
    links += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(70)]
    rng.shuffle(links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    pairs = {(a, b) for a, b in links if a is not None and b is not None}
    nodes = sorted({x for p in pairs for x in p})
    want = smallest_reachable(nodes, lambda a, b: (a, b) in pairs)
    assert got == {n: c for n, c in want.items() if n != c}


def test_components_of_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).collect() == []


def slow_fingerprint(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", text.encode().lower().decode()) if text else []
    if not words:
        return 0
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_counts_every_shingle():
    for text in ["One two  three\tfour", "a", "a b", "b c d " * 50_000, "  ", "Ä ä x y z"]:
        assert fingerprint(text.encode(), 3) % (1 << 64) == slow_fingerprint(text)


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=400)) for _ in range(12)]
    texts += [t.replace("w5 ", "w6 ", 1) for t in texts] + [texts[0]] * 30 + [None, "", " \n", "one", "ONE", "one two"]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts, 10)]
    got = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    prints = {i: slow_fingerprint(t) for i, t, *_ in rows}
    want = smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in got.items()} == want


def test_repeated_and_null_ids_keep_their_rows(spark):
    rows = [(1, "a b c d", "", 0)] * 3 + [(None, "a b c d", "", 0), (None, "zz", "", 0)]
    got = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 1), (1, 1), (1, 1), (1, 1)]
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_one_row_of_each_group_is_kept_whatever_its_id(spark):
    rows = [(1, "a b c d", "", 0)] * 3 + [(None, "a b c d", "", 0), (2, "a b c d", "", 0), (2, "other words stand here", "", 0)]
    rows += [(None, "no id at all", "", 0)] * 2 + [(None, "nor has this one", "", 0)]
    got = without_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.text, r.doc_id) for r in got) == [
        ("a b c d", 1), ("no id at all", None), ("nor has this one", None), ("other words stand here", 2)]


def test_links_cover_all_prints_within_the_radius(spark):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(4)]
    prints = {b ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for b in base for _ in range(40)} | set(base)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = [(r.print, r.other) for r in close_prints(spark.createDataFrame(signed, "print bigint"), 2).collect()]
    assert all(((a ^ b) % (1 << 64)).bit_count() <= 2 for a, b in links)
    nodes = [s for s, in signed]
    pairs = {frozenset(p) for p in links}
    assert (smallest_reachable(nodes, lambda a, b: frozenset((a, b)) in pairs)
            == smallest_reachable(nodes, lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= 2))
    with pytest.raises(ValueError):
        close_prints(spark.createDataFrame(signed, "print bigint"), 3)


def test_vector_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("tarmac.llm.vectors.TILE", 64)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 24))
    rows = np.concatenate([c + rng.normal(size=(12, 24)) * spread for c, spread in zip(centres, np.linspace(.1, .4, 20))])
    vectors = [r.astype("f4").tolist() for r in rows] + [[1.0] * 24] * 40 + [[1e-30] * 24, [3e38] * 24]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 1.0], [2.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(vectors + odd, 5)), "vec_id bigint, embedding array<float>")
    got = {r.vec_id: r for r in near_vectors(table.selectExpr("*", "'x' as vector", "1 as copies")).collect()}
    units = np.array(vectors, "f8")
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    want = smallest_reachable(list(range(len(vectors))), lambda a, b: near[a, b])
    for i in range(len(vectors)):
        assert (got[i + 5].n_links, got[i + 5].component_id) == (near[i].sum() - 1, want[i] + 5)
    first = 5 + len(vectors)
    assert [got[first + i].n_links for i in range(8)] == [0] * 6 + [1, 1]
    assert [got[first + i].component_id - first for i in range(8)] == [0, 1, 2, 3, 4, 5, 6, 6]
    assert all(r.kept == (r.component_id == i) for i, r in got.items())
    assert near_vectors(table.limit(0)).count() == 0
