"""Benchmark passages in documents against a search of every window."""

from __future__ import annotations

import hashlib
import random
import re

from tarmac.llm.decontamination import contamination, decontaminated, passages, positional_index

DOCS = "doc_id bigint, text string, segment string, item string"
ITEMS = "item_id bigint, text string, document int"


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def slow(text, items, width=10):
    doc, hit, names = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(width, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(doc) - size + 1):
            if tuple(doc[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                names.add(str(name))
    return len(doc), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit)


def test_hits_match_a_search_of_every_window(spark, monkeypatch):
    monkeypatch.setattr("tarmac.llm.decontamination.SLICE_BYTES", 300)
    rng = random.Random(9)
    vocabulary = ["the", "of", "É", "ab", "x1", *(f"w{i}" for i in range(25))]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([4, 9, 10, 11, 30])))) for i in range(8, 20)]
    items += [(30, None), (31, "?!"), (8, "zz yy"), (32, "the the the the the the the the the the the")]
    rows = []
    for i in range(150):
        text = rng.choices(vocabulary, k=rng.randrange(60))
        for _ in range(rng.randrange(3)):
            piece = words(rng.choice(items)[1])
            cut = rng.randrange(len(piece) + 1)
            text[rng.randrange(len(text) + 1):0] = piece[cut // 3:] if cut % 2 else piece
        rows.append((i, rng.choice([" ", ", ", "\n"]).join(text).upper() if i % 4 == 0 else "-".join(text), "clash", "clash"))
    rows += [(200, None, "", ""), (201, "", "", ""), (202, "the " * 5000, "", ""), (203, "ZZ yY", "", "")]
    docs, benchmark = spark.createDataFrame(rows, DOCS).repartition(3), spark.createDataFrame([(*i, 1) for i in items], ITEMS)
    got = {r.doc_id: tuple(r)[1:6] for r in contamination(docs, benchmark).collect()}
    want = {r[0]: slow(r[1], items) for r in rows}
    # "É" is no ASCII letter, so upper() above changes nothing in it.
    assert got == want and sum(w[4] for w in want.values()) > 40
    kept = {r.doc_id for r in decontaminated(docs, benchmark).collect()}
    assert kept == {i for i, w in want.items() if not w[4]}


def test_near_passages_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "q a b c d e f g h i j", "", ""), (2, "a b c e d f g h i j", "", ""), (3, "a b c d e", "", "")], DOCS)
    items = spark.createDataFrame([(7, "a b c d e f g h i j", 1)], ITEMS)
    found = passages(positional_index(docs), items).orderBy("document").collect()
    assert sorted((r.item, r.start, r.exact) for r in found) == [("7", 0, False), ("7", 1, True)]
    assert {r.doc_id: (r.n_items, r.n_near_items) for r in contamination(docs, items).collect()} == {1: (1, 1), 2: (0, 1), 3: (0, 0)}
    assert contamination(docs.limit(0), items).count() == 0
    assert {r.contaminated for r in contamination(docs, items.limit(0)).collect()} == {False}


def test_rows_without_an_id_are_dropped_by_their_own_texts(spark):
    docs = spark.createDataFrame([(None, "q a b c d e f g h i j", "", ""), (None, "clean", "", ""), (None, None, "", "")], DOCS)
    items = spark.createDataFrame([(7, "a b c d e f g h i j", 1)], ITEMS)
    assert {r.text for r in decontaminated(docs, items).collect()} == {"clean", None}
