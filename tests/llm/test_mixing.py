"""Source targets and the mixture that meets them."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tarmac.llm.mixing import mixed, mixture

DOCS = "doc_id bigint, text string, source string, full string, limit int, target string"


def targets(sizes, weights=(1, 2, 3), repeats=3):
    """Share all words by weight, over and over, until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed, total = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in fixed]
        rate = (total - sum(fixed.values())) / (sum(weight[s] for s in free) or 1)
        over = [s for s in free if rate * weight[s] > repeats * sizes[s]]
        if not over:
            return {**fixed, **{s: rate * weight[s] for s in free}}
        fixed |= {s: float(repeats * sizes[s]) for s in over}


def corpus():
    rng = random.Random(4)
    names = ["b", "a", None, "Z", "é", "tiny", "empty"]
    share = [60, 10, 8, 8, 8, 1, 1]
    rows = []
    for i in range(3000):
        source = rng.choices(names, share)[0]
        text = None if source == "empty" and i % 2 else "" if source == "empty" else "w x y\n" * rng.randrange(1, 30)
        rows.append((i, text, source, "clash", 1, "clash"))
    return rows


def test_sources_meet_their_targets(spark):
    rows = corpus()
    got = mixture(spark.createDataFrame(rows, DOCS)).collect()
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows}
    source = {r[0]: r[2] for r in rows}
    sizes = {}
    for i, s in source.items():
        sizes[s] = sizes.get(s, 0) + size[i]
    want = targets(sizes)
    assert len(got) == len(rows)
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        assert (r.size, r.source_size) == (size[r.doc_id], sizes[source[r.doc_id]])
        assert abs(r.target - want[source[r.doc_id]]) < 1e-6 * (1 + r.target) and r.taken == r.copies * r.size <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - want[s]) <= 30 for s in sizes), (taken, want)
    again = mixture(spark.createDataFrame(rows[::-1], DOCS).repartition(7)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


def test_the_mixture_repeats_rows_as_decided(spark):
    docs = spark.createDataFrame(corpus(), DOCS)
    copies = {r.doc_id: r.copies for r in mixture(docs).collect() if r.copies}
    rows = mixed(docs)
    assert rows.columns == docs.columns
    assert {r.doc_id: r["count"] for r in rows.groupBy("doc_id").count().collect()} == copies


def test_empty_and_repeated_rows(spark):
    assert mixture(spark.createDataFrame([], DOCS)).count() == 0
    rows = [(None, None, None, "", 1, "")] * 3 + [(1, "a b", "s", "", 1, "")] * 4
    got = mixture(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(r.taken for r in got) == [0, 0, 0, 2, 2, 2, 2]


def test_small_sources_come_close_too(spark, sf001):
    """Sources of a few dozen documents, some of which hold a tenth of their source's words."""
    got = mixture(spark.read.parquet(f"{sf001}/documents.parquet"))
    sources = got.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert len(sources) > 15 and all(abs(s.taken - s.target) <= 0.05 * s.target for s in sources), sources
