"""Similar files against a comparison of every pair."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tarmac.operators.similar_files import similar_files, similar_sets


def test_blocks_do_not_change_the_pairs(spark, monkeypatch):
    rng = random.Random(3)
    sets = {f"f{i:02}": rng.sample(range(40), rng.randrange(1, 40)) for i in range(40)}
    files = spark.createDataFrame([(f, [str(w) for w in words], len(words)) for f, words in sets.items()], "src_file string, words array<string>, size bigint")
    want = sum(len({*a} & {*b}) >= 0.4 * len({*a} | {*b}) for a, b in combinations(sets.values(), 2))
    for block in (1 << 22, 300):
        monkeypatch.setattr("tarmac.operators.similar_files.BLOCK_WORDS", block)
        pairs = [frozenset(r[:2]) for r in similar_sets(files, 0.4).collect()]
        assert len(pairs) == len({*pairs}) == want > 0
