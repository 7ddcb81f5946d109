"""Runs of repeated words against a search that tries every period."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tarmac.llm.repeats import Extensions, find_runs, periodic_runs, run_digests


def slow_runs(words, least_words, least_periods):
    """Every period's maximal stretches; one that a shorter period explains is not a run of its own."""
    found = {}
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least_words, least_periods * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((s, length, p) for (s, length), p in found.items())


def made_up(rng):
    """Words with periodic parts, some inside each other, some broken by one word."""
    words = []
    for _ in range(rng.randrange(1, 6)):
        root = rng.choices("abcd", k=rng.randrange(1, 12))
        words += (root * rng.randrange(1, 9))[:rng.randrange(1, 70)] + rng.choices("abcdxyz", k=rng.randrange(3))
    return words * rng.choice([1, 1, 1, 3])


@pytest.mark.parametrize("least_words, least_periods", [(24, 3), (4, 2), (1, 2), (9, 4)])
def test_runs_match_brute_force(least_words, least_periods):
    rng = random.Random(least_words)
    for _ in range(300):
        words = made_up(rng)
        assert list(map(tuple, find_runs(words, least_words, least_periods).tolist())) == slow_runs(words, least_words, least_periods)


def test_common_beginnings_of_suffixes():
    rng = random.Random(3)
    symbols = [*rng.choices([1, 2], k=60), *[1, 2, 2] * 20, 0]
    a, b = (np.array(x) for x in zip(*((i, j) for i in range(len(symbols)) for j in range(len(symbols)) if i != j)))
    for i, j, length in zip(a, b, Extensions(symbols)(a, b)):
        assert symbols[i:i + length] == symbols[j:j + length] and symbols[i + length] != symbols[j + length]


def test_long_texts():
    words = [str(i) for i in range(5000)] + ["a"] * 30_000 + ["b", "c"] * 20_000
    assert find_runs(words).tolist() == [[5000, 30_000, 1], [35_000, 40_000, 2]]


def test_digests_and_odd_rows(spark):
    texts = {1: " x\ta b " + "c d e " * 8 + "c  f", 2: None, 3: "", 4: "one two", 5: "a " * 24 + "b " * 24, 6: "a " * 23}
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()] * 2, "doc_id bigint, text string, runs string")
    rows = run_digests(periodic_runs(docs)).collect()
    got = {r.doc_id: tuple(r)[1:] for r in rows}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert len(rows) == 12
    assert got == {
        1: (1, 3, 25, 3, 8333, sha("3,25,3\n"), sha("x a b c d e f")),
        2: (0, None, None, None, None, sha(""), sha("")), 3: (0, None, None, None, None, sha(""), sha("")),
        4: (0, None, None, None, None, sha(""), sha("one two")),
        5: (2, 0, 24, 1, 24000, sha("0,24,1\n24,24,1\n"), sha("a b")),
        6: (0, None, None, None, None, sha(""), sha(("a " * 23).strip()))}
    assert periodic_runs(docs.limit(0)).collect() == []
