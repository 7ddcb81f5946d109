"""Top-k with competition ranks, against a brute-force ranking in Python."""

from __future__ import annotations

import pytest

from tarmac.operators.ranking import top_ranked

VALUES = [9, 7, 7, 7, 5, 5, 3, 1, 1, 1, 1, None]


def _brute(values, k):
    present = [v for v in values if v is not None]
    ranked = [(1 + sum(1 for u in present if u > v), v) for v in present]
    return sorted((r, v) for r, v in ranked if r <= k)


@pytest.mark.parametrize("k", [0, 1, 2, 3, 4, 5, 6, 7, 8, 11, 50])
def test_top_ranked_matches_brute_force(spark, k):
    df = spark.createDataFrame([(f"w{i}", v) for i, v in enumerate(VALUES)], "key string, n int")
    got = sorted((r["rank"], r["n"]) for r in top_ranked(df, "n", k).collect())
    assert got == _brute(VALUES, k)
