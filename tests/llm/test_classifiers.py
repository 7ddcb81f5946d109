"""Classifiers: held-out accuracy on the smaller tables, the word matcher against edit distances, and odd rows."""

from __future__ import annotations

import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from tarmac.llm.quality import DIMENSIONS, SIGNS, buckets_of, good_documents, quality_scores, word_vectors
from tarmac.llm.toxicity import Matcher, features, learn_lexicon, toxicity_scores

DOCS = "doc_id bigint, text string, label string, features string"
LABELS = "doc_id bigint, quality int, toxic int"


def held_out(scores, labels, column):
    known = {r.doc_id: r[column] for r in labels.collect() if r[column] is not None}
    return [(r.predicted, known[r.doc_id]) for r in scores.collect() if r.held_out and r.doc_id in known]


def test_held_out_accuracy(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    pairs = held_out(quality_scores(docs, labels), labels, "quality")
    assert np.mean([p == y for p, y in pairs]) > 0.93
    pairs = held_out(toxicity_scores(docs, labels), labels, "toxic")
    assert np.mean([p == y for p, y in pairs]) > 0.93
    assert np.mean([p for p, y in pairs if y]) > 0.6


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_matcher_finds_what_lies_within_one_edit():
    rng = random.Random(3)
    # Made-up terms.
    lexicon = ["abcab", "bcabca", "abc", "caca*", "aabbcc"]
    matcher = Matcher(lexicon)
    for _ in range(20_000):
        word = "".join(rng.choices("abcd", k=rng.randrange(9)))
        found = {(0, t) for t in lexicon if word == t or t[-1] == "*" and word.startswith(t[:-1])}
        found |= {(1, t) for t in lexicon if t[-1] != "*" and len(t) >= 5 and distance(word, t) == 1}
        best = min(found, default=None)
        assert matcher[word] == (best and (best[1], best[0])), word


def test_learned_words_are_found_misspelled_beside_their_stems(spark):
    # Made-up terms.
    rows = [("you badword", 1)] * 5 + [("you there", 0)] * 5
    lexicon = learn_lexicon(spark.createDataFrame(rows, "text string, label int"))
    matcher = Matcher(list(lexicon))
    assert matcher["bdword"] == ("badword", 1) and matcher["badword"][1] == 0 and matcher["badwords"][1] == 0


def test_quotation_and_misspelling_are_told_apart():
    # A made-up term.
    matcher, weights = Matcher(["badword"]), {"badword": 1.0}
    hits = [features(t, matcher, weights)[:4] for t in ("you badword", 'they wrote "badword" there', "you badwrd", "clean", None)]
    assert [[i for i, x in enumerate(h) if x] for h in hits] == [[0], [1], [2], [], []]


def test_odd_rows_get_scores(spark):
    rows = [(None, None, "", ""), (1, "", "", ""), (1, "a b", "", ""), (2, "w " * 100_000, "", "")]
    docs, none = spark.createDataFrame(rows, DOCS), spark.createDataFrame([], LABELS)
    some = spark.createDataFrame([(1, 1, None), (1, 0, 1), (2, None, 0), (None, 1, 1), (9, 1, 1)], LABELS)
    for scores in (quality_scores, toxicity_scores):
        for labels in (none, some):
            got = scores(docs, labels).collect()
            assert len(got) == 4 and all(0 <= r.score <= 1 and r.predicted in (0, 1) and r.held_out is not None for r in got)
            assert scores(docs.limit(0), labels).count() == 0
    assert good_documents(docs, some).columns == docs.columns


def test_rows_that_share_an_id_are_judged_by_their_own_texts(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    alike = docs.withColumn("copy", F.col("doc_id")).unionByName(docs.selectExpr("CAST(NULL AS BIGINT) AS doc_id", "* EXCEPT (doc_id)", "doc_id AS copy"))
    got = good_documents(alike, labels).groupBy("copy").count().collect()
    assert 0 < len(got) < docs.count() and {r["count"] for r in got} == {2}


def test_word_vectors_sum_the_vectors_of_their_texts(spark):
    texts = ["a b a", "b c!", None, "", "a b a", "é"]
    sums = {}
    for text in texts:
        data = (text or "").encode()
        rng = np.random.default_rng(zlib.crc32(data))
        signature = np.zeros(DIMENSIONS)
        for place, sign in zip(rng.integers(DIMENSIONS, size=SIGNS), rng.choice((-1.0, 1.0), SIGNS)):
            signature[place] += sign
        for bucket in buckets_of(data):
            sums[bucket] = sums.get(bucket, 0) + signature
    vectors = word_vectors(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))
    assert set(np.flatnonzero(np.abs(vectors).sum(1))) == set(sums) and len(sums) == 5
    for bucket, total in sums.items():
        assert np.allclose(vectors[bucket], total / np.linalg.norm(total), atol=1e-6)
