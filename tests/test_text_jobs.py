"""Text counting on small hand-written lines and, by brute force, on the corpus tables."""

from __future__ import annotations

import collections
import datetime as dt
import glob
import re

import pyarrow.parquet as pq
import pytest

from tarmac.operators import text
from tarmac.plans import text_jobs
from tarmac.sources import sinks

# A word list, one word per line; the first line ends in a space.
WORDS = ["java ", "python", "php", "java", "ruby", "php", "java", "java"]

# Prose made up for the test: punctuation, case, an accented word, a blank line.
PROSE = ["The cat's hat; the CAT!", "(Été) well-known_word", "", "..."]

CONTROL = "".join(chr(i) for i in range(33))
WORD_SPLIT = re.compile(r"[ .,;?()':_#$\"]+")


def python_words(line: str) -> list[str]:
    t = line[:-1] if line.endswith("\r") else line
    return [w for w in (p.strip(CONTROL).lower() for p in WORD_SPLIT.split(t)) if w]


def _counts(df, key):
    return {r[key]: r["n"] for r in df.collect()}


@pytest.fixture(scope="module")
def corpus(sf001):
    return pq.read_table(f"{sf001}/text_lines.parquet").to_pylist()


def test_word_counts_match_brute_force(spark, sf001, corpus):
    exact = collections.Counter(w for r in corpus for w in python_words(r["line"]))
    assert _counts(text_jobs.word_counts(spark, sf001), "word") == exact
    assert _counts(text_jobs.word_length_counts(spark, sf001), "length") == collections.Counter(
        len(w) for w in exact.elements())
    assert _counts(text_jobs.initial_counts(spark, sf001), "initial") == collections.Counter(
        w[0] for w in exact.elements())


def test_word_counts_by_file_sum_to_word_counts(spark, sf001, corpus):
    per_file = collections.Counter()
    for r in corpus:
        for w in python_words(r["line"]):
            per_file[(r["src_file"], w)] += 1
    got = {(r.src_file, r.word): r.n for r in text_jobs.word_counts_by_file(spark, sf001).collect()}
    assert got == per_file


def test_totals_agree(spark, sf001, corpus):
    row = text_jobs.text_count_totals(spark, sf001).first()
    words = sum(len(python_words(r["line"])) for r in corpus)
    assert row.lines == len(corpus)
    assert row.words == row.words_by_length == row.words_by_initial == words
    assert row.blank_lines == sum(1 for r in corpus if not r["line"].strip(CONTROL))
    for distinct, job in [(row.distinct_lines, text_jobs.line_counts), (row.distinct_words, text_jobs.word_counts),
                          (row.distinct_tokens, text_jobs.token_counts)]:
        assert distinct == job(spark, sf001).count()


def test_corpus_file_stats(spark, sf001, corpus):
    stats = {r.src_file: r for r in text_jobs.corpus_file_stats(spark, sf001).collect()}
    by_file = collections.defaultdict(list)
    for r in corpus:
        by_file[r["src_file"]].append(r["line"])
    assert set(stats) == set(by_file)
    for name, lines in by_file.items():
        s = stats[name]
        assert s.lines == len(lines)
        assert s.words == sum(len(python_words(x)) for x in lines)
        assert s.chars == sum(len(x[:-1] if x.endswith("\r") else x) for x in lines)
        assert s.bytes == sum(len(x.encode("utf-8")) + 1 for x in lines)


def test_shard_numbers_name_the_file(spark, sf0001):
    rows = text_jobs.word_count_shards(spark, sf0001, 3).collect()
    assert {r.shard for r in rows} <= {0, 1, 2}
    assert sorted((r.word, r.n) for r in rows) == sorted(map(tuple, text_jobs.word_counts(spark, sf0001).collect()))
    one = text_jobs.word_count_shards(spark, sf0001, 1).collect()
    assert {r.shard for r in one} == {0}


def test_pairs_format(spark, scratch):
    counts = spark.createDataFrame([("", 2), ("The", 1)], "token string, n bigint")
    out = f"{scratch}/pairs"
    sinks.write_pairs(counts, out, "token")
    lines = sorted(sum((open(p).read().splitlines() for p in glob.glob(f"{out}/part-*")), []))
    assert lines == ["(,2)", "(The,1)"]


def test_word_counts_by_landing_month_match_brute_force(spark, sf001, corpus):
    per_month = collections.Counter()
    for r in corpus:
        at = r["loaded_at"].astimezone(dt.timezone.utc)
        for w in python_words(r["line"]):
            per_month[(dt.date(at.year, at.month, 1), w)] += 1
    got = {(r.landing_month, r.word): r.n
           for r in text_jobs.word_counts_by_landing_month(spark, sf001).collect()}
    assert got == per_month
