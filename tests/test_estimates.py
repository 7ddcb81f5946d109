"""Sketches, samples, graph search and the model, checked against exact answers."""

from __future__ import annotations

import bisect
import collections
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tarmac.operators import approx, model
from tarmac.plans import estimate_jobs, flight_jobs, inputs
from tarmac.sources.flight_lines import split_records
from tests.test_text_jobs import python_words


@pytest.fixture(scope="module")
def corpus(sf001):
    return pq.read_table(f"{sf001}/text_lines.parquet").to_pylist()


def test_distinct_words_within_five_percent(spark, sf001, corpus):
    per_file = collections.defaultdict(set)
    for r in corpus:
        per_file[r["src_file"]].update(python_words(r["line"]))
    total = set().union(*per_file.values())
    got = {r.src_file: r.distinct_words for r in estimate_jobs.approx_distinct_words(spark, sf001).collect()}
    assert set(got) == set(per_file) | {None}
    for name, words in per_file.items():
        assert abs(got[name] - len(words)) <= 0.05 * len(words)
    assert abs(got[None] - len(total)) <= 0.05 * len(total)


def test_top_words_error_bounds(spark, sf001, corpus):
    exact = collections.Counter(w for r in corpus for w in python_words(r["line"]))
    n_total = sum(exact.values())
    k = 100
    got = {r.word: r.est_n for r in estimate_jobs.approx_top_words(spark, sf001, k).collect()}
    assert len(got) <= k
    for word, est in got.items():
        assert abs(est - exact[word]) <= 0.001 * n_total
    kth = sorted(exact.values(), reverse=True)[k - 1]
    for word, n in exact.items():
        if n > kth + 0.002 * n_total:
            assert word in got


def _rank_ok(values, v, q):
    """v is a value whose 1-based rank is within 1% of n of the nearest rank ceil(q * n)."""
    values = sorted(values)
    n = len(values)
    lo = bisect.bisect_left(values, v) + 1
    hi = bisect.bisect_right(values, v)
    target = max(1, math.ceil(q * n))
    return lo <= hi and (lo - 0.01 * n <= target <= hi + 0.01 * n)


def test_arrival_delay_quantiles_rank_bound(spark, sf001):
    recs = inputs.records(spark, sf001)
    from tarmac.functions import flag, strict_int

    usable = recs.filter(strict_int("month").between(1, 12) & ~flag("cancelled") & ~flag("diverted")
                         & strict_int("arr_delay").isNotNull())
    delays = collections.defaultdict(list)
    for r in usable.select(strict_int("month").alias("m"), strict_int("arr_delay").alias("d")).collect():
        delays[r.m].append(r.d)
    rows = estimate_jobs.approx_arrival_delay_quantiles(spark, sf001).collect()
    assert {r.month for r in rows} == set(delays)
    for r in rows:
        assert r.n == len(delays[r.month])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(delays[r.month], v, q)


def test_elapsed_quantiles_rank_bound(spark, sf001):
    typed = inputs.typed(spark, sf001, 19).filter((F.col("elapsed") != 0) & (F.col("sched_elapsed") != 0))
    values = collections.defaultdict(list)
    for r in typed.select("carrier", "elapsed").collect():
        values[r.carrier].append(r.elapsed)
    rows = estimate_jobs.approx_elapsed_quantiles_by_carrier(spark, sf001).collect()
    assert {r.carrier for r in rows} == set(values)
    for r in rows:
        assert r.n == len(values[r.carrier])
        assert _rank_ok(values[r.carrier], r.p50, 0.5)
        assert _rank_ok(values[r.carrier], r.p90, 0.9)


def test_distinct_tails_within_five_percent(spark, sf001):
    recs = inputs.records(spark, sf001)
    exact = collections.defaultdict(set)
    for r in recs.select("carrier", "tail_num").collect():
        exact[r.carrier]
        if r.tail_num not in ("NA", ""):
            exact[r.carrier].add(r.tail_num)
    got = {r.carrier: r.tails for r in estimate_jobs.approx_distinct_tails_by_carrier(spark, sf001).collect()}
    assert set(got) == set(exact)
    for carrier, tails in exact.items():
        assert abs(got[carrier] - len(tails)) <= 0.05 * len(tails)


def test_full_sample_is_the_exact_report(spark, sf0001):
    sampled = {r.month: r for r in approx.sampled_monthly_punctuality(
        inputs.typed(spark, sf0001), fraction=1.0).collect()}
    exact = {r.month: r for r in flight_jobs.monthly_punctuality(spark, sf0001).collect()}
    assert set(sampled) == set(exact)
    for m, r in exact.items():
        assert sampled[m].sampled == sampled[m].est_flights == r.flights
        assert sampled[m].pct_arr_late == pytest.approx(r.pct_arr_late)


def test_sample_does_not_depend_on_partitioning(spark, sf0001):
    typed = inputs.typed(spark, sf0001)
    a = approx.hash_sample(typed, 0.3, 11, "src_file", "byte_offset").select("src_file", "byte_offset")
    b = approx.hash_sample(typed.repartition(5), 0.3, 11, "src_file", "byte_offset").select(
        "src_file", "byte_offset")
    rows_a, rows_b = sorted(a.collect()), sorted(b.collect())
    assert rows_a == rows_b
    total = typed.count()
    assert 0.2 * total < len(rows_a) < 0.4 * total


def test_reachability_matches_breadth_first_search(spark, sf0001):
    typed = inputs.typed(spark, sf0001)
    edges = collections.defaultdict(set)
    for r in typed.filter(~F.col("cancelled")).select("origin", "dest").distinct().collect():
        edges[r.origin].add(r.dest)
    expected = {}
    for start in list(edges):
        seen, frontier, legs = {start}, [start], 0
        while frontier:
            legs += 1
            nxt = []
            for a in frontier:
                for b in edges.get(a, ()):
                    if b not in seen:
                        seen.add(b)
                        nxt.append(b)
                        expected[(start, b)] = legs
            frontier = nxt
        # A chain back to the start is not reported.
        expected.pop((start, start), None)
    got = {(r.origin, r.dest): r.legs for r in estimate_jobs.airport_reachability(spark, sf0001).collect()}
    assert got == expected


def _flight(carrier, origin, delay, i):
    return (f"2005,{i % 12 + 1},{i % 28 + 1},{i % 7 + 1},{900 + i % 60},900,1100,1100,{carrier},{i},"
            f"N{i},120,120,100,{delay},0,{origin},DST,500,5,5,0,,0,NA,NA,NA,NA,NA")


def test_model_is_no_worse_than_the_base_rate(spark, sf001):
    scored = estimate_jobs.late_arrival_model(spark, sf001)
    rows = scored.select("label", "prob_late").collect()
    base = sum(r.label for r in rows) / len(rows)

    def loss(p, y):
        p = min(max(p, 1e-9), 1 - 1e-9)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    model_loss = sum(loss(r.prob_late, r.label) for r in rows) / len(rows)
    base_loss = sum(loss(base, r.label) for r in rows) / len(rows)
    assert model_loss <= base_loss + 0.02


def test_route_delay_quantiles_rank_bound(spark, sf001):
    from tarmac.functions import flag, strict_int

    recs = inputs.records(spark, sf001)
    usable = recs.filter(~flag("cancelled") & ~flag("diverted") & strict_int("arr_delay").isNotNull())
    delays = collections.defaultdict(list)
    for r in usable.select("origin", "dest", strict_int("arr_delay").alias("d")).collect():
        delays[(r.origin, r.dest)].append(r.d)
    rows = estimate_jobs.approx_route_delay_quantiles(spark, sf001).collect()
    assert {(r.origin, r.dest) for r in rows} == set(delays)
    for r in rows:
        values = delays[(r.origin, r.dest)]
        assert r.n == len(values)
        assert _rank_ok(values, r.p50, 0.5)
        assert _rank_ok(values, r.p90, 0.9)


def test_no_flight_is_on_both_sides_of_the_split(spark, sf001):
    rows = model.model_rows(inputs.records(spark, sf001))
    sides = rows.groupBy("flight").agg(F.count_distinct("held_out").alias("n"))
    assert sides.where("n > 1").count() == 0 and rows.where("held_out").count() > 0


def test_an_error_below_any_sketch_is_refused(spark):
    with pytest.raises(ValueError, match="error must be at least"):
        approx.approx_top_words(spark.range(0), error=1e-6)
