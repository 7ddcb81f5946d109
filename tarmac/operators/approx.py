"""Approximate answers with stated error bounds, for data too large to count exactly.

* distinct counts use HyperLogLog sketches merged across tasks and files;
* quantiles use Spark's mergeable quantile summaries;
* heavy hitters use Spark's frequent-items sketch, of a fixed size whatever
  the vocabulary;
* sampling hashes each row's key, so the sample does not depend on the
  partitioning and is the same when a task is re-run.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import flag, strict_int, strip_cr
from tarmac.operators.flights import with_punctuality_flags
from tarmac.operators.punctuality import punctuality_counts, rates_from_counts
from tarmac.operators.text import word_array, word_occurrences

# HyperLogLog size: 2^16 buckets keep the relative standard error near 0.4%.
HLL_LG_K = 16
# Quantile summaries: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_words(lines: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct words per file, plus a row with a null ``src_file`` for all files.

    Per-file sketches are built in one aggregation and unioned for the
    total, so the words are read once.  A file without words reports 0.
    """
    sketches = lines.select("src_file", F.explode_outer(word_array(strip_cr(F.col("line")))).alias("word")).groupBy(
        "src_file").agg(F.hll_sketch_agg("word", lg_k).alias("_sketch"))
    per_file = sketches.select("src_file", F.hll_sketch_estimate("_sketch").cast("bigint").alias("distinct_words"))
    total = sketches.agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("_sketch")), F.lit(0))
        .cast("bigint").alias("distinct_words")
    ).select(F.lit(None).cast("string").alias("src_file"), "distinct_words")
    return per_file.unionByName(total)


# The largest frequent-items sketch that Spark makes.
MAX_TRACKED = 1_000_000


def approx_top_words(lines: DataFrame, k: int = 100, error: float = 0.0005) -> DataFrame:
    """Up to k frequent words with estimates ``est_n`` that miss by at most ``error * N``.

    Any word whose exact count exceeds the k-th largest exact count by more
    than ``2 * error * N`` is returned.  Each task keeps a frequent-items
    sketch of a fixed number of words.  Raises ValueError for an ``error`` too
    small for any sketch.
    """
    # A sketch that tracks m words misses a count by at most 3.5 * N / m.
    tracked = max(k, math.ceil(3.5 / error))
    if tracked > MAX_TRACKED:
        raise ValueError(f"error must be at least {3.5 / MAX_TRACKED} and k at most {MAX_TRACKED}")
    top = word_occurrences(lines).agg(F.expr(f"approx_top_k(word, {k}, {tracked})").alias("top"))
    return top.select(F.inline("top")).toDF("word", "est_n")


def approx_arrival_delay_quantiles(records: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per month: flights with a real arrival delay (not cancelled or diverted), p50, p90, p99."""
    month = strict_int("month")
    delay = strict_int("arr_delay")
    usable = (month.between(1, 12) & ~flag("cancelled") & ~flag("diverted") & delay.isNotNull())
    rows = records.filter(usable).select(month.alias("month"), delay.alias("d"))
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("month").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "month", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def approx_route_delay_quantiles(records: DataFrame,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per origin and destination pair: flights with a real arrival delay, p50 and p90.

    A long delay tail on a route shows in p90 even when its mean looks
    ordinary.  The quantile summaries combine map-side, so a hub's many
    routes and busy pairs cost one summary per task before the shuffle.
    """
    delay = strict_int("arr_delay")
    usable = ~flag("cancelled") & ~flag("diverted") & delay.isNotNull()
    rows = records.filter(usable).select("origin", "dest", delay.alias("d"))
    q = F.percentile_approx("d", [0.5, 0.9], accuracy)
    return rows.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "origin", "dest", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_elapsed_quantiles_by_carrier(typed: DataFrame,
                                        accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per carrier with a usable flight: count, median and 90th percentile of actual duration."""
    usable = typed.filter((F.col("elapsed") != 0) & (F.col("sched_elapsed") != 0))
    q = F.percentile_approx("elapsed", [0.5, 0.9], accuracy)
    return usable.groupBy("carrier").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "carrier", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_distinct_tails_by_carrier(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per carrier: estimated distinct tail numbers, leaving out 'NA' and empty."""
    tail = F.when(~F.col("tail_num").isin("NA", ""), F.col("tail_num"))
    return records.groupBy("carrier").agg(
        F.approx_count_distinct(tail, rsd).cast("bigint").alias("tails"))


def hash_sample(df: DataFrame, fraction: float, seed: int, *keys: str) -> DataFrame:
    """Rows whose hashed key falls in the first ``fraction`` of the hash range."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    buckets = 1 << 30
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(buckets))
    return df.filter(h < F.lit(int(fraction * buckets)))


def sampled_monthly_punctuality(typed: DataFrame, fraction: float = 0.1, seed: int = 7,
                                late_at: int = 5) -> DataFrame:
    """Monthly punctuality estimated from a hash sample of flights.

    Adds ``sampled`` (flights in the sample), ``est_flights`` (scaled up)
    and ``arr_late_margin``, the half-width in points of a 95% confidence
    interval for the late-arrival rate.
    """
    sample = hash_sample(typed, fraction, seed, "src_file", "byte_offset")
    rates = rates_from_counts(punctuality_counts(with_punctuality_flags(sample, late_at), ["month"]),
                              ["month"])
    p = F.col("pct_arr_late") / 100.0
    margin = F.lit(196.0) * F.sqrt(p * (1 - p) / F.col("flights"))
    return rates.select(
        "month",
        F.col("flights").alias("sampled"),
        F.round(F.col("flights") / fraction).cast("bigint").alias("est_flights"),
        "pct_arr_on_time", "pct_dep_on_time", "pct_arr_late", "pct_dep_late",
        "pct_cancelled", "pct_diverted",
        margin.alias("arr_late_margin"),
    )
