"""Load audits: per-file line accounting, field validity, late deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import day_number, is_int_text, strict_int
from tarmac.operators.flights import with_punctuality_flags
from tarmac.operators.punctuality import RATE_COLUMNS, punctuality_counts, rates_from_counts
from tarmac.sources.flight_lines import BLANK, HEADER, RECORD, SHORT, line_kinds

# Default landing-delay bucket edges, in days after the end of the flight month:
# by month end, within a month, within a quarter, later.
LANDING_DELAY_EDGES = (0.0, 31.0, 92.0)

# Integer fields checked by the field audit, with the values they may take
# (None: any 32-bit integer).
CHECKED_FIELDS = (
    ("year", None),
    ("month", (1, 12)),
    ("day", (1, 31)),
    ("elapsed", None),
    ("sched_elapsed", None),
    ("arr_delay", None),
    ("dep_delay", None),
    ("cancelled", (0, 1)),
    ("diverted", (0, 1)),
)


def flight_file_audit(lines: DataFrame, min_fields: int = 24) -> DataFrame:
    """Per delivered file: lines, headers, blank, short, records, CRLF lines and bytes.

    headers + blank + short + records = lines.
    """
    kinds = line_kinds(lines, min_fields)
    return kinds.groupBy("src_file").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == HEADER).alias("headers"),
        F.count_if(F.col("kind") == BLANK).alias("blank"),
        F.count_if(F.col("kind") == SHORT).alias("short"),
        F.count_if(F.col("kind") == RECORD).alias("records"),
        F.count_if(F.col("line").endswith("\r")).alias("crlf_lines"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"),
    )


def flight_field_quality(records: DataFrame) -> DataFrame:
    """Per numeric field: records, 'NA', empty, other non-integers, integers out of range.

    One pass computes every count; the single result row is then turned
    into one row per field.
    """
    aggs = [F.count(F.lit(1)).alias("records")]
    for name, domain in CHECKED_FIELDS:
        c = F.col(name)
        good = is_int_text(c)
        aggs += [
            F.count_if(c == "NA").alias(f"{name}__na"),
            F.count_if(c == "").alias(f"{name}__empty"),
            F.count_if(c.isNotNull() & (c != "NA") & (c != "") & ~good).alias(f"{name}__bad"),
        ]
        if domain is None:
            aggs.append(F.lit(0).cast("bigint").alias(f"{name}__range"))
        else:
            v = strict_int(c)
            aggs.append(F.count_if(good & ~v.between(*domain)).alias(f"{name}__range"))
    totals = records.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(name).alias("field"),
            F.col("records").alias("records"),
            F.col(f"{name}__na").alias("na"),
            F.col(f"{name}__empty").alias("empty"),
            F.col(f"{name}__bad").alias("other_bad"),
            F.col(f"{name}__range").alias("out_of_range"),
        )
        for name, _ in CHECKED_FIELDS
    ])
    return totals.select(F.inline(rows))


DAY_MICROS = 86_400_000_000


def late_flight_files(typed: DataFrame, late_days: float = 31) -> DataFrame:
    """Files that landed more than ``late_days`` after the end of their latest flight month.

    ``typed`` needs ``src_file, loaded_at, year, month``.  The month of a file
    is the greatest valid (year, month) among its flights; its end is the
    first instant of the following month, in UTC.
    """
    valid = typed.filter(F.col("year").isNotNull() & F.col("month").between(1, 12))
    per_file = valid.groupBy("src_file").agg(
        F.max(F.col("year").cast("bigint") * 12 + F.col("month") - 1).alias("_ym"),
        F.min("loaded_at").alias("loaded_at"),
    )
    y, m = F.floor(F.col("_ym") / 12), F.pmod("_ym", F.lit(12)) + 1
    next_month = day_number(F.when(m == 12, y + 1).otherwise(y), m % 12 + 1, F.lit(1))
    # Whole days and the rest apart, so that no year overflows.
    micros, rest = F.unix_micros("loaded_at"), F.pmod(F.unix_micros("loaded_at"), F.lit(DAY_MICROS))
    lateness = (micros - rest) / DAY_MICROS - next_month + rest / DAY_MICROS
    out = per_file.select(
        "src_file",
        F.format_string("%04d-%02d", y, m).alias("flight_month"),
        "loaded_at",
        lateness.alias("lateness_days"),
    )
    return out.filter(F.col("lateness_days") > late_days)


def days_after_month(at: Column, year: Column, month: Column) -> Column:
    """Days from the end of (year, month) to ``at``; negative if ``at`` is inside or before it.

    The end is the first instant of the following month in UTC.
    It is null unless that month falls in years 1 to 9999, so a
    garbled year such as 300000 or 2147483647 gives a null delay instead of
    an overflow.
    """
    wide_year = year.cast("bigint")
    next_y = F.when(month == 12, wide_year + 1).otherwise(wide_year)
    next_m = F.when(month == 12, F.lit(1)).otherwise(month + 1)
    month_end = F.when(
        next_y.between(1, 9999),
        F.try_make_timestamp(next_y, next_m, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")))
    return (F.unix_micros(at) - F.unix_micros(month_end)) / 86_400_000_000.0


def landing_delay_punctuality(typed: DataFrame, edges: Sequence[float] = LANDING_DELAY_EDGES,
                              late_at: int = 5) -> DataFrame:
    """Punctuality per calendar month, split by how long after that month each flight landed.

    ``typed`` needs ``loaded_at, year, month`` and the punctuality fields.  A
    flight's landing delay is ``loaded_at`` minus the end of its own month, in
    days, so a file carrying two months puts their flights in different
    buckets.  With ascending ``edges`` e1 < e2 < ... bucket 0 holds delays up
    to e1, bucket i delays above e(i) up to e(i+1), and the last bucket
    delays above the last edge; ``after_days`` and ``within_days`` are those
    bounds (null where open).  A null delay gives the null bucket.
    ``pct_of_month`` is the bucket's share of the month's flights.

    Flights are counted map-side per (year, month, bucket); the share window
    then runs over the aggregated rows only, a handful per month.
    """
    counts = landing_delay_counts(typed, edges, late_at)
    return landing_delay_rates(counts, edges)


LANDING_DELAY_KEYS = ("year", "month", "bucket")


def _checked_edges(edges: Sequence[float]) -> list[float]:
    edges = [float(e) for e in edges]
    if not edges or edges != sorted(set(edges)):
        raise ValueError("edges must be a non-empty ascending list of distinct values")
    return edges


def landing_delay_counts(typed: DataFrame, edges: Sequence[float] = LANDING_DELAY_EDGES,
                         late_at: int = 5) -> DataFrame:
    """Punctuality counts per (year, month, landing-delay bucket); also a streaming aggregate."""
    edges = _checked_edges(edges)
    valid = typed.filter(F.col("year").isNotNull())
    delay = days_after_month(F.col("loaded_at"), F.col("year"), F.col("month"))
    bucket = F.lit(0)
    for e in edges:
        bucket = bucket + (delay > e).cast("int")
    flagged = with_punctuality_flags(valid.withColumn("bucket", bucket), late_at)
    return punctuality_counts(flagged, list(LANDING_DELAY_KEYS))


def landing_delay_rates(counts: DataFrame, edges: Sequence[float] = LANDING_DELAY_EDGES) -> DataFrame:
    """Rates, bucket bounds and each bucket's share of its month from :func:`landing_delay_counts`."""
    edges = _checked_edges(edges)
    keys = list(LANDING_DELAY_KEYS)
    rates = rates_from_counts(counts, keys)
    after = F.lit(None).cast("double")
    within = F.lit(None).cast("double")
    for i, e in enumerate(edges):
        after = F.when(F.col("bucket") == i + 1, F.lit(e)).otherwise(after)
        within = F.when(F.col("bucket") == i, F.lit(e)).otherwise(within)
    month = Window.partitionBy("year", "month")
    share = F.col("flights") / F.sum("flights").over(month) * 100.0
    return rates.select(
        *keys, after.alias("after_days"), within.alias("within_days"), "flights",
        *RATE_COLUMNS, share.alias("pct_of_month"),
    )
