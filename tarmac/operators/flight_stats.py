"""Flight counts by day, cancellation code, tail number, cause and size of delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import is_int_text, strict_int
from tarmac.operators.flights import status_code

CAUSE_FIELDS = (
    ("carrier_delay", "carrier_minutes"),
    ("weather_delay", "weather_minutes"),
    ("nas_delay", "nas_minutes"),
    ("security_delay", "security_minutes"),
    ("late_aircraft_delay", "late_aircraft_minutes"),
)


def daily_flight_status_counts(typed: DataFrame) -> DataFrame:
    """Per (year, month, day) as integers, nulls a group of their own: flights by status."""
    status = status_code()
    return typed.groupBy("year", "month", "day").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(status == 0).alias("normal"),
        F.count_if(status == 1).alias("cancelled"),
        F.count_if(status == 2).alias("diverted"),
    )


def cancellation_code_counts(typed: DataFrame) -> DataFrame:
    """Cancelled flights per carrier and cancellation code, both as written."""
    return (
        typed.filter(F.col("cancelled"))
        .groupBy("carrier", "cancellation_code")
        .agg(F.count(F.lit(1)).alias("flights"))
    )


def cause_delay_totals(records: DataFrame) -> DataFrame:
    """Per carrier: minutes of each cause of delay, summing only integer values."""
    any_cause = None
    for field, _ in CAUSE_FIELDS:
        test = is_int_text(field)
        any_cause = test if any_cause is None else (any_cause | test)
    aggs = [F.count_if(any_cause).alias("records_with_causes")]
    aggs += [
        F.coalesce(F.sum(strict_int(field)), F.lit(0)).cast("bigint").alias(out)
        for field, out in CAUSE_FIELDS
    ]
    return records.groupBy("carrier").agg(*aggs)


def tail_number_usage(records: DataFrame) -> DataFrame:
    """Per tail number as written: flights, distinct carriers, first and last year.

    The distinct count is planned as a two-level aggregation, so a
    placeholder tail number shared by many flights is combined map-side.
    """
    return records.groupBy("tail_num").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_distinct("carrier").alias("carriers"),
        F.min(strict_int("year")).alias("first_year"),
        F.max(strict_int("year")).alias("last_year"),
    )


def hub_connection_counts(typed: DataFrame) -> DataFrame:
    """Per airport and calendar day: departures, arrivals and their sum (movements).

    A flight departs from its origin unless cancelled and arrives at its
    destination unless cancelled or diverted; rows without a full date are
    left out, and an airport-day appears only with at least one movement.
    Each flight becomes two rows (one per airport) and the counts combine
    map-side, so the busiest hub's days cost one row per task before the
    shuffle.
    """
    dated = typed.filter(F.col("year").isNotNull() & F.col("month").isNotNull()
                         & F.col("day").isNotNull() & ~F.col("cancelled"))
    ends = dated.selectExpr(
        "year", "month", "day",
        "stack(2, origin, true, NOT diverted, dest, false, NOT diverted) AS (airport, departs, arrives)"
    ).filter(F.col("departs") | F.col("arrives"))
    counts = ends.groupBy("airport", "year", "month", "day").agg(
        F.count_if(F.col("departs")).alias("departures"),
        F.count_if(~F.col("departs") & F.col("arrives")).alias("arrivals"))
    return counts.withColumn("movements", F.col("departures") + F.col("arrivals"))


def airport_taxi_times(records: DataFrame) -> DataFrame:
    """Per airport: mean taxi-out minutes of departures and taxi-in minutes of arrivals.

    ``field_20`` (taxi-out) counts at the origin and ``field_19`` (taxi-in) at
    the destination.  Only values that are integers count: a missing time is
    left out rather than read as 0, so it cannot pull a mean down.  Each
    record becomes two rows and the sums combine map-side, so a hub's share
    of the flights costs one row per task before the shuffle.
    """
    ends = records.select(
        F.expr("stack(2, origin, true, field_20, dest, false, field_19) AS (airport, departs, taxi)"))
    timed = ends.select("airport", "departs", strict_int("taxi").alias("minutes")).filter(
        F.col("minutes").isNotNull())
    out = F.col("departs")
    return timed.groupBy("airport").agg(
        F.count_if(out).alias("timed_departures"),
        F.avg(F.when(out, F.col("minutes"))).alias("avg_taxi_out"),
        F.count_if(~out).alias("timed_arrivals"),
        F.avg(F.when(~out, F.col("minutes"))).alias("avg_taxi_in"),
    )


def arrival_delay_histogram(records: DataFrame, width: int = 15) -> DataFrame:
    """Per carrier: flights in each ``width``-minute bin of arrival delay, and the bin's share.

    A bin holds delays d with bin_start <= d < bin_end, bins aligned on
    multiples of ``width`` (so -1 falls in [-15, 0) with the default).  Only
    delays written as integers count; 'NA', empty and other text are left out
    rather than read as 0, so cancelled flights do not pile up in the
    on-time bin.  ``pct_of_carrier`` is the bin's share of the carrier's
    counted flights.  Counts combine map-side per (carrier, bin); the share
    window then runs over the aggregated bins of each carrier only.
    """
    return delay_bin_shares(delay_bin_counts(records, width), width)


def delay_bin_counts(records: DataFrame, width: int = 15) -> DataFrame:
    """Flights per (carrier, bin_start) of arrival delay; also usable as a streaming aggregate."""
    if width <= 0:
        raise ValueError("width must be a positive number of minutes")
    delay = strict_int("arr_delay")
    start = (F.floor(delay / F.lit(width)) * width).cast("bigint")
    binned = records.select("carrier", start.alias("bin_start")).filter(
        F.col("bin_start").isNotNull())
    return binned.groupBy("carrier", "bin_start").agg(F.count(F.lit(1)).alias("flights"))


def delay_bin_shares(counts: DataFrame, width: int = 15) -> DataFrame:
    """Add ``bin_end`` and each bin's share of its carrier to :func:`delay_bin_counts` rows."""
    per_carrier = Window.partitionBy("carrier")
    return counts.select(
        "carrier", "bin_start", (F.col("bin_start") + width).alias("bin_end"), "flights",
        (F.col("flights") / F.sum("flights").over(per_carrier) * 100.0).alias("pct_of_carrier"),
    )


def airport_carrier_shares(typed: DataFrame) -> DataFrame:
    """Per departure airport and carrier: departures, share, rank and the airport's concentration.

    A departure is a flight that was not cancelled.  ``pct_of_airport`` is
    the carrier's share of the airport's departures, ``rank_at_airport`` its
    rank by departures (ties share a rank), and ``airport_hhi`` the
    Herfindahl-Hirschman index of the airport: the sum of squared
    percentage shares, 10000 for a single carrier.  Departures combine
    map-side per (airport, carrier); the windows run over those rows only,
    one per carrier serving the airport.
    """
    counts = typed.filter(~F.col("cancelled")).groupBy("origin", "carrier").agg(
        F.count(F.lit(1)).alias("departures"))
    airport = Window.partitionBy("origin")
    share = F.col("departures") / F.sum("departures").over(airport) * 100.0
    shared = counts.withColumn("pct_of_airport", share)
    return shared.select(
        "origin", "carrier", "departures", "pct_of_airport",
        F.rank().over(airport.orderBy(F.col("departures").desc())).alias("rank_at_airport"),
        F.sum(F.col("pct_of_airport") * F.col("pct_of_airport")).over(airport).alias("airport_hhi"),
    )
