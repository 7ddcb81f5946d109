"""Punctuality rates: the share of flights on time, late, cancelled and diverted.

All variants use the flights of the monthly report (months 1 to 12) and one
rule: a delay of ``late_at`` minutes or more is late, anything else is on
time, and every rate is ``count / flights * 100.0`` over all flights of the
group, cancelled ones included.  Counts are combined map-side, so a hot key
costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import strict_int
from tarmac.operators.flights import valid_months, with_punctuality_flags

RATE_COLUMNS = (
    "pct_arr_on_time", "pct_dep_on_time", "pct_arr_late", "pct_dep_late",
    "pct_cancelled", "pct_diverted",
)

COUNT_COLUMNS = ("flights", "arr_late_n", "dep_late_n", "cancelled_n", "diverted_n")


def punctuality_counts(flagged: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Per group: flights and the number late at arrival and departure, cancelled, diverted."""
    return flagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("arr_late")).alias("arr_late_n"),
        F.count_if(F.col("dep_late")).alias("dep_late_n"),
        F.count_if(F.col("cancelled")).alias("cancelled_n"),
        F.count_if(F.col("diverted")).alias("diverted_n"),
    )


def rates_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Turn the counts of :func:`punctuality_counts` into the six percentages."""
    flights = F.col("flights")

    def pct(n: Column) -> Column:
        return n / flights * 100.0

    return counts.select(
        *keys,
        flights,
        pct(flights - F.col("arr_late_n")).alias("pct_arr_on_time"),
        pct(flights - F.col("dep_late_n")).alias("pct_dep_on_time"),
        pct(F.col("arr_late_n")).alias("pct_arr_late"),
        pct(F.col("dep_late_n")).alias("pct_dep_late"),
        pct(F.col("cancelled_n")).alias("pct_cancelled"),
        pct(F.col("diverted_n")).alias("pct_diverted"),
    )


def punctuality_by(typed: DataFrame, keys: Sequence[str], late_at: int = 5) -> DataFrame:
    """Punctuality rates per group of ``keys`` over flights with a valid month."""
    counts = punctuality_counts(with_punctuality_flags(typed, late_at), keys)
    return rates_from_counts(counts, keys)


def monthly_punctuality(typed: DataFrame, late_at: int = 5) -> DataFrame:
    """Per month of year, pooling all years.  Months without flights are absent."""
    return punctuality_by(typed, ["month"], late_at)


def year_month_punctuality(typed: DataFrame, late_at: int = 5) -> DataFrame:
    """Per calendar month, years kept apart; rows with a null year are dropped."""
    return punctuality_by(typed.filter(F.col("year").isNotNull()), ["year", "month"], late_at)


def origin_punctuality(typed: DataFrame, late_at: int = 5) -> DataFrame:
    """Per departure airport, as written (case matters)."""
    return punctuality_by(typed, ["origin"], late_at)


def route_punctuality(typed: DataFrame, late_at: int = 5) -> DataFrame:
    """Per origin and destination pair, as written."""
    return punctuality_by(typed, ["origin", "dest"], late_at)


def day_of_week_punctuality(typed: DataFrame, late_at: int = 5) -> DataFrame:
    """Per day-of-week code as written; it is not checked against the date."""
    return punctuality_by(typed, ["day_of_week"], late_at)


def dep_hour_punctuality(typed: DataFrame, late_at: int = 5) -> DataFrame:
    """Per scheduled departure hour: the hhmm value divided by 100, rounded down.

    '5' is hour 0 and '2400' hour 24; a value that is not a non-negative
    integer gives the null hour, which is a group of its own.
    """
    return punctuality_by(typed.withColumn("hour", scheduled_hour()), ["hour"], late_at)


def weekday_hour_punctuality(typed: DataFrame, late_at: int = 5) -> DataFrame:
    """Per day-of-week code and scheduled departure hour, the grid of a weekly timetable.

    The code and the hour follow :func:`day_of_week_punctuality` and
    :func:`dep_hour_punctuality`; at most 7 x 25 groups plus the null ones.
    """
    hourly = typed.withColumn("hour", scheduled_hour())
    return punctuality_by(hourly, ["day_of_week", "hour"], late_at)


def distance_band_punctuality(typed: DataFrame, width: int = 500, late_at: int = 5) -> DataFrame:
    """Per band of ``width`` miles of flown distance: short, medium and long haul side by side.

    ``band_start`` is the distance rounded down to a multiple of ``width``
    and ``band_end`` the next multiple; a distance that is not an integer
    gives the null band, a group of its own.
    """
    if width <= 0:
        raise ValueError("width must be a positive number of miles")
    miles = strict_int("distance")
    start = (F.floor(miles / F.lit(width)) * width).cast("bigint")
    banded = typed.withColumns({"band_start": start, "band_end": start + width})
    return punctuality_by(banded, ["band_start", "band_end"], late_at)


def scheduled_hour() -> Column:
    """The scheduled departure hour: hhmm divided by 100, rounded down; null unless hhmm >= 0."""
    minutes = strict_int("sched_dep_time")
    return F.when(minutes >= 0, F.floor(minutes / 100)).cast("int")


def carrier_late_share_trend(typed: DataFrame, late_at: int = 5) -> DataFrame:
    """Per carrier and year: flights, the late-arrival share and its change from the year before.

    Over flights with a valid month and a year.  ``previous_year`` is the
    carrier's latest earlier year with flights (not necessarily the calendar
    year before), ``change_pct_points`` the difference of the two shares.
    The window runs after the aggregation, over one row per carrier and year.
    """
    flagged = with_punctuality_flags(typed.filter(F.col("year").isNotNull()), late_at)
    counts = punctuality_counts(flagged, ["carrier", "year"])
    share = F.col("arr_late_n") / F.col("flights") * 100.0
    yearly = counts.select("carrier", "year", "flights", share.alias("pct_arr_late"))
    before = Window.partitionBy("carrier").orderBy("year")
    return yearly.select(
        "carrier", "year", "flights", "pct_arr_late",
        F.lag("year").over(before).alias("previous_year"),
        F.lag("pct_arr_late").over(before).alias("previous_pct_arr_late"),
    ).withColumn("change_pct_points", F.col("pct_arr_late") - F.col("previous_pct_arr_late"))


def carrier_punctuality_change_points(flights: DataFrame, window: int = 12, min_months: int = 6, spreads: float = 3.0,
                                      late_at: int = 5) -> DataFrame:
    """Months in which a carrier's share of late arrivals left its usual range.

    ``flights`` has one typed row per flight.  Each month is compared with the
    ``window`` latest earlier months in which the carrier flew, if there are
    ``min_months`` of them: it is listed when its share differs from their mean
    by more than ``spreads`` sample standard deviations.  The month itself
    and later ones never count, so flights that come later change no row.
    """
    least = 1e-6  # differences below it are rounding errors
    monthly = valid_months(flights).groupBy("carrier", "year", "month").agg(
        F.count(F.lit(1)).alias("flights"), (F.count_if(F.col("arr_delay") >= late_at) / F.count(F.lit(1)) * 100).alias("pct_arr_late"))
    before = Window.partitionBy("carrier").orderBy("year", "month").rowsBetween(-window, -1)
    spread = F.coalesce(F.stddev_samp("pct_arr_late").over(before), F.lit(0.0))
    compared = monthly.withColumns({
        "usual_pct": F.avg("pct_arr_late").over(before), "usual_spread": F.when(spread < least, 0.0).otherwise(spread),
        "months": F.count("pct_arr_late").over(before)})
    change = F.abs(F.col("pct_arr_late") - F.col("usual_pct"))
    return compared.where((F.col("months") >= min_months) & (change > spreads * F.col("usual_spread")) & (change > least)).drop("months")
