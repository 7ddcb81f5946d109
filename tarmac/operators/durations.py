"""Flight durations: usable-flight counts and mean actual duration and gap to plan.

A flight is usable when its actual and planned durations (non-integers
read as 0) are both non-zero; negative values count.  The usability test
stays inside the aggregate, so a group with no usable flight still gets
its row, with a count of 0 and null means.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def durations_by(typed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group: usable flights, mean elapsed, mean absolute deviation from plan."""
    usable = (F.col("elapsed") != 0) & (F.col("sched_elapsed") != 0)
    gap = F.abs(F.col("elapsed").cast("bigint") - F.col("sched_elapsed").cast("bigint"))
    return typed.groupBy(*keys).agg(
        F.count_if(usable).alias("flights"),
        F.avg(F.when(usable, F.col("elapsed"))).alias("avg_elapsed"),
        F.avg(F.when(usable, gap)).alias("avg_abs_deviation"),
    )


def carrier_durations(typed: DataFrame) -> DataFrame:
    """Per carrier code exactly as written: 'ab' and ' AB' are not 'AB'."""
    return durations_by(typed, ["carrier"])


def route_durations(typed: DataFrame) -> DataFrame:
    """Per origin and destination pair, as written."""
    return durations_by(typed, ["origin", "dest"])


def carrier_yearly_durations(typed: DataFrame) -> DataFrame:
    """Per carrier and year; a null year is a group of its own."""
    return durations_by(typed, ["carrier", "year"])
