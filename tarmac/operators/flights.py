"""Flight records: typed values, projections, flags and status codes.

Inputs are records of :func:`tarmac.sources.flight_lines.split_records`
(29 string fields).  Conversions follow fixed rules: an integer is an
optional sign then ASCII digits within 32 bits, minutes that are not
integers become 0, and a flag is true only for the integer 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import flag, int_or, pad_left, strict_int

TYPED_COLUMNS = (
    "src_file", "byte_offset", "year", "month", "day", "carrier", "origin", "dest",
    "dep_time", "arr_time", "elapsed", "sched_elapsed", "arr_delay", "dep_delay",
    "cancelled", "diverted",
)

SELECT_COLUMNS = (
    "flight_date", "dep_time", "arr_time", "origin", "dest", "distance",
    "elapsed", "sched_elapsed", "dep_delay", "arr_delay",
)

NORMAL, CANCELLED, DIVERTED = 0, 1, 2


def typed_wide(records: DataFrame, default_minutes: int = 0, default_flag: bool = False) -> DataFrame:
    """Convert the typed fields in place and keep every other field as text.

    year, month, day become nullable INT (month 13 stays 13); elapsed,
    sched_elapsed, arr_delay and dep_delay become INT with ``default_minutes``
    for anything not an integer; cancelled and diverted become BOOLEAN.
    A missing delay therefore reads as on time, also on a cancelled flight.
    """
    converted = {
        "year": strict_int("year"),
        "month": strict_int("month"),
        "day": strict_int("day"),
        "elapsed": int_or("elapsed", default_minutes),
        "sched_elapsed": int_or("sched_elapsed", default_minutes),
        "arr_delay": int_or("arr_delay", default_minutes),
        "dep_delay": int_or("dep_delay", default_minutes),
        "cancelled": flag("cancelled", default_flag),
        "diverted": flag("diverted", default_flag),
    }
    return records.withColumns(converted)


def typed_flights(records: DataFrame) -> DataFrame:
    """Typed flight rows keyed by ``src_file, byte_offset``."""
    return typed_wide(records).select(*TYPED_COLUMNS)


def schedule_format(records: DataFrame) -> DataFrame:
    """Add ``flight_date`` (MM/dd/yyyy) and pad the four clock fields to four characters.

    Nothing is validated or truncated: '13/01/1988', '00NA' and '12345' are
    possible values.
    """
    flight_date = F.concat_ws(
        "/", pad_left("month", 2), pad_left("day", 2), F.col("year"))
    return records.withColumns({
        "flight_date": flight_date,
        "dep_time": pad_left("dep_time", 4),
        "sched_dep_time": pad_left("sched_dep_time", 4),
        "arr_time": pad_left("arr_time", 4),
        "sched_arr_time": pad_left("sched_arr_time", 4),
    })


def flight_schedule(records: DataFrame) -> DataFrame:
    """Keyed flight dates and padded clock times."""
    return schedule_format(records).select(
        "src_file", "byte_offset", "flight_date", "dep_time", "sched_dep_time",
        "arr_time", "sched_arr_time")


def select_flights(records: DataFrame) -> DataFrame:
    """The ten-column projection: date, padded times, airports, distance, durations, delays.

    Values are verbatim text ('NA' included); the departure delay comes
    before the arrival delay.
    """
    return schedule_format(records).select(*SELECT_COLUMNS)


def delayed_flights(records: DataFrame, min_delay: int = 0) -> DataFrame:
    """The projection of flights whose arrival delay is strictly above ``min_delay``.

    A missing or bad delay compares as 0, so it is kept only when
    ``min_delay`` is negative.
    """
    return select_flights(records.filter(int_or("arr_delay", 0) > F.lit(min_delay)))


def valid_months(typed: DataFrame) -> DataFrame:
    """Rows with a month from 1 to 12; null and other months are dropped."""
    return typed.filter(F.col("month").between(1, 12))


def with_punctuality_flags(typed: DataFrame, late_at: int = 5) -> DataFrame:
    """Valid-month rows with ``dep_late`` and ``arr_late``: a delay of ``late_at`` or more."""
    return valid_months(typed).withColumns({
        "dep_late": F.col("dep_delay") >= late_at,
        "arr_late": F.col("arr_delay") >= late_at,
    })


def punctuality_flags(typed: DataFrame, late_at: int = 5) -> DataFrame:
    """Keyed late/on-time flags for flights with a valid month."""
    return with_punctuality_flags(typed, late_at).select(
        "src_file", "byte_offset", "month", "dep_late", "arr_late", "cancelled", "diverted")


def status_code() -> F.Column:
    """1 if cancelled, else 2 if diverted, else 0."""
    return (
        F.when(F.col("cancelled"), F.lit(CANCELLED))
        .when(F.col("diverted"), F.lit(DIVERTED))
        .otherwise(F.lit(NORMAL))
    )


def flight_summaries(typed: DataFrame) -> DataFrame:
    """Date parts, airports, carrier, delays and the status code of each flight."""
    return typed.select(
        "src_file", "byte_offset", "year", "month", "day", "origin", "dest", "carrier",
        "dep_delay", "arr_delay", status_code().alias("status"))


def cancelled_and_diverted(typed: DataFrame) -> DataFrame:
    """Records flagged both cancelled and diverted, which the status code hides."""
    return typed.filter(F.col("cancelled") & F.col("diverted")).select(
        "src_file", "byte_offset", "year", "month", "day", "carrier", "origin", "dest")
