"""Calendar expressions on plain integers, for dates that come as separate and possibly garbled numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.numbers import strict_int


def day_number(year: Column, month: Column, day: Column) -> Column:
    """Days from 1970-01-01 to a date of the Gregorian calendar, or null if there is no such date.

    It is integer arithmetic on BIGINT, so every 32-bit year has its days.
    """
    y, m = year.cast("bigint"), month
    leap = (y % 4 == 0) & ((y % 100 != 0) | (y % 400 == 0))
    length = F.when(m == 2, F.when(leap, 29).otherwise(28)).when(m.isin(4, 6, 9, 11), 30).otherwise(31)
    # Years start in March, so that a leap day is the last of its year.
    y = F.when(m <= 2, y - 1).otherwise(y)
    leaps = F.floor(y / 4) - F.floor(y / 100) + F.floor(y / 400)
    before = F.floor((((m + 9) % 12) * 153 + 2) / 5)
    return F.when(m.between(1, 12) & day.between(1, length), (y * 365 + leaps + before + day - 719469).cast("bigint"))


def clock_minutes(name: str) -> Column:
    """Minutes after midnight of a time ``hhmm`` from 0 to 2400 in the text column ``name``, or null."""
    time = strict_int(name)
    return F.when(time.between(0, 2400) & (time % 100 < 60), F.floor(time / 100) * 60 + time % 100).cast("bigint")
