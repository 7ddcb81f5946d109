"""Report formatting: measures as fixed-pattern text, keys keep their type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import decimal_format, double_text
from tarmac.operators.punctuality import RATE_COLUMNS

RATE_PATTERN = "00.0000"
MEAN_PATTERN = "0000.00"


def month_range(month: Column | str, ranges: int = 2) -> Column:
    """Contiguous month ranges numbered from 1: two ranges give 1-6 and 7-12."""
    if not 1 <= ranges <= 12:
        raise ValueError("ranges must be between 1 and 12")
    month = F.col(month) if isinstance(month, str) else month
    return (F.floor((month - 1) * ranges / 12) + 1).cast("int")


def punctuality_report(report: DataFrame, ranges: int = 2) -> DataFrame:
    """``month_range, month, line`` for a monthly punctuality table.

    The line holds the month, the flight count printed as a double ('3.0',
    '1.0E7') and each rate printed as 00.0000, rounded half to even.
    """
    parts = [F.col("month").cast("string"), double_text("flights")]
    parts += [decimal_format(c, RATE_PATTERN) for c in RATE_COLUMNS]
    return report.select(
        month_range("month", ranges).alias("month_range"),
        "month",
        F.concat_ws(",", *parts).alias("line"),
    )


def durations_report(durations: DataFrame) -> DataFrame:
    """``carrier, line`` for a carrier duration table; a null mean prints 'NaN'."""
    def mean(c: str) -> Column:
        return F.coalesce(decimal_format(c, MEAN_PATTERN), F.lit("NaN"))

    line = F.concat_ws(",", F.col("carrier"), double_text("flights"),
                       mean("avg_elapsed"), mean("avg_abs_deviation"))
    return durations.select("carrier", line.alias("line"))
