"""The monthly report as it stood after each day on which files landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.flights import with_punctuality_flags
from tarmac.operators.punctuality import COUNT_COLUMNS, RATE_COLUMNS, rates_from_counts
from tarmac.operators.upserts import FLIGHT_KEY

FLAGS = {"arr_late": "arr_late_n", "dep_late": "dep_late_n", "cancelled": "cancelled_n", "diverted": "diverted_n"}


def monthly_report_history(typed: DataFrame, late_at: int = 5) -> DataFrame:
    """Punctuality per year, month and UTC date ``as_of`` on which records of the month landed.

    Each row reports the flights known by the end of its date, each by its latest
    record until then.  ``redelivered`` counts those that were known before and
    had another record land on that date.  ``typed`` needs ``loaded_at``.

    A flight is reduced to one row per landing date, and that to what it changes
    in the month's counts.  Running sums of the changes give every report
    without a join of dates and flights.
    """
    as_of = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    dated = with_punctuality_flags(typed, late_at).where(F.col("year").isNotNull() & F.col("day").isNotNull())
    daily = dated.groupBy(*FLIGHT_KEY, as_of.alias("as_of")).agg(
        F.max_by(F.struct(*[F.col(flag).cast("int").alias(flag) for flag in FLAGS]),
                 F.struct("loaded_at", "src_file", "byte_offset")).alias("now"))
    before = F.lag("now").over(Window.partitionBy(*FLIGHT_KEY).orderBy("as_of"))
    changes = daily.withColumn("before", before).groupBy("year", "month", "as_of").agg(
        F.count_if(F.col("before").isNull()).alias("flights"),
        *[F.sum(F.col(f"now.{flag}") - F.coalesce(f"before.{flag}", F.lit(0))).alias(n) for flag, n in FLAGS.items()],
        F.count("before").alias("redelivered"))
    so_far = Window.partitionBy("year", "month").orderBy("as_of")
    counts = changes.withColumns({n: F.sum(n).over(so_far) for n in COUNT_COLUMNS})
    return rates_from_counts(counts, ["year", "month", "as_of", "redelivered"]).select(
        "year", "month", "as_of", "flights", *RATE_COLUMNS, "redelivered")
