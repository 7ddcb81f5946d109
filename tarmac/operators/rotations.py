"""The legs an aircraft flies in a day, and the delay it brings to each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import flag, strict_int
from tarmac.operators.upserts import FLIGHT_KEY, current_flights

# Tail numbers that stand for an unknown aircraft.
UNKNOWN_TAILS = ("", "NA", "0", "000000", "UNKNOW")


def aircraft_rotation_delays(records: DataFrame) -> DataFrame:
    """Each operated flight with its leg of the aircraft's day and the arrival delay of the leg before.

    The latest delivery of a flight counts; cancelled flights are left out.
    Legs follow by scheduled departure, then carrier, flight number and
    origin.  Delays that are no integers are null.  Flights of unknown
    aircraft keep their rows without leg or earlier delay; each is a window
    of its own, so their common tail numbers gather nowhere.
    """
    typed = records.withColumns({
        **{c: strict_int(c) for c in ("year", "month", "day", "dep_delay", "arr_delay")}, "cancelled": flag("cancelled", False)})
    values = ("tail_num", "dest", "sched_dep_time", "dep_delay", "arr_delay", "cancelled")
    flights = current_flights(typed, values).where(~F.col("cancelled"))
    known = ~F.col("tail_num").isin(*UNKNOWN_TAILS)
    alone = F.when(~known, F.struct("carrier", "flight_num", "origin"))
    day = Window.partitionBy("year", "month", "day", "tail_num", alone).orderBy(
        strict_int("sched_dep_time").asc_nulls_last(), "carrier", "flight_num", "origin")
    return flights.select(
        *FLIGHT_KEY, "tail_num", "dest", "sched_dep_time", F.when(known, F.row_number().over(day)).alias("leg"),
        "dep_delay", "arr_delay", F.lag("arr_delay").over(day).alias("prev_arr_delay"))


def knock_on_delays_by_airport(records: DataFrame, late_at: int = 5) -> DataFrame:
    """Per airport, the late arrivals that began on flights from there, and those they caused on the aircraft's next legs.

    A leg that arrives ``late_at`` minutes late or more is a knock-on if it also
    left late and the leg before it arrived late; otherwise it is a root.  A
    knock-on counts for the last root before it in the aircraft's day.  Flights
    of unknown aircraft are left out.
    """
    legs = aircraft_rotation_delays(records).where("leg IS NOT NULL")
    late = F.col("arr_delay") >= late_at
    caused = (F.col("dep_delay") >= late_at) & (F.col("prev_arr_delay") >= late_at)
    marked = legs.withColumn("root", late & ~F.coalesce(caused, F.lit(False)))
    so_far = Window.partitionBy("year", "month", "day", "tail_num").orderBy("leg")
    begun = marked.withColumn("airport", F.last(F.when(F.col("root"), F.col("origin")), ignorenulls=True).over(so_far))

    def total(of_root: bool) -> Column:
        return F.sum(F.when(F.col("root") == of_root, F.col("arr_delay")).otherwise(0))

    return begun.where(late).groupBy("airport").agg(
        F.count_if("root").alias("roots"), total(True).alias("root_minutes"),
        F.count_if(~F.col("root")).alias("knock_on_legs"), total(False).alias("knock_on_minutes"))
