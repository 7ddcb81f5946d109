"""How flights connect: passengers who change planes, and the next flight after a cancelled one.

All times are minutes since 1970-01-01 in local time.  A flight counts with its latest delivery.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import clock_minutes, day_number, strict_int
from tarmac.operators.flights import typed_wide
from tarmac.operators.rotations import UNKNOWN_TAILS
from tarmac.operators.upserts import current_flights

DAY = 24 * 60
# Pairs of airports whose trips are searched at a time.
_PAIRS = 1 << 22
TIMED_VALUES = ("dest", "tail_num", "sched_dep_time", "sched_arr_time", "dep_delay", "arr_delay", "cancelled", "diverted")


def timed_flights(records: DataFrame) -> DataFrame:
    """Current flights with ``midnight`` (of their date), ``leaves`` and ``due``: when they should leave and arrive.

    Each is null without a real date or a clock time from 0 to 2400.  A flight
    is due a day later when its arrival lies over 12 hours before its
    departure on the clock.  Missing delays are 0.
    """
    flights = current_flights(typed_wide(records), TIMED_VALUES)
    midnight = day_number(F.col("year"), F.col("month"), F.col("day")) * DAY
    dep, arr = clock_minutes("sched_dep_time"), clock_minutes("sched_arr_time")
    overnight = F.when(dep - arr > DAY // 2, DAY).otherwise(0)
    return flights.withColumns({"midnight": midnight, "leaves": midnight + dep, "due": midnight + arr + overnight})


def missed_connections(records: DataFrame, min_wait: int = 30, max_wait: int = 120, transfer: int = 20) -> DataFrame:
    """Per airport and carrier, the scheduled connections and those that a delay, cancellation or diversion broke.

    A connection is two flights of one carrier: the second leaves where the
    first ends, but not back to where it came from, ``min_wait`` to
    ``max_wait`` minutes after the first is due.  It is missed if one of them
    did not operate as planned, or if less than ``transfer`` minutes are left.

    Departures fall into time slots of ``max_wait`` minutes, and arrivals look
    into the slots they can reach.  So flights meet only those of the same
    carrier, airport and hours, and no busy hub is one group.
    """
    flights = timed_flights(records).where("leaves IS NOT NULL AND due IS NOT NULL")
    slots = F.sequence(F.floor((F.col("due") + min_wait) / max_wait), F.floor((F.col("due") + max_wait) / max_wait))
    first = flights.select(
        "carrier", F.col("dest").alias("airport"), F.col("origin").alias("came_from"), "due",
        (F.col("due") + F.col("arr_delay") + transfer).alias("ready"), (F.col("cancelled") | F.col("diverted")).alias("broken"),
        F.explode(slots).alias("slot"))
    second = flights.select(
        "carrier", F.col("origin").alias("airport"), F.col("dest").alias("goes_to"), "leaves",
        (F.col("leaves") + F.col("dep_delay")).alias("left"), F.col("cancelled").alias("cancelled_next"),
        F.floor(F.col("leaves") / max_wait).alias("slot"))
    wait = F.col("leaves") - F.col("due")
    pairs = first.join(second, ["carrier", "airport", "slot"]).where(
        wait.between(min_wait, max_wait) & (F.col("goes_to") != F.col("came_from")))
    missed = F.col("broken") | F.col("cancelled_next") | (F.col("left") < F.col("ready"))
    counts = pairs.groupBy("airport", "carrier").agg(F.count(F.lit(1)).alias("connections"), F.count_if(missed).alias("missed"))
    return counts.withColumn("pct_missed", F.col("missed") / F.col("connections") * 100)


def cancelled_flight_alternatives(records: DataFrame, chunk_days: int = 32) -> DataFrame:
    """For each cancelled flight, the next flight that operated on its route, and the minutes until that left.

    Both times are the scheduled ones.  Of several at the same time the
    smallest carrier counts, then flight number.  Without a later flight the
    row stays, with nulls.

    A route's flights are searched in chunks of ``chunk_days``, latest first, so
    that the frame of each flight only grows.  Where a chunk has no later
    flight, the first of the following chunks counts.  So a busy route is many
    small groups.
    """
    flights = timed_flights(records).where("leaves IS NOT NULL").withColumn("chunk", F.floor(F.col("leaves") / (chunk_days * DAY)))
    operated = F.when(~F.col("cancelled") & ~F.col("diverted"), F.struct("leaves", "carrier", "flight_num"))
    later = Window.partitionBy("origin", "dest", "chunk").orderBy(-F.col("leaves")).rangeBetween(Window.unboundedPreceding, -1)
    cancelled = flights.withColumn("next", F.min(operated).over(later)).where("cancelled")
    later_chunks = Window.partitionBy("origin", "dest").orderBy(F.desc("chunk")).rowsBetween(Window.unboundedPreceding, -1)
    firsts = flights.groupBy("origin", "dest", "chunk").agg(F.min(operated).alias("first")).select(
        "origin", "dest", "chunk", F.min("first").over(later_chunks).alias("after"))
    found = F.coalesce("next", "after")
    return cancelled.join(firsts, ["origin", "dest", "chunk"]).select(
        "year", "month", "day", "carrier", "flight_num", "origin", "dest", found.carrier.alias("alt_carrier"),
        found.flight_num.alias("alt_flight_num"), (found.leaves - F.col("leaves")).alias("wait_minutes"))


def _trips(transfer: int) -> Callable[[pa.Table], pa.Table]:
    never = np.iinfo(np.int64).max // 2

    def trips(hops: pa.Table) -> pa.Table:
        """All earliest arrivals of one date; each pass adds one flight to the trips that the last pass improved."""
        airports = pa.chunked_array(hops["via"].chunks + hops["dest"].chunks).combine_chunks().dictionary_encode()
        via, dest = np.split(airports.indices.to_numpy(), 2)
        names, left, arrives = airports.dictionary, hops["left"].to_numpy(), hops["arrival_minute"].to_numpy()
        onward = []  # per airport: when flights leave, where they go, and the earliest arrivals there from each of those times on
        for at in np.split(np.argsort(via, kind="stable"), np.cumsum(np.bincount(via, minlength=len(names)))[:-1]):
            (times, row), (ends, column) = (np.unique(values[at], return_inverse=True) for values in (left, dest))
            earliest = np.full((len(times) + 1, len(ends)), never)
            np.minimum.at(earliest, (row, column), arrives[at])
            onward.append((times, ends, np.minimum.accumulate(earliest[::-1])[::-1]))
        found = []
        for origins in np.array_split(np.arange(len(names)), -(-len(names) ** 2 // _PAIRS)):
            own = np.arange(len(origins)), origins
            best, legs = np.full((len(origins), len(names)), never), np.zeros((len(origins), len(names)), np.int32)
            for i, origin in enumerate(origins):
                _, ends, earliest = onward[origin]
                best[i, ends] = earliest[0]
            improved, flights = best < never, 1
            while improved.any():
                legs[improved] = flights
                longer, flights = best.copy(), flights + 1
                for stop in np.flatnonzero(improved.any(0)):
                    times, ends, earliest = onward[stop]
                    some = np.flatnonzero(improved[:, stop])
                    arrivals = earliest[np.searchsorted(times, best[some, stop] + transfer)]
                    longer[np.ix_(some, ends)] = np.minimum(longer[np.ix_(some, ends)], arrivals)
                longer[own] = never
                improved, best = longer < best, longer
            i, end = np.nonzero(legs)
            found.append((origins[i], end, best[i, end], legs[i, end]))
        origin, end, arrival, legs = map(np.concatenate, zip(*found, strict=True))
        date = {name: pa.repeat(hops[name][0], len(origin)) for name in ("year", "month", "day")}
        return pa.table({**date, "origin": names.take(pa.array(origin)), "dest": names.take(pa.array(end)),
                         "arrival_minute": arrival, "legs": legs})
    return trips


def earliest_arrivals(records: DataFrame, transfer: int = 20) -> DataFrame:
    """Per date and pair of airports, the earliest arrival of any trip of that date's flights, and its fewest ``legs``.

    Each flight of a trip leaves where the one before ended, at least
    ``transfer`` minutes after it arrived; the first may leave at any time.
    Actual times count, so flights that did not operate as planned are left
    out.  ``arrival_minute`` is in minutes after the date's midnight.

    No trip leaves its date, so each date is searched on its own, where its
    flights lie: the trips on the way to the result are never shuffled.
    """
    flights = timed_flights(records).where("leaves IS NOT NULL AND due IS NOT NULL AND NOT cancelled AND NOT diverted AND origin != dest")
    date = ["year", "month", "day"]
    hops = flights.groupBy(*date, F.col("origin").alias("via"), "dest", (F.col("leaves") + F.col("dep_delay") - F.col("midnight")).alias("left")).agg(
        F.min(F.col("due") + F.col("arr_delay") - F.col("midnight")).alias("arrival_minute"))
    return hops.groupBy(*date).applyInArrow(
        _trips(transfer), "year int, month int, day int, origin string, dest string, arrival_minute bigint, legs int")


def peak_aircraft_on_ground(records: DataFrame, chunk_days: int = 8) -> DataFrame:
    """Per airport, the most aircraft that stood there at once between two legs of a day, and the first minute of it.

    A stay lasts from the actual arrival of a leg until the aircraft's next leg
    of that day leaves from the same airport; the minute of departure is free
    again.  Diverted arrivals and aircraft without a known tail number have no stay.

    Arrivals add one and departures take one away.  They are summed in chunks
    of ``chunk_days``, and each chunk starts from the balance of those before
    it, so that no hub is one group.
    """
    flights = timed_flights(records).where(~F.col("cancelled") & ~F.col("tail_num").isin(*UNKNOWN_TAILS))
    rotation = Window.partitionBy("year", "month", "day", "tail_num").orderBy(
        strict_int("sched_dep_time").asc_nulls_last(), "carrier", "flight_num", "origin")
    timed = F.when(F.col("leaves").isNotNull() & F.col("due").isNotNull(), F.col("leaves") + F.col("dep_delay"))
    stays = flights.select(
        F.col("dest").alias("airport"), "diverted", F.lead("origin").over(rotation).alias("next_origin"),
        F.when(timed.isNotNull(), F.col("due") + F.col("arr_delay")).alias("arrives"), F.lead(timed).over(rotation).alias("leaves")).where(
        "NOT diverted AND next_origin = airport AND arrives < leaves")
    events = stays.selectExpr("airport", "stack(2, arrives, 1, leaves, -1) AS (minute, change)")
    minutes = events.groupBy("airport", "minute").agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("stays"))
    within = Window.partitionBy("airport", "chunk").orderBy("minute")
    summed = minutes.withColumn("chunk", F.floor(F.col("minute") / (chunk_days * DAY))).withColumn("count", F.sum("change").over(within))
    chunks = summed.groupBy("airport", "chunk").agg(
        F.sum("change").alias("change"), F.sum("stays").alias("stays"), F.max(F.struct("count", -F.col("minute"))).alias("top"))
    before = Window.partitionBy("airport").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    tops = chunks.withColumn("top", F.struct(
        (F.col("top.count") + F.coalesce(F.sum("change").over(before), F.lit(0))).alias("peak"), F.col("top.col2").alias("minus_minute")))
    minute = -F.col("top.minus_minute")
    at = F.concat(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(minute / DAY).cast("int")).cast("string"), F.lit(" "),
                  *(F.lpad(F.floor(F.pmod(minute, F.lit(DAY)) / 60).cast("string"), 2, "0"), F.lit(":"),
                    F.lpad(F.pmod(minute, F.lit(60)).cast("string"), 2, "0")))
    return tops.groupBy("airport").agg(F.sum("stays").alias("stays"), F.max("top").alias("top")).select(
        "airport", "stays", F.col("top.peak").alias("peak"), at.alias("peak_at"))
