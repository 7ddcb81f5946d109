"""Carrier names for flights, and reports that use them.

The directory may list a code several times; the name attached to a code
is the greatest of its names in binary string order.  Matching is exact:
case matters and the flight's code is not trimmed.  Flights whose code is
not listed get the label ``inconnue``.  The name table has one row per
code, so the join keeps one row per flight, and it is broadcast when its
measured size allows, so the skewed flight side is never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.flights import flight_summaries, with_punctuality_flags
from tarmac.operators.joins import bounded_broadcast
from tarmac.operators.punctuality import punctuality_counts, rates_from_counts
from tarmac.operators.ranking import top_ranked

UNKNOWN = "inconnue"


def carrier_names(directory: DataFrame) -> DataFrame:
    """One row per code: ``code, name`` with the greatest name of the code."""
    return directory.groupBy("code").agg(F.max("name").alias("name"))


def with_carrier_names(df: DataFrame, names: DataFrame, unknown: str = UNKNOWN,
                       matched_col: str | None = None) -> DataFrame:
    """Left-join ``carrier_name`` onto rows with a ``carrier`` column.

    ``matched_col``, when given, names a BOOLEAN column telling whether the
    code was found, so a carrier really named like the label is not mistaken
    for an unknown one.
    """
    lookup = bounded_broadcast(names.select(
        F.col("code").alias("_code"), F.col("name").alias("_name"), F.lit(True).alias("_hit")))
    joined = df.join(lookup, df["carrier"] == lookup["_code"], "left")
    out = joined.withColumn("carrier_name", F.coalesce(F.col("_name"), F.lit(unknown)))
    if matched_col:
        out = out.withColumn(matched_col, F.coalesce(F.col("_hit"), F.lit(False)))
    return out.drop("_code", "_name", "_hit")


def carrier_name_history(directory: DataFrame) -> DataFrame:
    """Per code and directory file, in landing order: the file's name for the code and the one before.

    Columns ``code, src_file, loaded_at, name, previous_name, renamed``.
    Within one file a repeated code takes its greatest name, as the join
    does; ``previous_name`` is the name from the code's previous file and
    ``renamed`` tells whether it changed.  Reports spanning several years
    can then label a carrier by the name of the period.  The window sees
    one row per file of one code.
    """
    per_file = directory.groupBy("code", "src_file").agg(
        F.min("loaded_at").alias("loaded_at"), F.max("name").alias("name"))
    order = Window.partitionBy("code").orderBy("loaded_at", "src_file")
    previous = F.lag("name").over(order)
    return per_file.select(
        "code", "src_file", "loaded_at", "name", previous.alias("previous_name"),
        F.coalesce(previous != F.col("name"), F.lit(False)).alias("renamed"))


def flights_with_carrier_names(typed: DataFrame, directory: DataFrame,
                               unknown: str = UNKNOWN) -> DataFrame:
    """Each flight summary with its carrier's name; no flight is dropped or repeated."""
    summaries = flight_summaries(typed)
    joined = with_carrier_names(summaries, carrier_names(directory), unknown)
    return joined.select("year", "month", "day", "origin", "dest", "carrier", "status",
                         "carrier_name")


def carrier_status_counts(typed: DataFrame, directory: DataFrame) -> DataFrame:
    """Per carrier: its name and the counts of normal, cancelled and diverted flights."""
    counts = flight_summaries(typed).groupBy("carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("status") == 0).alias("normal"),
        F.count_if(F.col("status") == 1).alias("cancelled"),
        F.count_if(F.col("status") == 2).alias("diverted"),
    )
    named = with_carrier_names(counts, carrier_names(directory))
    return named.select("carrier", "carrier_name", "flights", "normal", "cancelled", "diverted")


def unknown_carrier_flights(typed: DataFrame, directory: DataFrame) -> DataFrame:
    """Per carrier code missing from the directory: flights and the years they span."""
    per_carrier = typed.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    codes = directory.select(F.col("code").alias("carrier")).distinct()
    return per_carrier.join(bounded_broadcast(codes), "carrier", "left_anti").select(
        "carrier", "flights", "first_year", "last_year")


def carrier_name_conflicts(directory: DataFrame) -> DataFrame:
    """Codes the directory gives two or more distinct names, and the name the join uses."""
    names = directory.select("code", "name").distinct()
    return (
        names.groupBy("code").agg(
            F.count(F.lit(1)).alias("names"),
            F.max("name").alias("chosen_name"),
            F.sort_array(F.collect_list("name")).alias("all_names"),
        )
        .filter(F.col("names") >= 2)
    )


def carrier_directory_merge(directory: DataFrame) -> DataFrame:
    """Apply directory files in landing order: the latest file listing a code names it.

    Within one file the greatest name of a code wins.  Applying a file again
    changes nothing, because each code keeps the name of the latest file.
    """
    per_file = directory.groupBy("code", "src_file", "loaded_at").agg(
        F.max("name").alias("name"))
    latest = per_file.groupBy("code").agg(
        F.max_by(F.struct("name", "src_file", "loaded_at"),
                 F.struct("loaded_at", "src_file")).alias("_pick"))
    return latest.select(
        "code",
        F.col("_pick.name").alias("name"),
        F.col("_pick.src_file").alias("source_file"),
        F.col("_pick.loaded_at").alias("loaded_at"),
    )


def merge_directory_file(current: DataFrame, update: DataFrame) -> DataFrame:
    """Merge parsed directory rows of one or more files into a merged carrier table.

    ``current`` has the columns of :func:`carrier_directory_merge`.  For each
    code the row of the latest-loaded file wins, so applying a file again,
    or an older file after a newer one, changes nothing.
    """
    both = current.unionByName(carrier_directory_merge(update))
    pick = both.groupBy("code").agg(
        F.max_by(F.struct("name", "source_file", "loaded_at"),
                 F.struct("loaded_at", "source_file", "name")).alias("_pick"))
    return pick.select(
        "code",
        F.col("_pick.name").alias("name"),
        F.col("_pick.source_file").alias("source_file"),
        F.col("_pick.loaded_at").alias("loaded_at"),
    )


def delayed_flights_by_carrier(typed: DataFrame, directory: DataFrame,
                               min_delay: int = 0) -> DataFrame:
    """Per carrier: all records, those with arrival delay above ``min_delay``, and the share."""
    counts = typed.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("arr_delay") > min_delay).alias("delayed"),
    )
    named = with_carrier_names(counts, carrier_names(directory))
    return named.select(
        "carrier", "carrier_name", "flights", "delayed",
        (F.col("delayed") / F.col("flights") * 100.0).alias("pct_delayed"))


def carrier_monthly_punctuality(typed: DataFrame, directory: DataFrame,
                                late_at: int = 5) -> DataFrame:
    """Monthly punctuality per carrier and month, pooled over years, with the carrier name."""
    counts = punctuality_counts(with_punctuality_flags(typed, late_at), ["carrier", "month"])
    rates = rates_from_counts(counts, ["carrier", "month"])
    named = with_carrier_names(rates, carrier_names(directory))
    return named.select("carrier", "month", "carrier_name", "flights", "pct_arr_on_time",
                        "pct_dep_on_time", "pct_arr_late", "pct_dep_late", "pct_cancelled",
                        "pct_diverted")


def worst_carriers_by_late_arrivals(typed: DataFrame, directory: DataFrame, k: int = 10,
                                    min_flights: int = 1, late_at: int = 5) -> DataFrame:
    """The k carriers with the highest share of late arrivals, ties at the cut kept."""
    counts = punctuality_counts(with_punctuality_flags(typed, late_at), ["carrier"])
    rates = rates_from_counts(counts, ["carrier"]).filter(F.col("flights") >= min_flights)
    ranked = top_ranked(rates.select("carrier", "flights", "pct_arr_late"), "pct_arr_late", k)
    named = with_carrier_names(ranked, carrier_names(directory))
    return named.select("rank", "carrier", "carrier_name", "flights", "pct_arr_late")
