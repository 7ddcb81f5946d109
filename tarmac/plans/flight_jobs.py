"""Flight queries and jobs: projections, punctuality, durations, carrier names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import carriers, durations, flights, punctuality, reports
from tarmac.plans import inputs
from tarmac.plans.inputs import PROJECTION_FIELDS, REPORT_FIELDS
from tarmac.session import work_folder
from tarmac.sources import flight_lines as fl
from tarmac.sources import sinks
from tarmac.sources.carrier_lines import carrier_directory as parse_directory


# Parsing ------------------------------------------------------------------

def flight_fields(spark: SparkSession, root: str, min_fields: int = REPORT_FIELDS) -> DataFrame:
    """Records split into their 29 named string fields."""
    return inputs.records(spark, root, min_fields)


def flight_header_lines(spark: SparkSession, root: str) -> DataFrame:
    """Header lines found anywhere in the flight files."""
    return fl.header_lines(inputs.flight_lines(spark, root))


def malformed_flight_lines(spark: SparkSession, root: str,
                           min_fields: int = REPORT_FIELDS) -> DataFrame:
    """Blank and short lines, with their reason and field count."""
    return fl.malformed_lines(inputs.flight_lines(spark, root), min_fields)


def typed_flights(spark: SparkSession, root: str) -> DataFrame:
    """Flight records with typed date parts, minutes and flags."""
    return flights.typed_flights(inputs.records(spark, root, REPORT_FIELDS))


def flight_schedule_format(spark: SparkSession, root: str) -> DataFrame:
    """Flight dates and padded clock times, unvalidated."""
    return flights.flight_schedule(inputs.records(spark, root, PROJECTION_FIELDS))


def select_flights(spark: SparkSession, root: str) -> DataFrame:
    """The ten-column projection of every record."""
    return flights.select_flights(inputs.records(spark, root, PROJECTION_FIELDS))


def delayed_flights(spark: SparkSession, root: str, min_delay: int = 0) -> DataFrame:
    """The projection of flights arriving more than ``min_delay`` minutes late."""
    return flights.delayed_flights(inputs.records(spark, root, PROJECTION_FIELDS), min_delay)


def punctuality_flags(spark: SparkSession, root: str, late_at: int = 5) -> DataFrame:
    """Late/on-time flags of every flight with a valid month."""
    return flights.punctuality_flags(inputs.typed(spark, root), late_at)


def flight_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Date parts, airports, carrier, delays and status code of each flight."""
    return flights.flight_summaries(inputs.typed(spark, root))


def cancelled_and_diverted_flights(spark: SparkSession, root: str) -> DataFrame:
    """Records flagged both cancelled and diverted."""
    return flights.cancelled_and_diverted(inputs.typed(spark, root))


# Punctuality --------------------------------------------------------------

def monthly_punctuality(spark: SparkSession, root: str, late_at: int = 5) -> DataFrame:
    """Punctuality per month of year, pooled over years."""
    return punctuality.monthly_punctuality(inputs.typed(spark, root), late_at)


def carrier_late_share_trend(spark: SparkSession, root: str, late_at: int = 5) -> DataFrame:
    """Each carrier's yearly late-arrival share and its change from the year before."""
    return punctuality.carrier_late_share_trend(inputs.typed(spark, root), late_at)


def monthly_punctuality_report(spark: SparkSession, root: str, ranges: int = 2) -> DataFrame:
    """The monthly report as formatted lines with their month range."""
    return reports.punctuality_report(monthly_punctuality(spark, root), ranges)


def monthly_report_ranges(spark: SparkSession, root: str, ranges: int = 2, out: str | None = None) -> DataFrame:
    """Write the formatted monthly report in ``ranges`` contiguous month ranges, and read it back.

    Without ``out`` the files go to a new folder under the session's
    checkpoint root.
    """
    out = out or work_folder(spark, "month-ranges")
    sinks.write_ranges(reports.punctuality_report(monthly_punctuality(spark, root), ranges), out, "month_range", "month")
    return sinks.read_ranges(spark, out, "month_range").select(
        "month_range", F.substring_index("line", ",", 1).cast("int").alias("month"), "line")


def year_month_punctuality(spark: SparkSession, root: str, late_at: int = 5) -> DataFrame:
    """Punctuality per calendar month, years kept apart."""
    return punctuality.year_month_punctuality(inputs.typed(spark, root), late_at)


def origin_punctuality(spark: SparkSession, root: str, late_at: int = 5) -> DataFrame:
    """Punctuality per departure airport."""
    return punctuality.origin_punctuality(inputs.typed(spark, root), late_at)


def route_punctuality(spark: SparkSession, root: str, late_at: int = 5) -> DataFrame:
    """Punctuality per origin and destination pair."""
    return punctuality.route_punctuality(inputs.typed(spark, root), late_at)


def day_of_week_punctuality(spark: SparkSession, root: str, late_at: int = 5) -> DataFrame:
    """Punctuality per day-of-week code."""
    return punctuality.day_of_week_punctuality(inputs.typed(spark, root), late_at)


def dep_hour_punctuality(spark: SparkSession, root: str, late_at: int = 5) -> DataFrame:
    """Punctuality per scheduled departure hour."""
    return punctuality.dep_hour_punctuality(inputs.typed(spark, root), late_at)


def weekday_hour_punctuality(spark: SparkSession, root: str, late_at: int = 5) -> DataFrame:
    """Punctuality per day-of-week code and scheduled departure hour."""
    return punctuality.weekday_hour_punctuality(inputs.typed(spark, root), late_at)


def distance_band_punctuality(spark: SparkSession, root: str, width: int = 500,
                              late_at: int = 5) -> DataFrame:
    """Punctuality per band of flown distance."""
    return punctuality.distance_band_punctuality(inputs.typed(spark, root), width, late_at)


# Durations ----------------------------------------------------------------

def carrier_durations(spark: SparkSession, root: str) -> DataFrame:
    """Usable flights and mean durations per carrier code."""
    return durations.carrier_durations(inputs.typed(spark, root, PROJECTION_FIELDS))


def carrier_durations_report(spark: SparkSession, root: str) -> DataFrame:
    """The carrier duration report as formatted lines."""
    return reports.durations_report(carrier_durations(spark, root))


def route_durations(spark: SparkSession, root: str) -> DataFrame:
    """Usable flights and mean durations per origin and destination pair."""
    return durations.route_durations(inputs.typed(spark, root, PROJECTION_FIELDS))


def carrier_yearly_durations(spark: SparkSession, root: str) -> DataFrame:
    """Usable flights and mean durations per carrier and year."""
    return durations.carrier_yearly_durations(inputs.typed(spark, root, PROJECTION_FIELDS))


# Carrier names ------------------------------------------------------------

def carrier_directory(spark: SparkSession, root: str) -> DataFrame:
    """Parsed carrier directory rows of both files."""
    return inputs.directory(spark, root).select("src_file", "byte_offset", "code", "name")


def flights_with_carrier_names(spark: SparkSession, root: str) -> DataFrame:
    """Flight summaries with the carrier's directory name or 'inconnue'."""
    return carriers.flights_with_carrier_names(inputs.typed(spark, root),
                                               inputs.directory(spark, root))


def carrier_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Normal, cancelled and diverted flights per carrier, with its name."""
    return carriers.carrier_status_counts(inputs.typed(spark, root), inputs.directory(spark, root))


def carrier_monthly_punctuality(spark: SparkSession, root: str) -> DataFrame:
    """Monthly punctuality per carrier, with its name."""
    return carriers.carrier_monthly_punctuality(inputs.typed(spark, root),
                                                inputs.directory(spark, root))


def unknown_carrier_flights(spark: SparkSession, root: str) -> DataFrame:
    """Flights per carrier code that the directory does not list."""
    return carriers.unknown_carrier_flights(inputs.typed(spark, root),
                                            inputs.directory(spark, root))


def carrier_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Codes with more than one directory name."""
    return carriers.carrier_name_conflicts(inputs.directory(spark, root))


def carrier_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Each code's name in each directory file, in landing order, with the name before it."""
    return carriers.carrier_name_history(inputs.directory(spark, root))


def delayed_flights_by_carrier(spark: SparkSession, root: str, min_delay: int = 0) -> DataFrame:
    """Flights and delayed flights per carrier, with its name."""
    return carriers.delayed_flights_by_carrier(inputs.typed(spark, root),
                                               inputs.directory(spark, root), min_delay)


def worst_carriers_by_late_arrivals(spark: SparkSession, root: str, k: int = 10,
                                    min_flights: int = 1) -> DataFrame:
    """The k carriers with the highest share of late arrivals."""
    return carriers.worst_carriers_by_late_arrivals(
        inputs.typed(spark, root), inputs.directory(spark, root), k, min_flights)


# Jobs that write text -----------------------------------------------------

def select_flights_job(spark: SparkSession, flight_path: str, out: str) -> None:
    """Write the ten-column projection of a flight line table as comma-separated lines.

    Blank lines and those too short for the projection go to ``<out>_quarantine``.
    """
    recs = fl.split_records(inputs.lines_at(spark, flight_path), PROJECTION_FIELDS)
    sinks.write_records(flights.select_flights(recs), out)
    quarantine_job(spark, flight_path, f"{out.rstrip('/')}_quarantine", PROJECTION_FIELDS)


def delayed_flights_job(spark: SparkSession, flight_path: str, out: str, min_delay: int = 0) -> None:
    """Write the projection of flights arriving more than ``min_delay`` minutes late."""
    recs = fl.split_records(inputs.lines_at(spark, flight_path), PROJECTION_FIELDS)
    sinks.write_records(flights.delayed_flights(recs, min_delay), out)


def quarantine_job(spark: SparkSession, flight_path: str, out: str,
                   min_fields: int = REPORT_FIELDS) -> None:
    """Write the blank and short lines of a flight line table as their own Parquet table."""
    bad = fl.malformed_lines(inputs.lines_at(spark, flight_path), min_fields)
    bad.write.mode("errorifexists").parquet(out)


def monthly_report_job(spark: SparkSession, flight_path: str, out: str, ranges: int = 2) -> None:
    """Write the formatted monthly report, one folder per month range, lines in month order."""
    typed = flights.typed_wide(fl.split_records(inputs.lines_at(spark, flight_path), REPORT_FIELDS))
    report = reports.punctuality_report(punctuality.monthly_punctuality(typed), ranges)
    sinks.write_ranges(report, out, "month_range", "month")


def carrier_durations_job(spark: SparkSession, flight_path: str, out: str, files: int = 2) -> None:
    """Write the carrier duration report in ``files`` files, each sorted by carrier."""
    typed = flights.typed_wide(
        fl.split_records(inputs.lines_at(spark, flight_path), PROJECTION_FIELDS))
    report = reports.durations_report(durations.carrier_durations(typed))
    ordered = sinks.sorted_shards(report, "carrier", files)
    ordered.select("line").write.mode("errorifexists").text(out)


def carrier_join_job(spark: SparkSession, flight_path: str, carrier_path: str, out: str) -> None:
    """Write each flight with its carrier name, the name in double quotes."""
    typed = flights.typed_wide(fl.split_records(inputs.lines_at(spark, flight_path), REPORT_FIELDS))
    directory = parse_directory(inputs.lines_at(spark, carrier_path))
    joined = carriers.flights_with_carrier_names(typed, directory)
    sinks.write_records(joined, out, quoted=("carrier_name",))
