"""Jobs over the flight files that arrive day by day, and over deliveries that correct earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import field_count, strip_cr
from tarmac.operators import connections, corrections, history, punctuality, rotations
from tarmac.operators.flights import typed_wide
from tarmac.operators.upserts import current_flights, undated_flights
from tarmac.plans import inputs
from tarmac.session import work_folder
from tarmac.sources.flight_lines import malformed_lines, split_records
from tarmac.sources.tables import table_path

DELIVERY = ("src_file", "byte_offset", "loaded_at")


def _daily_records(spark: SparkSession, root: str) -> DataFrame:
    return split_records(inputs.lines(spark, root, inputs.DAILY_FLIGHT_LINES), inputs.REPORT_FIELDS, keep=DELIVERY)


def aircraft_rotation_delays(spark: SparkSession, root: str) -> DataFrame:
    """Each leg of an aircraft's day with the arrival delay of the leg before."""
    return rotations.aircraft_rotation_delays(_daily_records(spark, root))


def knock_on_delays_by_airport(spark: SparkSession, root: str) -> DataFrame:
    """Per airport, late arrivals that began there and the later ones they caused."""
    return rotations.knock_on_delays_by_airport(_daily_records(spark, root))


def missed_connections(spark: SparkSession, root: str) -> DataFrame:
    """Per airport and carrier, scheduled connections and those that were missed."""
    return connections.missed_connections(_daily_records(spark, root))


def flight_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Every field that a later delivery of a flight changed."""
    return corrections.flight_corrections(_daily_records(spark, root))


def carrier_punctuality_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Months in which a carrier's share of late arrivals left its usual range."""
    return punctuality.carrier_punctuality_change_points(current_flights(typed_wide(_daily_records(spark, root)), ("arr_delay",)))


def cancelled_flight_alternatives(spark: SparkSession, root: str) -> DataFrame:
    """For each cancelled flight of the monthly files, the next that flew the route."""
    return connections.cancelled_flight_alternatives(inputs.records(spark, root, keep=DELIVERY))


def earliest_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per date and pair of airports, the earliest arrival by any number of flights."""
    return connections.earliest_arrivals(_daily_records(spark, root))


def peak_aircraft_on_ground(spark: SparkSession, root: str) -> DataFrame:
    """Per airport, the most aircraft that stood there at once between two legs."""
    return connections.peak_aircraft_on_ground(_daily_records(spark, root))


def monthly_report_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the monthly report as it stood after each landing date, and read it back.

    Without ``out`` the files go to a new folder under the session's
    checkpoint root.
    """
    out = out or work_folder(spark, "report-history")
    monthly_report_history_job(spark, table_path(root, inputs.DAILY_FLIGHT_LINES), out)
    return spark.read.parquet(f"{out}/history")


def monthly_report_history_job(spark: SparkSession, flight_path: str, out: str) -> None:
    """Write the report history of a flight line table to ``out/history``.

    Blank lines, short ones and records without a full date go to
    ``out/quarantine`` with the reason.
    """
    lines = inputs.lines_at(spark, flight_path)
    typed = typed_wide(split_records(lines, inputs.REPORT_FIELDS, keep=(*DELIVERY, "line")))
    undated = undated_flights(typed).select(
        "src_file", "byte_offset", F.lit("undated").alias("reason"), field_count(strip_cr("line")).alias("fields"), "line")
    unusable = malformed_lines(lines, inputs.REPORT_FIELDS).unionByName(undated)
    unusable.write.mode("errorifexists").parquet(f"{out}/quarantine")
    history.monthly_report_history(typed).write.mode("errorifexists").parquet(f"{out}/history")
