"""Queries about deliveries and loads: copies, audits, field quality, flight statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import audit, files, flight_stats
from tarmac.plans import inputs
from tarmac.plans.inputs import PROJECTION_FIELDS, REPORT_FIELDS


def redelivered_flight_files(spark: SparkSession, root: str) -> DataFrame:
    """Flight files whose content repeats an earlier-loaded file."""
    return files.file_copies(inputs.flight_lines(spark, root))


def copied_text_files(spark: SparkSession, root: str) -> DataFrame:
    """Corpus files whose content repeats an earlier-loaded file."""
    return files.file_copies(inputs.text_lines(spark, root))


def deduplicated_flight_records(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct record line once, from its earliest delivery."""
    return files.deduplicated_records(inputs.flight_lines(spark, root), REPORT_FIELDS)


def flight_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Line accounting per delivered flight file."""
    return audit.flight_file_audit(inputs.flight_lines(spark, root), REPORT_FIELDS)


def flight_field_quality(spark: SparkSession, root: str) -> DataFrame:
    """Validity counts per numeric flight field."""
    return audit.flight_field_quality(inputs.records(spark, root, REPORT_FIELDS))


def late_flight_files(spark: SparkSession, root: str, late_days: float = 31) -> DataFrame:
    """Flight files that landed long after their month."""
    typed = inputs.typed(spark, root, REPORT_FIELDS, keep=("src_file", "byte_offset", "loaded_at"))
    return audit.late_flight_files(typed, late_days)


def late_flight_share_by_landing_delay(spark: SparkSession, root: str,
                                       late_at: int = 5) -> DataFrame:
    """Punctuality per calendar month, split by how long after the month the flights landed."""
    typed = inputs.typed(spark, root, REPORT_FIELDS, keep=("src_file", "byte_offset", "loaded_at"))
    return audit.landing_delay_punctuality(typed, audit.LANDING_DELAY_EDGES, late_at)


def daily_flight_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Flights by status per calendar day."""
    return flight_stats.daily_flight_status_counts(inputs.typed(spark, root))


def hub_connection_counts(spark: SparkSession, root: str) -> DataFrame:
    """Departures, arrivals and movements per airport and calendar day."""
    return flight_stats.hub_connection_counts(inputs.typed(spark, root))


def airport_taxi_times(spark: SparkSession, root: str) -> DataFrame:
    """Mean taxi-out and taxi-in minutes per airport."""
    return flight_stats.airport_taxi_times(inputs.records(spark, root, REPORT_FIELDS))


def arrival_delay_histogram(spark: SparkSession, root: str, width: int = 15) -> DataFrame:
    """Flights per carrier and arrival-delay bin, with each bin's share of the carrier."""
    return flight_stats.arrival_delay_histogram(
        inputs.records(spark, root, PROJECTION_FIELDS), width)


def airport_carrier_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each carrier's share of departures per airport, its rank there and the airport's HHI."""
    return flight_stats.airport_carrier_shares(inputs.typed(spark, root))


def cancellation_code_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cancelled flights per carrier and code."""
    return flight_stats.cancellation_code_counts(inputs.typed(spark, root))


def cause_delay_totals(spark: SparkSession, root: str) -> DataFrame:
    """Cause-of-delay minutes per carrier."""
    return flight_stats.cause_delay_totals(inputs.records(spark, root, REPORT_FIELDS))


def tail_number_usage(spark: SparkSession, root: str) -> DataFrame:
    """Flights, carriers and years per tail number."""
    return flight_stats.tail_number_usage(inputs.records(spark, root, REPORT_FIELDS))
