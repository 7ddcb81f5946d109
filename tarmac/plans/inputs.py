"""Reading the line tables of a data folder and parsing them once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.flights import typed_wide
from tarmac.sources.carrier_lines import carrier_directory
from tarmac.sources.flight_lines import split_records
from tarmac.sources.tables import read_line_table, table_path

FLIGHT_LINES = "flight_lines"
CARRIER_LINES = "carrier_lines"
TEXT_LINES = "text_lines"
DAILY_FLIGHT_LINES = "daily_flight_lines"

# Minimum field counts: the monthly report and the join need 24 positions,
# the projections and duration reports 19.
REPORT_FIELDS = 24
PROJECTION_FIELDS = 19


def lines(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The line table ``name`` of a data folder."""
    return read_line_table(spark, table_path(root, name))


def lines_at(spark: SparkSession, path: str) -> DataFrame:
    """A line table stored at ``path``."""
    return read_line_table(spark, path)


def flight_lines(spark: SparkSession, root: str) -> DataFrame:
    return lines(spark, root, FLIGHT_LINES)


def carrier_lines(spark: SparkSession, root: str) -> DataFrame:
    return lines(spark, root, CARRIER_LINES)


def text_lines(spark: SparkSession, root: str) -> DataFrame:
    return lines(spark, root, TEXT_LINES)


def records(spark: SparkSession, root: str, min_fields: int = REPORT_FIELDS,
            keep: tuple[str, ...] = ("src_file", "byte_offset")) -> DataFrame:
    return split_records(flight_lines(spark, root), min_fields, keep)


def typed(spark: SparkSession, root: str, min_fields: int = REPORT_FIELDS,
          keep: tuple[str, ...] = ("src_file", "byte_offset")) -> DataFrame:
    return typed_wide(records(spark, root, min_fields, keep))


def directory(spark: SparkSession, root: str) -> DataFrame:
    return carrier_directory(carrier_lines(spark, root))
