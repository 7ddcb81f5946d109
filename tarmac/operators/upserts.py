"""Keyed merges: current flight rows, incremental year-month reports, carrier tables.

Each merge is a pure DataFrame function of the stored state and a batch,
so it can be tested on its own; :mod:`tarmac.plans.table_jobs` stores the
results as versioned tables.  Every merge is idempotent: applying a batch
twice leaves the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.flights import with_punctuality_flags
from tarmac.operators.punctuality import COUNT_COLUMNS, punctuality_counts, rates_from_counts
from tarmac.session import checkpoint_root

FLIGHT_KEY = ("year", "month", "day", "carrier", "flight_num", "origin")
FLIGHT_VALUES = ("dest", "src_file", "byte_offset", "arr_delay", "dep_delay", "elapsed",
                 "sched_elapsed", "cancelled", "diverted")


def _dated(typed: DataFrame) -> DataFrame:
    return typed.filter(F.col("year").isNotNull() & F.col("month").isNotNull()
                        & F.col("day").isNotNull())


def undated_flights(typed: DataFrame) -> DataFrame:
    """Records with a null date part, which the keyed flight table cannot hold."""
    return typed.filter(F.col("year").isNull() | F.col("month").isNull() | F.col("day").isNull())


def current_flights(typed: DataFrame, values: tuple[str, ...] = FLIGHT_VALUES) -> DataFrame:
    """One row per scheduled flight: ``values`` of the latest delivery and the number of versions.

    ``typed`` needs ``loaded_at`` and ``flight_num``.  The latest record is the
    one with the greatest (loaded_at, src_file, byte_offset).  ``max_by`` is
    combined map-side, so a key repeated many times is no harder than others.
    """
    order = F.struct("loaded_at", "src_file", "byte_offset")
    latest = _dated(typed).groupBy(*FLIGHT_KEY).agg(
        F.max_by(F.struct(*values, "loaded_at"), order).alias("_v"),
        F.count(F.lit(1)).alias("versions"),
    )
    return latest.select(*FLIGHT_KEY, *[F.col(f"_v.{c}").alias(c) for c in values],
                         F.col("_v.loaded_at").alias("loaded_at"), "versions")


def merge_flights(current: DataFrame | None, batch: DataFrame,
                  applied_files: DataFrame | None) -> DataFrame:
    """Merge a batch of typed records into the current flight table.

    Files already listed in ``applied_files`` (column ``src_file``) are
    skipped, so re-applying a file changes nothing.  The result does not
    depend on how files are split into batches.
    """
    fresh = batch if applied_files is None else batch.join(applied_files, "src_file", "left_anti")
    incoming = current_flights(fresh)
    if current is None:
        return incoming
    order = F.struct("loaded_at", "src_file", "byte_offset")
    both = current.unionByName(incoming)
    merged = both.groupBy(*FLIGHT_KEY).agg(
        F.max_by(F.struct(*FLIGHT_VALUES, "loaded_at"), order).alias("_v"),
        F.sum("versions").cast("bigint").alias("versions"),
    )
    return merged.select(*FLIGHT_KEY, *[F.col(f"_v.{c}").alias(c) for c in FLIGHT_VALUES],
                         F.col("_v.loaded_at").alias("loaded_at"), "versions")


def file_month_counts(typed: DataFrame, late_at: int = 5) -> DataFrame:
    """Punctuality counts per (src_file, year, month): the additive unit of the year-month report."""
    flagged = with_punctuality_flags(typed.filter(F.col("year").isNotNull()), late_at)
    return punctuality_counts(flagged, ["src_file", "year", "month"])


def refresh_year_month_report(partials: DataFrame | None, report: DataFrame | None,
                              batch: DataFrame, late_at: int = 5) -> tuple[DataFrame, DataFrame]:
    """Apply a batch of typed records to the stored per-file counts and the year-month report.

    Counts of the batch's files replace any stored counts of the same files,
    so re-applying a batch changes nothing.  Only the (year, month) groups
    present in the batch are recomputed and upserted into the report.  The
    batch's counts are checkpointed, so that its lines are parsed once.
    """
    checkpoint_root(batch.sparkSession)
    fresh = file_month_counts(batch, late_at).checkpoint()
    if partials is None:
        all_partials = fresh
    else:
        files = fresh.select("src_file").distinct()
        all_partials = partials.join(files, "src_file", "left_anti").unionByName(fresh)
    touched = fresh.select("year", "month").distinct()
    sums = (
        all_partials.join(touched, ["year", "month"])
        .groupBy("year", "month")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS])
    )
    updated = rates_from_counts(sums, ["year", "month"])
    if report is None:
        new_report = updated
    else:
        new_report = report.join(touched, ["year", "month"], "left_anti").unionByName(updated)
    return all_partials, new_report
