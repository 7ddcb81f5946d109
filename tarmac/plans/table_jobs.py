"""Stored tables: the partitioned flight table, the keyed flight table, the year-month
report refreshed from new files, and the merged carrier directory.

Tables are versioned folders (:mod:`tarmac.sources.snapshots`): every
apply writes a new version and commits it last, so a crash leaves the
previous version readable and a repeated apply gives the same table.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import carriers, upserts
from tarmac.operators.flights import TYPED_COLUMNS, typed_flights, typed_wide
from tarmac.plans import inputs
from tarmac.plans.inputs import REPORT_FIELDS
from tarmac.session import work_folder
from tarmac.sources import snapshots
from tarmac.sources.carrier_lines import carrier_directory
from tarmac.sources.flight_lines import malformed_lines, split_records
from tarmac.sources.tables import LINE_SCHEMA

YEAR_MONTH_COLUMNS = ("year", "month", "flights", "pct_arr_on_time", "pct_dep_on_time",
                      "pct_arr_late", "pct_dep_late", "pct_cancelled", "pct_diverted")


# Partitioned flight table ---------------------------------------------------

def write_flight_table(spark: SparkSession, lines: DataFrame, root: str,
                       min_fields: int = REPORT_FIELDS) -> str:
    """Write typed flights partitioned by year and month, and the quarantine beside them.

    Rows with a null year or month, or a month outside 1-12, keep their
    values and land in partitions of their own.  Each write is a new
    committed version, so writing the same input again reads back the same.
    Adaptive execution gathers the rows of a month and splits large months
    over several tasks.
    """
    typed = typed_flights(split_records(lines, min_fields))
    ordered = typed.hint("rebalance", F.col("year"), F.col("month"))
    current = snapshots.latest(spark, root)
    number = 1 if current is None else current[0] + 1
    return snapshots.write_version(
        spark, root, number,
        {"flights": ordered, "quarantine": malformed_lines(lines, min_fields)},
        {"flights": ["year", "month"]})


def read_flight_table(spark: SparkSession, root: str) -> DataFrame:
    """The latest committed flight table, with the typed columns in their usual order."""
    current = snapshots.latest(spark, root)
    if current is None:
        raise FileNotFoundError(f"no committed flight table under {root}")
    return snapshots.read_part(spark, current[1], "flights").select(*TYPED_COLUMNS)


# Keyed flight table ---------------------------------------------------------

def _typed_with_load(lines: DataFrame) -> DataFrame:
    recs = split_records(lines, REPORT_FIELDS, keep=("src_file", "byte_offset", "loaded_at"))
    return typed_wide(recs)


def _stored_months(spark: SparkSession, root: str, only: set[tuple[int, int]] | None = None) -> DataFrame | None:
    """The current rows of the keyed table, or of the months in ``only``; None if there are none.

    Each (year, month) is read from the version that last wrote it.
    """
    folders = dict(snapshots.committed(spark, root))
    held: dict[int, list[tuple[int, int]]] = {}
    for year, month, version in snapshots.read_part(spark, folders[max(folders)], "months").collect():
        if only is None or (year, month) in only:
            held.setdefault(version, []).append((year, month))
    parts = []
    for version, months in sorted(held.items()):
        years: dict[int, list[int]] = {}
        for year, month in months:
            years.setdefault(year, []).append(month)
        wanted = reduce(or_, [(F.col("year") == year) & F.col("month").isin(found) for year, found in years.items()])
        parts.append(snapshots.read_part(spark, folders[version], "flights").where(wanted)
                     .withColumns({name: F.col(name).cast("int") for name in ("year", "month")}))
    return reduce(DataFrame.unionByName, parts) if parts else None


def apply_flight_batch(spark: SparkSession, lines: DataFrame, root: str) -> str:
    """Merge a batch of flight lines into the keyed flight table stored under ``root``.

    Records with a null date part are kept in the version's ``undated``
    quarantine.  Files applied before are skipped, so re-applying a file
    changes nothing.

    Only the months that the batch has records of are read and written again.
    The part ``months`` of each version names the version that holds each
    month, so older versions must be kept for as long as it names them.
    """
    typed = _typed_with_load(lines)
    files = lines.select("src_file").distinct()
    current = snapshots.latest(spark, root)
    number, applied, table, months = 1, None, None, None
    if current is not None:
        number = current[0] + 1
        applied, months = (snapshots.read_part(spark, current[1], name) for name in ("files", "months"))
        typed = typed.join(applied, "src_file", "left_anti")
    dated = typed.where("year is not null and month is not null and day is not null")
    touched = dated.select("year", "month").distinct().withColumn("version", F.lit(number).cast("bigint"))
    rows = touched.collect()  # one per month
    touched = spark.createDataFrame(rows, touched.schema)
    undated = upserts.undated_flights(typed)
    if current is not None:
        table = _stored_months(spark, root, {(r.year, r.month) for r in rows})
        undated = snapshots.read_part(spark, current[1], "undated").unionByName(undated)
        files = applied.unionByName(files).distinct()
        months = months.join(touched, ["year", "month"], "left_anti").unionByName(touched)
    merged = upserts.merge_flights(table, typed, None).hint("rebalance", F.col("year"), F.col("month"))
    return snapshots.write_version(
        spark, root, number,
        {"flights": merged, "files": files, "undated": undated, "months": touched if months is None else months},
        {"flights": ["year", "month"]})


def read_keyed_flights(spark: SparkSession, root: str) -> DataFrame:
    """The latest committed keyed flight table."""
    if snapshots.latest(spark, root) is None:
        raise FileNotFoundError(f"no committed flight table under {root}")
    table = _stored_months(spark, root)
    if table is None:  # no batch held a dated record
        return upserts.current_flights(_typed_with_load(spark.createDataFrame([], LINE_SCHEMA)))
    return table


UPSERT_COLUMNS = ("year", "month", "day", "carrier", "flight_num", "origin", "dest", "src_file",
                  "byte_offset", "arr_delay", "dep_delay", "elapsed", "sched_elapsed",
                  "cancelled", "diverted", "versions")


def flight_table_upsert(spark: SparkSession, root: str, table_root: str | None = None,
                        batches: int = 2) -> DataFrame:
    """Merge the flight files of ``root`` into a keyed table in landing order, then read it.

    One current row per scheduled flight, with its version count.  Records
    with a null date part are in the table's quarantine.  Without
    ``table_root`` the table goes to a new folder under the session's
    checkpoint root.
    """
    table_root = table_root or work_folder(spark, "keyed-flights")
    for batch in landing_batches(inputs.flight_lines(spark, root), batches):
        apply_flight_batch(spark, batch, table_root)
    return read_keyed_flights(spark, table_root).select(*UPSERT_COLUMNS)


def partitioned_flight_table(spark: SparkSession, root: str,
                             table_root: str | None = None) -> DataFrame:
    """Write the typed flights of ``root`` as a partitioned table and read it back.

    Without ``table_root`` the table goes to a new folder under the
    session's checkpoint root.
    """
    table_root = table_root or work_folder(spark, "flight-table")
    write_flight_table(spark, inputs.flight_lines(spark, root), table_root)
    return read_flight_table(spark, table_root)


def incremental_monthly_report_refresh(spark: SparkSession, root: str,
                                       table_root: str | None = None,
                                       batches: int = 4) -> DataFrame:
    """Apply the flight files of ``root`` in ``batches`` landing-order batches, then read the report.

    Files are cut into runs by landing time (see :func:`landing_batches`);
    each run is one refresh.  The stored report then equals the year-month
    punctuality of all files, whatever the cut.
    """
    table_root = table_root or work_folder(spark, "year-month-report")
    lines = inputs.flight_lines(spark, root)
    for batch in landing_batches(lines, batches):
        apply_report_batch(spark, batch, table_root)
    return read_report(spark, table_root)


def landing_batches(lines: DataFrame, batches: int) -> list[DataFrame]:
    """Split a line table into up to ``batches`` runs of whole files in landing order.

    Every line of a file carries the file's landing time, so the runs are
    cut at approximate quantiles of the lines' landing times: only the
    ``batches - 1`` cut points reach the driver, a file is never split, and
    the runs hold about equal numbers of lines.  Equal cut points merge runs.
    """
    at = F.unix_micros("loaded_at")
    probs = [i / batches for i in range(1, batches)]
    cuts = lines.agg(F.percentile_approx(at, probs, 10_000)).first()[0] if probs else []
    cuts = sorted(set(c for c in (cuts or []) if c is not None))
    run = sum(((at > F.lit(c)).cast("int") for c in cuts), F.lit(0))
    return [lines.filter(run == i) for i in range(len(cuts) + 1)]


# Year-month report refreshed from new files --------------------------------

def apply_report_batch(spark: SparkSession, lines: DataFrame, root: str) -> str:
    """Refresh the stored year-month punctuality report from a batch of newly landed files."""
    typed = typed_wide(split_records(lines, REPORT_FIELDS))
    current = snapshots.latest(spark, root)
    if current is None:
        partials = report = None
        number = 1
    else:
        partials = snapshots.read_part(spark, current[1], "partials")
        report = snapshots.read_part(spark, current[1], "report")
        number = current[0] + 1
    new_partials, new_report = upserts.refresh_year_month_report(partials, report, typed)
    return snapshots.write_version(spark, root, number,
                                   {"partials": new_partials, "report": new_report})


def read_report(spark: SparkSession, root: str) -> DataFrame:
    """The latest committed year-month report."""
    current = snapshots.latest(spark, root)
    if current is None:
        raise FileNotFoundError(f"no committed report under {root}")
    return snapshots.read_part(spark, current[1], "report").select(*YEAR_MONTH_COLUMNS)


# Carrier table ---------------------------------------------------------------

def apply_carrier_file(spark: SparkSession, lines: DataFrame, root: str) -> str:
    """Upsert the carrier directory lines of one or more files into the carrier table."""
    rows = carrier_directory(lines)
    current = snapshots.latest(spark, root)
    if current is None:
        merged, number = carriers.carrier_directory_merge(rows), 1
    else:
        table = snapshots.read_part(spark, current[1], "carriers")
        merged, number = carriers.merge_directory_file(table, rows), current[0] + 1
    return snapshots.write_version(spark, root, number, {"carriers": merged})


def carrier_directory_merge(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Upsert the carrier files of ``root`` into a carrier table in landing order, then read it."""
    table_root = table_root or work_folder(spark, "carriers")
    for batch in landing_batches(inputs.carrier_lines(spark, root), 2):
        apply_carrier_file(spark, batch, table_root)
    return read_carrier_table(spark, table_root)


def read_carrier_table(spark: SparkSession, root: str) -> DataFrame:
    """The latest committed carrier table."""
    current = snapshots.latest(spark, root)
    if current is None:
        raise FileNotFoundError(f"no committed carrier table under {root}")
    return snapshots.read_part(spark, current[1], "carriers").select(
        "code", "name", "source_file", F.col("loaded_at"))
